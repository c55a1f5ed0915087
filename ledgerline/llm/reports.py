"""Queries over a folder of corpus tables: each applies one operator, with production settings, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import decode, encode
from .collocations import collocations
from .common import crc32_of_id, read_table, vocabulary_file
from .decontamination import with_test_items
from .fingerprints import as_text, fingerprint, likeness, replace_tail, with_next
from .jaccard_join import similar_documents
from .language_id import language, learn_languages
from .lattice_lm import score_documents
from .lexical_search import best_documents
from .line_dedup import repeated_lines
from .packing import pack_examples
from .prefix_tokens import token_totals
from .sharding import assign_shards

TOKEN_LIMIT = 512
SHARDS = 16


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, whether they pass the limit, and how many characters stay within it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_totals(docs, vocabulary_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "chars_within_limit")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last half comes from the next document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", "text", "next_text")
    edited = pairs.withColumn("edited", replace_tail(F.col("text"), F.col("next_text")))
    prints = edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"),
        fingerprint(F.col("next_text")).alias("following"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"))
    placed = assign_shards(docs, F.col("copies"), F.col("size"), "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, each ended by token 1, cut and packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = pack_examples(docs, vocabulary_file("byte_bpe_50k.json"), "doc_id")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in documents, one row per document and passage."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    searched = with_test_items(docs, read_table(spark, source_dir, "benchmark"))
    return searched.select("doc_id", F.explode("test_items").alias("found")).select("doc_id", "found.*")


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, exactly or but for one character."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_lines(docs, "doc_id").withColumnRenamed("kept_key", "kept_doc_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out from the learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(crc32_of_id(F.col("doc_id")), F.lit(4)) == 2
    field = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(docs, field).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out from the learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(crc32_of_id(F.col("doc_id")), F.lit(7)) == 2
    scored = score_documents(docs, vocabulary_file("piece_bpe_32k.model"), "doc_id", ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "remembered_score")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group and number of similar documents for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return similar_documents(docs, "doc_id")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of two to four words that belong together most, for each language."""
    return collocations(read_table(spark, source_dir, "documents").select("text", "lang"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return best_documents(docs, read_table(spark, source_dir, "benchmark"), "doc_id", "item_id")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, path, "doc_id"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
