"""Documents made ready for training, stage by stage.

Each stage takes (spark, docs, source folder) and returns the documents that go on, with the columns they came with;
the last one returns packed training sequences. ``run`` writes every stage's result to the cluster's shared folder and
reads it again, so a stage that is repeated after a failure starts from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, vocabulary_file, written
from ledgerline.llm.decontamination import with_test_items
from ledgerline.llm.jaccard_join import first_of_each_group
from ledgerline.llm.language_id import UNDETERMINED, UNLABELLED, LanguageField, language, learn_languages
from ledgerline.llm.line_dedup import without_repeated_lines
from ledgerline.llm.packing import pack_examples

LEAST_LANGUAGE_SCORE = 0.5  # the share of its words that a predicted language must have


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without words, and those without ``lang`` of which no language has half of the words.

    ``lang`` is filled in where it is missing; a given one is known and stays. Without any labels to learn from, all documents with words are kept and
    ``lang`` stays empty.
    """
    field = learn_languages(docs) if "lang" in docs.columns else LanguageField([UNLABELLED], set())
    known = F.col("lang").isNotNull() if "lang" in docs.columns else F.lit(False)
    found = docs.withColumn("_language", language(docs, field)).where(
        (F.col("_language.lang_pred") != UNDETERMINED) & (known | (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)))
    if "lang" in docs.columns:
        found = found.withColumn("lang", F.coalesce("lang", F.nullif("_language.lang_pred", F.lit(UNLABELLED))))
    return found.select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents of which nothing is left."""
    left = without_repeated_lines(docs, "doc_id")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return first_of_each_group(docs, "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    searched = with_test_items(docs, read_table(spark, source_dir, "benchmark"), name="_test_items")
    return searched.where(F.size("_test_items") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048, one row per piece of a document."""
    return pack_examples(docs, vocabulary_file("byte_bpe_50k.json"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
