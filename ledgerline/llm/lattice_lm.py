"""Document probability under a subword lattice: every way to cut a word into vocabulary pieces counts.

A unigram model gives each piece of an existing vocabulary a probability. A word's probability is the sum over all
its segmentations of the product of their pieces' probabilities, which a forward recursion over the word's positions
finds in log space without listing them; a document's is the product over its words and its end. Pieces never cross a
word's start, so words are independent and each distinct word is scored once.

The pieces' probabilities start from the vocabulary's own scores and are then re-estimated from the training
documents: expected piece counts over all segmentations of all their words. The end of a document is one more piece.

Beside this score stands one that remembers words: there, a word seen in training is one more arc of its own lattice,
from its start to its end, weighted by its count less a discount, and what the discounts free weights the segmentations
into pieces. So frequent words keep their frequency and new ones are spelled.

Documents are read in blocks. A block gives one row for each of its distinct words, so a very common word is a row per
block rather than a row per document, and one row that holds its documents as word numbers. Only the words' rows meet
the words' counts and scores in a join; these go back to their block, where they are added up by document.

Rows: words are runs of anything but ASCII white space, with A-Z in lower case. A NULL or empty text is just an end.
Characters outside the vocabulary are spelled in bytes, so every text has a probability above zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
import sentencepiece

from .common import written
from .lattice import START, Lattice

ROUNDS = 2
BLOCK_DOCS, BLOCK_CHARS = 10_000, 50_000_000  # a block ends with the document that reaches either


@lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[str, float]:
    """Pieces that can be part of a word, with their starting log probabilities.

    Scores of a merge-order vocabulary are negated ranks; a piece then starts at a share that falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i))}
    pieces = {p: s for p, s in scores.items() if START not in p[1:] and not any(c.isspace() for c in p)}
    if max(-s for s in pieces.values()) > 1000:
        pieces = {p: -log(100 - s) for p, s in pieces.items()}
    pieces |= {f"<0x{b:02X}>": min(pieces.values()) for b in range(256) if f"<0x{b:02X}>" not in pieces}
    total = log(sum(map(exp, pieces.values())))
    return {p: s - total for p, s in pieces.items()}


def as_words(column: pa.Array) -> list[str]:
    return [word.decode("utf-8", "surrogatepass") for word in column.to_pylist()]


def postings(docs: DataFrame, key: str, text: str, learned: Column) -> DataFrame:
    """One row for each distinct word of each block of documents, and one with NULL word for the block itself.

    ``trained`` counts the word in the block's training documents; in the block's own row it counts these documents.
    That row's ``documents`` holds their keys and word numbers as a compressed Arrow stream.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, flags, words, chars = TaskContext.get().partitionId() << 32, [], [], [], 0
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        for batch in batches:
            for at in range(batch.num_rows):
                value = batch.column(1)[at].as_py() or ""
                own = value.encode("utf-8", "surrogatepass").lower().split()  # at ASCII white space
                words.append(np.fromiter(map(numbers.__getitem__, own), np.uint32, len(own)))
                keys.append(batch.column(0).slice(at, 1))
                flags.append(bool(batch.column(2)[at].as_py()))
                chars += len(value)
                if len(keys) >= BLOCK_DOCS or chars >= BLOCK_CHARS:
                    yield from block_rows(block, keys, flags, words, numbers)
                    block, keys, flags, words, chars = block + 1, [], [], [], 0
                    numbers = defaultdict(count().__next__)
        if keys:
            yield from block_rows(block, keys, flags, words, numbers)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), learned.alias("learned")).mapInArrow(
        index, "block long, number int, word binary, trained long, documents binary")


def block_rows(block: int, keys: list[pa.Array], learned: list[bool], words: list[np.ndarray],
               numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    names = ["block", "number", "word", "trained", "documents"]
    lengths, flat = [len(own) for own in words], np.concatenate(words)
    trained = np.bincount(flat, np.repeat(learned, lengths), len(numbers)).astype(np.int64)
    edges = np.cumsum([0, *lengths])
    documents = pa.RecordBatch.from_arrays([
        pa.concat_arrays(keys), pa.array(learned, pa.bool_()),
        pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), pa.array(flat))],
        ["key", "learned", "words"])
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(documents)
    yield pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([-1], pa.int32()), pa.nulls(1, pa.binary()), pa.array([sum(learned)], pa.int64()),
        pa.array([packed.getvalue().to_pybytes()], pa.binary())], names)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(numbers), block)), pa.array(np.arange(len(numbers), dtype=np.int32)),
        pa.array(list(numbers), pa.binary()), pa.array(trained), pa.array([b""] * len(numbers), pa.binary())], names)


def learn_pieces(counts: DataFrame, path: str, ends: int, rounds: int = ROUNDS) -> tuple[dict[str, float], float]:
    """Scores of the pieces and of a document's end, re-estimated from training words; the vocabulary bounds their size.

    ``counts`` has each distinct ``word`` and how often it was ``trained``.
    """
    scores = vocabulary(path)
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, found = Lattice(shared.value), Counter()
            for batch in batches:
                found.update(lattice.expected_pieces(as_words(batch.column(0)), np.asarray(batch.column(1), np.float64)))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                              pa.array(list(found.values()), pa.float64())], ["piece", "expected"])

        expected = dict(counts.select("word", "trained").mapInArrow(expect, "piece string, expected double")
                        .groupBy("piece").agg(F.sum("expected")).collect())
        total = sum(expected.values()) + 0.1 * len(scores) + ends + 0.1
        scores = {p: log((expected.get(p, 0.0) + 0.1) / total) for p in scores}
    return scores, log((ends + 0.1) / total)


def score_documents(docs: DataFrame, path: str, key: str, learned: Column, text: str = "text") -> DataFrame:
    """Log10 probability of every document, with a plain word-count baseline beside it.

    Rows for which ``learned`` is true are learned from. Columns: the key, ``learned``, ``n_tokens`` (words and the
    end), ``n_known`` (seen in training), ``train_tokens``, ``base_score``, ``score`` (over all segmentations into
    vocabulary pieces) and ``remembered_score`` (words seen in training are arcs of their own).
    """
    spark = docs.sparkSession
    index = written(postings(docs, key, text, learned), "postings")
    found, heads = index.where("word is not null"), index.where("word is null")
    counts = written(found.groupBy("word").agg(F.sum("trained").alias("trained")), "words")
    known = counts.where("trained > 0")
    ends = heads.agg(F.sum("trained")).first()[0] or 0
    distinct, total, once, twice = known.agg(
        F.count("*"), F.sum("trained"), F.count_if(F.col("trained") == 1), F.count_if(F.col("trained") == 2)).first()
    # Absolute discounting, by how many words were seen once and twice.
    discount = (once + 0.5) / (once + 2 * twice + 1)
    words_seen = (total or 0) + 1
    spelling = log((discount * distinct + 1) / words_seen)
    # The end of a document is one more word, seen once in every training document.
    distinct, total = distinct + (ends > 0), (total or 0) + ends
    base_total = total + distinct + 1
    word_end = log((ends + 1) / (total + 2))
    go_on = log(1 - exp(word_end))
    scores, end = learn_pieces(known, path, ends)
    shared = spark.sparkContext.broadcast(scores)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lattice.log_probabilities(as_words(batch.column(0))), pa.float64())],
                ["word", "trained", "score"])

    scored = counts.mapInArrow(score, "word binary, trained long, score double")
    valued = found.select("block", "number", "word").join(scored, "word").select(
        "block", "number", "trained", "score", F.lit(b"").alias("documents"))
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score", "remembered_score"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each_block(batches):
            numbers, trained, pieces = (np.concatenate([np.asarray(r.column(i)) for r in rows]) for i in (1, 2, 3))
            order = np.argsort(numbers)[1:]  # the block's own row comes first
            trained, pieces = trained[order].astype(np.float64), pieces[order]
            packed = next(value for r in rows for value in r.column(4).to_pylist() if value)
            documents = pa.ipc.open_stream(packed).read_next_batch()
            words = documents.column(2)
            doc = np.repeat(np.arange(len(words)), np.diff(np.asarray(words.offsets)))
            word = np.asarray(words.values)
            whole = np.log(np.maximum(trained - discount, 1e-300) / words_seen)
            remembered = go_on + np.where(trained > 0, np.logaddexp(spelling + pieces, whole), spelling + pieces)
            add = lambda values: np.bincount(doc, values[word], len(words))
            yield pa.RecordBatch.from_arrays([
                documents.column(0), documents.column(1), pa.array(np.bincount(doc, minlength=len(words)) + 1),
                pa.array(add((trained > 0).astype(float)).astype(np.int64) + (ends > 0)),
                pa.array(np.full(len(words), total, np.int64)),
                pa.array(add(np.log10((trained + 1) / base_total)) + log10((ends + 1) / base_total)),
                pa.array((add(pieces) + end) / log(10)), pa.array((add(remembered) + word_end) / log(10))], names)

    return (valued.unionByName(heads.select("block", "number", "trained", F.lit(0.0).alias("score"), "documents"))
            .repartition("block").sortWithinPartitions("block").mapInArrow(
                add_up, f"`{key}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double, remembered_score double"))


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of one ``block`` after another; the rows must come sorted by it."""
    rows, current = [], None
    for batch in batches:
        blocks = np.asarray(batch.column(0))
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, stop in zip(edges, edges[1:]):
            if stop == start:
                continue
            if rows and blocks[start] != current:
                yield rows
                rows = []
            current = blocks[start]
            rows.append(batch.slice(start, stop - start))
    if rows:
        yield rows
