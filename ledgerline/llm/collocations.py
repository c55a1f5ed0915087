"""Frequent phrases of a corpus and how tightly their words belong together, from FM-indexes over word numbers.

Texts are cut into pieces at punctuation and line ends, and pieces into words. Words of one language make up shards of
bounded size, and each shard gets an index: the words' numbers in the order of their contexts (a Burrows-Wheeler
transform), once for the text and once for the text read backwards. All occurrences of a phrase are one interval of
each, and an interval is extended by a word to the left or to the right without looking at the text again. Contexts are
sorted as deep as the longest phrase, which is all that such extensions need.

Shards list their word pairs with counts and intervals; the counts are added up across shards, and only pairs that are
frequent in the whole corpus go back to their shards, where they are extended to the left and the right as long as
every pair within is frequent. No phrase with a rare part can be frequent, so this loses nothing, and all counts are exact.

Rows: A-Z count as lower case. A NULL text has no words, and NULL languages are one language, ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_bpe import pack_numbers, spans, unpack_numbers
from .common import written

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
SHARD_WORDS = 1_500_000
UNKNOWN = "und"

# Punctuation and line ends end a piece; a full stop stands for all of them. A-Z become a-z.
BREAK = b"."
PIECE_BYTES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The text's words, with ``BREAK`` between pieces and at the end."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(PIECE_BYTES)
    return [*plain.replace(BREAK, b" . ").split(), BREAK]  # only blanks and tabs are left to split at


class Contexts:
    """One direction of the index: which word stands before each context, in the order of contexts."""

    def __init__(self, before: np.ndarray):
        self.before = before
        order = np.argsort(before, kind="stable")
        # Where the context goes that begins with that word.
        self.moved = np.empty(len(before), np.int64)
        self.moved[order] = np.arange(len(before))

    @classmethod
    def of(cls, numbers: np.ndarray) -> "Contexts":
        """Sort all contexts of a ring of word numbers by their first four words."""
        pairs = numbers * (int(numbers.max()) + 1) + np.roll(numbers, -1)
        rank = np.unique(pairs, return_inverse=True)[1]
        order = np.argsort(rank * (int(rank.max()) + 1) + np.roll(rank, -2))
        return cls(numbers[order - 1])


def extend(near: Contexts, first: np.ndarray, far_first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every one-word extension of every phrase, all at once.

    Phrases are intervals: ``first`` and ``size`` in the direction they grow in, ``far_first`` in the other. Returns the
    number of the phrase extended, the new word and the three figures of the longer phrase.
    """
    parent = np.repeat(np.arange(len(size)), size)
    rows = spans(first, size)
    key = parent * (int(near.before.max()) + 1) + near.before[rows]
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    chosen = order[starts]
    parent, word = parent[chosen], near.before[rows[chosen]]
    new_size = np.diff([*starts, len(key)])
    new_first = np.minimum.reduceat(near.moved[rows[order]], starts)
    # In the other direction the longer phrases lie side by side in the order of their new words.
    new_far = far_first[parent] + starts - (np.cumsum(size) - size)[parent]
    real = word > 0
    return parent[real], word[real], new_first[real], new_far[real], new_size[real]


class PhraseIndex:
    """Both directions of a shard's index and its words; number 0 is the end of a piece."""

    def __init__(self, words: pa.Array, left: Contexts, right: Contexts):
        self.words, self.left, self.right = words, left, right
        totals = np.bincount(left.before, minlength=len(words))
        self.first, self.size = np.cumsum(totals) - totals, totals

    def text(self, *words: np.ndarray) -> pa.Array:
        """Phrases as words with a space between."""
        columns = [self.words.take(pa.array(w)) for w in words]
        return columns[0] if len(columns) == 1 else pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary()))

    def pairs(self) -> tuple[np.ndarray, ...]:
        """First word, second word, intervals (left-growing and right-growing) and count of every word pair."""
        second = np.arange(1, len(self.words))
        parent, word, first, far, size = extend(self.left, self.first[1:], self.first[1:], self.size[1:])
        return word, second[parent], first, far, size

    def longer(self, pairs: tuple[np.ndarray, ...]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Texts and counts of the phrases of three and four words in which every pair is one of ``pairs``."""
        one, two, first, far, size = pairs
        frequent = [np.zeros(len(self.left.before), bool) for _ in range(2)]
        for marks, start in zip(frequent, (first, far)):
            marks[spans(start, size)] = True
        parent, word, first, far, size = extend(self.left, first, far, size)
        keep = frequent[0][first]
        parent, word, first, far, size = (x[keep] for x in (parent, word, first, far, size))
        three = word, one[parent], two[parent]
        yield self.text(*three), size
        parent, word, far, first, size = extend(self.right, far, first, size)
        keep = frequent[1][far]
        yield self.text(*(w[parent[keep]] for w in three), word[keep]), size[keep]


def index_shards(docs: DataFrame, text: str, language: Column) -> DataFrame:
    """One row per shard: ``shard``, ``lang``, number of words, the distinct words and both directions of the index."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        waiting: dict[str, tuple[dict[bytes, int], list[np.ndarray], int]] = {}

        def finish(lang: str) -> pa.RecordBatch:
            nonlocal shard
            numbers, parts, _ = waiting.pop(lang)
            ring = np.concatenate(parts).astype(np.int64)
            shard += 1
            return pa.RecordBatch.from_arrays([
                pa.array([shard]), pa.array([lang]), pa.array([int((ring > 0).sum())]), pa.array([list(numbers)], pa.list_(pa.binary())),
                *[pa.array([pack_numbers(Contexts.of(way).before)]) for way in (ring, ring[::-1])]],
                ["shard", "lang", "n", "words", "left", "right"])

        for batch in batches:
            for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, parts, size = waiting.get(lang) or ({BREAK: 0}, [], 0)
                words = split_words(value.as_py())
                parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint32, len(words)))
                waiting[lang] = numbers, parts, size + len(words)
                if size + len(words) >= SHARD_WORDS:
                    yield finish(lang)
        for lang in list(waiting):
            yield finish(lang)

    return docs.select(F.coalesce(language, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).mapInArrow(
        index, "shard long, lang string, n long, words array<binary>, left binary, right binary")


def read_index(row: pa.Table) -> PhraseIndex:
    return PhraseIndex(row["words"].combine_chunks().flatten(), *[
        Contexts(unpack_numbers(row[way][0].as_py()).astype(np.int64)) for way in ("left", "right")])


def count_phrases(index: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``count`` of every word and phrase that occurs ``least`` times or more."""

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                own = read_index(row)
                one, two, _, _, size = own.pairs()
                for length, phrase, count in ((1, own.text(np.arange(1, len(own.words))), own.size[1:]), (2, own.text(one, two), size)):
                    n = len(phrase)
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(row["lang"][0], n), phrase, pa.repeat(pa.scalar(length, pa.int32()), n), pa.repeat(row["shard"][0], n),
                        pa.array(np.arange(n, dtype=np.int32)), pa.array(count)], ["lang", "phrase", "length", "shard", "place", "size"])

    listed = index.mapInArrow(short, "lang string, phrase binary, length int, shard long, place int, size long")
    # A phrase has one row per shard, so its rows are counted where they are and frequent ones go straight on.
    everywhere = Window.partitionBy("lang", "phrase")
    frequent = written(listed.withColumn("count", F.sum("size").over(everywhere)).where(F.col("count") >= least), "frequent-pairs")

    def extended(row: pa.Table, places: pa.Table) -> pa.Table:
        if not row.num_rows or not places.num_rows:
            return schema.empty_table()
        own, chosen = read_index(row), np.sort(places["place"].to_numpy())
        return pa.concat_tables([schema.empty_table(), *[
            pa.table([pa.repeat(row["lang"][0], len(size)), phrase, pa.repeat(pa.scalar(length, pa.int32()), len(size)), pa.array(size)],
                     schema=schema) for length, (phrase, size) in enumerate(own.longer(tuple(x[chosen] for x in own.pairs())), start=3)]])

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("length", pa.int32()), ("size", pa.int64())])
    pairs = frequent.where("length = 2").select("shard", "place")
    longer = (index.groupBy("shard").cogroup(pairs.groupBy("shard"))
              .applyInArrow(extended, "lang string, phrase binary, length int, size long")
              .groupBy("lang", "phrase", "length").agg(F.sum("size").alias("count")).where(F.col("count") >= least))
    counts = frequent.select("lang", "phrase", "length", "count").distinct().unionByName(longer)
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST_COUNT,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how often their parts occur together.

    A phrase that occurs ``a`` times is cut after its first 1, 2 or 3 words into parts that occur ``l`` and ``r`` times;
    the cut with the lowest ``2000000 a div (l + r)`` gives its ``score`` (the first of equal ones). Phrases of which 80
    in 100 occurrences or more lie within one longer frequent phrase are left out. Columns: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    index = written(index_shards(docs, text, F.col(language)), "phrase-index")
    counts = written(count_phrases(index, least), "phrase-counts")
    phrases = counts.where("length > 1").select("lang", "phrase", F.col("count").alias("a"), "length")
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    known = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))

    # What lies within a longer phrase also lies within one that is a single word longer and at least as frequent.
    within = (phrases.where("length > 2").select("lang", "a", F.explode(F.array(
        joined(F.lit(1), F.col("length") - 1), joined(F.lit(2), F.col("length") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * 80))

    cuts = alone.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"),
                       joined(F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    cuts = cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
    # Decimals, as the product may pass 64 bits.
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"),
                            (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase"))
    totals = index.groupBy("lang").agg(F.sum("n").alias("n"))
    return (lowest.withColumn("rank", place.cast("long")).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
