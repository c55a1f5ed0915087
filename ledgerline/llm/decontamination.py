"""Finding test passages in training texts by spaced-seed hashing.

A spaced seed is a fixed mask over neighbouring words that hashes some positions and ignores the others, so a window
still matches when a word at an ignored position was replaced. All windows of the test items are hashed under a few
masks; every window of every document is hashed the same way and looked up. Around each hit, the item is laid on the
document without gaps, and the best stretch counts one for an equal word and minus four for a replaced one. The item
is reported if that stretch has at least ``MIN_WORDS`` equal words (or all but one fifth of a shorter item), or if at
least four fifths of all its words are equal where it lies.

Test items are small beside the corpus, but their size is checked: beyond ``BLOCK_WORDS`` words they are taken in
blocks, each broadcast and held against all documents in a pass of its own.

Rows: words are runs of letters and digits in lower case. A NULL or empty text matches nothing, and test items of
fewer than ``SHORTEST`` words are not searched for, since such phrases occur everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
import re

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written

WORD = re.compile(r"\w+")
# Any two positions are ignored by one of the masks, and any three words of 15 by one of them at some place. So an item
# with up to a fifth of its words replaced always has a window that matches.
MASKS = ("0110011011", "1011100101", "1010111001", "1111010100", "0101110101", "0011101110", "1001001111", "1110100011",
         "1100111010")
SPAN = 10
MIN_WORDS = 13
SHORTEST = 5
REPLACED = -4
BLOCK_WORDS = 650_000
TEXTS_AT_ONCE = 500
FIELDS = ("item_id", "start_word", "n_words", "n_equal")
FOUND = "array<struct<item_id: {kind}, start_word: int, n_words: int, n_equal: int>>"


def masks_for(length: int) -> list[str]:
    """Masks for an item of so many words: a short one has its own, which leave out each word once."""
    if length >= SPAN:
        return list(MASKS)
    return ["1" * i + "0" + "1" * (length - i - 1) for i in range(length)]


def mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of each window's words at the mask's set positions."""
    windows = max(0, len(words) - len(mask) + 1)
    total = np.full(windows, len(mask), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            total = mix(total + words[i:i + windows])
    return total


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and number of equal words of the stretch with the best score."""
    scores = np.concatenate([[0], np.cumsum(np.where(equal, 1, REPLACED))])
    gains = scores - np.minimum.accumulate(scores)
    end = int(gains.argmax())
    start = int(scores[:end + 1].argmin()) if end else 0
    return start, end, int(equal[start:end].sum())


class TestItems:
    """Test items with their hashed windows, ready to be looked up."""

    def __init__(self, items: list[tuple]):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.words, hashes, places = [], [], [], []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) < SHORTEST:
                continue
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            self.ids.append(item_id)
            self.words.append(np.array(numbers, np.uint64))
        lengths = sorted({min(len(w), SPAN) for w in self.words})
        self.masks = [mask for n in lengths for mask in masks_for(n)]
        for item, words in enumerate(self.words):
            for mask in masks_for(len(words)):
                own = seed_hashes(words, mask) ^ np.uint64(self.masks.index(mask))
                hashes.append(own)
                places.append(np.stack([np.full(len(own), item), np.arange(len(own))], 1))
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.places = np.concatenate(places) if places else np.zeros((0, 2), np.int64)
        order = self.hashes.argsort(kind="stable")
        self.hashes, self.places = self.hashes[order], self.places[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def find(self, texts: pd.Series) -> list[list[tuple]]:
        """Items found in each text, as (item id, start word, words, equal words)."""
        number, flat, ends = self.vocabulary.get, [], []
        for text in texts:
            flat += [number(w, 0) for w in WORD.findall(text.lower())] if text else []
            ends.append(len(flat))
        words, ends = np.array(flat, np.uint64), np.array(ends)
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        laid = set()
        for k, mask in enumerate(self.masks):
            hashes = seed_hashes(words, mask) ^ np.uint64(k)
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
            low = np.searchsorted(self.hashes, hashes[maybe], "left")
            high = np.searchsorted(self.hashes, hashes[maybe], "right")
            for at, first, last in zip(maybe[high > low], low[high > low], high[high > low]):
                doc = int(np.searchsorted(ends, at, "right"))
                laid.update((doc, int(item), int(at) - int(place)) for item, place in self.places[first:last])
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        best: dict[tuple[int, int], tuple] = {}
        for doc, item, shift in laid:
            own = self.words[item]
            low, high = max(shift, int(begins[doc])), min(shift + len(own), int(ends[doc]))
            if high <= low:
                continue
            same = words[low:high] == own[low - shift:high - shift]
            start, end, equal = best_stretch(same)
            most = -(-4 * len(own) // 5)
            if same.sum() >= most:  # the whole item, from its first equal word to its last
                start, end, equal = int(same.argmax()), len(same) - int(same[::-1].argmax()), int(same.sum())
            if equal >= min(MIN_WORDS, most) and equal > best.get((doc, item), (0,) * 4)[3]:
                best[doc, item] = (self.ids[item], low - int(begins[doc]) + start, end - start, equal)
        for (doc, _), row in sorted(best.items()):
            found[doc].append(row)
        return found


def finder(shared: Broadcast, kind: str):
    """The search of one block of test items as a column function."""

    @F.pandas_udf(kind)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                found += shared.value.find(texts.iloc[i:i + TEXTS_AT_ONCE])
            yield pd.Series([[dict(zip(FIELDS, row)) for row in rows] for rows in found], dtype=object)

    # Otherwise a filter on what is found would search every text twice.
    return find.asNondeterministic()


def with_test_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                    name: str = "test_items") -> DataFrame:
    """Add ``name``: the test items found in each document's text, with where they start and how much is equal."""
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col("text"))
    kind = FOUND.format(kind=items.schema["item_id"].dataType.simpleString())
    words = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    blocks = int(words // BLOCK_WORDS) + 1
    docs = docs.withColumn(name, F.array().cast(kind))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        shared = spark.sparkContext.broadcast(TestItems([tuple(r) for r in part.collect()]))
        docs = docs.withColumn(name, F.concat(name, finder(shared, kind)(F.col(text))))
        if blocks > 1:
            docs = written(docs, "searched")
    return docs
