"""Exact token counts of every prefix of a text, by dynamic programming over a byte-pair vocabulary.

A byte-pair encoding has one last token at every prefix: the token ``t`` that ends there and that the encoder
leaves standing next to the last token of the shorter prefix before ``t``. So the count of a prefix is the count of
that shorter prefix plus one. The table answers "how many tokens has the text up to here" and "how far do n
tokens reach" without encoding again.

The encoder first splits a text into pieces (words, numbers, signs, white space) and encodes each alone. The table of
a piece is computed once and kept, since words repeat; a text's table is its pieces' tables laid end to end.

Rows: a NULL or empty text has no tokens and one prefix, the empty one. A special token's string inside a text
counts as that one token once it is complete and as ordinary characters before, which is the encoder's default.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
import regex
from tokenizers import Tokenizer

# The split pattern of the byte-level vocabulary.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}

# Entries kept per Python worker (about 250 bytes each) before the table of pieces starts anew.
MAX_PIECES = 700_000
MAX_PAIRS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Prefix token counts under one vocabulary file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file)["added_tokens"]]
        self.vocabulary = frozenset(vocabulary) - set(self.special)
        self.letters = dict(enumerate(byte_letters()))
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def stands(self, left: str, right: str) -> bool:
        """Whether the encoder leaves these two neighbouring tokens as they are."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        found = self.model.tokenize(left + right)
        stands = self.pairs[left, right] = len(found) == 2 and found[0].value == left
        return stands

    def piece(self, piece: str) -> tuple[int, ...]:
        """Token counts after 1, 2, ... characters of a piece."""
        raw = piece.encode("utf-8", "surrogatepass")
        letters = raw.decode("latin-1").translate(self.letters)
        vocabulary, pairs, stands = self.vocabulary, self.pairs, self.stands
        counts, last = [0], [""]
        for end in range(1, len(letters) + 1):
            start = end
            while True:
                start -= 1
                token = letters[start:end]
                if token not in vocabulary:
                    continue
                if start:
                    pair = (last[start], token)
                    if not (pairs[pair] if pair in pairs else stands(*pair)):
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        if len(raw) == len(piece):
            result = tuple(counts[1:])
        else:
            result = tuple(counts[i] for i in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece))
        if piece in CONTRACTIONS:  # cut short, the apostrophe and the letter are two pieces
            result = (1, *[2] * (len(piece) - 2), result[-1])
        if len(self.pieces) >= MAX_PIECES:
            self.pieces.clear()
        self.pieces[piece] = result
        return result

    def stretch(self, text: str) -> tuple[list[str], list[tuple[int, ...]]]:
        pieces, known = PIECES.findall(text), self.pieces.get
        return pieces, [known(p) or self.piece(p) for p in pieces]

    def fill(self, counts: np.ndarray, at: int, base: int, pieces: list[str], tables: list) -> int:
        """Write the counts of the prefixes that end inside or after these pieces; return the count after them."""
        for k, (piece, table) in enumerate(zip(pieces, tables)):
            counts[at + 1: at + 1 + len(piece)] = table
            counts[at + 1: at + 1 + len(piece)] += base
            if k and piece[0].isspace() and pieces[k - 1].isspace():
                # White space before a word is two pieces, but one while it ends the prefix.
                run = pieces[k - 1] + piece[0]
                counts[at + 1] = base - tables[k - 1][-1] + self.piece(run)[-1]
            at, base = at + len(piece), base + table[-1]
        return base

    def table(self, text: str) -> np.ndarray:
        """Token counts of all ``len(text) + 1`` prefixes."""
        counts, at, base = np.zeros(len(text) + 1, np.int64), 0, 0
        parts = self.split.split(text) if self.split else [text]
        marks = self.split.findall(text) if self.split else []
        for part, mark in zip(parts, [*marks, ""]):
            whole = part + mark
            room = np.zeros(len(whole) + 1, np.int64)
            self.fill(room, 0, 0, *self.stretch(whole))
            counts[at + 1: at + 1 + len(whole)] = base + room[1:]
            base += int(room[len(part)]) + bool(mark)
            at += len(whole)
            counts[at] = base
        return counts

    def total_and_reach(self, text: str, limit: int) -> tuple[int, int]:
        """The text's token count, and the length of its longest prefix of at most ``limit`` tokens."""
        if self.split and self.split.search(text):
            counts = self.table(text)
            return int(counts[-1]), int(np.flatnonzero(counts <= limit)[-1])
        pieces, tables = self.stretch(text)
        sums = [0, *accumulate(t[-1] for t in tables)]
        if sums[-1] <= limit:
            return sums[-1], len(text)
        # Only the piece in which the limit is passed, and one after it, can hold the last prefix within it.
        over = int(np.searchsorted(sums, limit, "right")) - 1
        near = slice(max(0, over - 1), over + 2)
        window, begin = pieces[near], sum(map(len, pieces[: near.start]))
        counts = np.zeros(sum(map(len, window)) + 1, np.int64)
        counts[0] = sums[near.start]
        self.fill(counts, 0, sums[near.start], window, tables[near])
        return sums[-1], begin + int(np.flatnonzero(counts <= limit)[-1])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per vocabulary and Python worker, with its tables of pieces."""
    return PrefixCounter(path)


def prefix_counts(text: Column, path: str) -> Column:
    """The whole table as ``array<int>``: entry ``i`` (from 0) is the token count of the first ``i`` characters."""

    @F.pandas_udf("array<int>")
    def tables(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(path)
        for texts in batches:
            yield pd.Series([count.table(t or "").astype(np.int32) for t in texts], dtype=object)

    return tables(text)


def tokens_before(table: Column, n_chars: Column | int) -> Column:
    """Token count of the first ``n_chars`` characters, from a stored table; NULL beyond the text."""
    return F.get(table, n_chars if isinstance(n_chars, Column) else F.lit(n_chars))


def chars_within(table: Column, limit: int) -> Column:
    """Length of the longest prefix of at most ``limit`` tokens, from a stored table."""
    fits = F.transform(table, lambda n, i: F.when(n <= limit, i))
    return F.array_max(fits)


def token_totals(docs: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``chars_within_limit`` to every row, keeping its other columns."""

    @F.pandas_udf("n_tokens long, chars_within_limit long")
    def totals(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = counter(path)
        for texts in batches:
            rows = [count.total_and_reach(t or "", limit) for t in texts]
            yield pd.DataFrame(rows, columns=["n_tokens", "chars_within_limit"], dtype="int64")

    found = docs.withColumn("_totals", totals(F.col(text)))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "chars_within_limit")],
                        "_totals.n_tokens", "_totals.chars_within_limit")
