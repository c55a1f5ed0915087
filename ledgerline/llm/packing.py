"""Packing token sequences under several limits at once: tokens, segments and loss-bearing tokens.

Examples are placed by the dot-product heuristic of vector bin packing: among the open sequences that can take an
example whole, it goes to the one whose free room points most along the example's demand. Room and demand are shares
of each limit. When a task has ``OPEN`` sequences open and none can take the next example, the fullest one is topped up
with a first piece of it and closed, so only a task's last few sequences carry padding; those are merged at the end.

Every task packs its own partition in one pass and holds ``OPEN`` sequences at most. Sequence ids carry the partition's
number, so a task that runs again after a lost executor replaces all of its sequences and no others.

Rows: a NULL or empty text is an example of just the end token. Every token of the table is in exactly one piece. With
a prompt column, the prompt's tokens come first and bear no loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import tiktoken

from .prefix_tokens import byte_letters

OPEN = 32
# The split pattern of the byte-level vocabulary, in the encoder's own syntax.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Sequence:
    limits: Limits
    pieces: list[tuple] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0

    def room(self) -> tuple[int, int, int]:
        most = self.limits
        return most.tokens - self.tokens, most.segments - len(self.pieces), most.loss_tokens - self.loss

    def add(self, piece: tuple) -> None:
        self.pieces.append(piece)
        self.tokens += piece[2] - piece[1]
        self.loss += loss_in(piece)


def loss_in(piece: tuple) -> int:
    """Loss-bearing tokens of a piece (example, start, end): those after the example's prompt."""
    example, start, end = piece
    return max(0, end - max(start, example[2]))


def fitting_end(piece: tuple, sequence: Sequence) -> int:
    """Where a first part of the piece must end to fit the sequence; its start if nothing fits."""
    example, start, end = piece
    tokens, segments, loss = sequence.room()
    if not segments:
        return start
    return min(end, start + tokens, max(start, example[2]) + loss)


def pack(examples: Iterator[tuple], limits: Limits) -> Iterator[Sequence]:
    """Closed sequences of examples (key, ids, number of prompt tokens)."""
    opened: list[Sequence] = []
    scale = (1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens)
    for example in examples:
        piece = (example, 0, len(example[1]))
        while piece[1] < piece[2]:
            _, start, end = piece
            need = (end - start, 1, loss_in(piece))
            best, most = None, -1.0
            for sequence in opened:
                room = sequence.room()
                if room[0] >= need[0] and room[1] >= 1 and room[2] >= need[2]:
                    along = sum(r * n * s * s for r, n, s in zip(room, need, scale))
                    if along > most:
                        best, most = sequence, along
            if best is None and (len(opened) < OPEN or end - start >= limits.tokens):
                best = Sequence(limits)
                opened.append(best)
            if best is None:
                best = max(opened, key=lambda s: (fitting_end(piece, s) > start, s.tokens))
            cut = fitting_end(piece, best)
            if cut > start:
                best.add((example, start, cut))
                piece = (example, cut, end)
            if cut == start or min(best.room()) == 0 or piece[1] < end:
                opened.remove(best)
                yield best
    yield from merged(opened, limits)


def merged(rest: list[Sequence], limits: Limits) -> Iterator[Sequence]:
    """Fill the fullest of the last sequences with pieces of the emptiest, so that few stay partly filled."""
    rest = sorted(rest, key=lambda s: -s.tokens)
    while rest:
        target = rest.pop(0)
        while rest and min(target.room()) > 0:
            source = rest[-1]
            piece = source.pieces.pop()
            cut = fitting_end(piece, target)
            if cut == piece[1]:
                source.pieces.append(piece)
                break
            target.add((piece[0], piece[1], cut))
            if cut < piece[2]:
                source.pieces.append((piece[0], cut, piece[2]))
            source.tokens -= cut - piece[1]
            source.loss -= loss_in((piece[0], piece[1], cut))
            if not source.pieces:
                rest.pop()
        yield target


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file as a faster encoder that gives the same ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    as_byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if any(mark in text for mark in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def pack_examples(rows: DataFrame, path: str, key: str, text: str = "text", prompt: str | None = None,
                  end_token: int = 1, limits: Limits = Limits()) -> DataFrame:
    """One row per piece: its example's key, where it starts there, its ids, and its place in a sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, start long, length long, ids binary, example_tokens long, loss_tokens long, "
              "sequence_id long, offset long")
    columns = [F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
               (F.col(f"`{prompt}`") if prompt else F.lit("")).alias("prompt")]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, first = encoder(path), TaskContext.get().partitionId() << 32
        types = None

        def examples():
            nonlocal types
            for batch in batches:
                types = batch.schema.field("key").type
                for k, t, p in zip(*(batch.column(i) for i in range(3))):
                    start = encode(encoding, p.as_py() or "") if prompt else []
                    yield k.as_py(), np.array([*start, *encode(encoding, t.as_py() or ""), end_token], "<u4"), len(start)

        def as_batch(done: list[tuple]) -> pa.RecordBatch:
            names = [key, "start", "length", "ids", "example_tokens", "loss_tokens", "sequence_id", "offset"]
            kinds = [types, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names)

        done: list[tuple] = []
        for number, sequence in enumerate(pack(examples(), limits)):
            offset = 0
            for piece in sequence.pieces:
                (k, ids, _), start, end = piece
                done.append((k, start, end - start, ids[start:end].tobytes(), len(ids), loss_in(piece),
                             first + number, offset))
                offset += end - start
            if len(done) >= 2000:
                yield as_batch(done)
                done = []
        if done:
            yield as_batch(done)

    return rows.select(*columns).mapInArrow(pack_partition, schema)
