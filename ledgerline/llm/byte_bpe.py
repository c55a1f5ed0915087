"""Byte-level BPE encoding and decoding in which every distinct word of the corpus is encoded once.

A text is cut into words (with the space before them), numbers, signs and white space by the vocabulary's split pattern,
and each of these is encoded on its own, so equal words have equal ids everywhere. Documents are read in blocks. A
block lists its distinct words and, for each of its documents, which word stands at which position. A shuffle by the words'
hashes brings equal words of all blocks together, where each is encoded once; their ids go back to the blocks that hold
them, and every document is put together by position. Words of one block with the same bucket of hashes travel as one
compressed row, and positions stay behind, so a very common word costs each block a few bytes, however often it occurs.

Decoding joins ids with the bytes of their tokens. The token table has the vocabulary's size, whatever the corpus, so
it is sent to every worker.

Rows: a NULL or empty text has no ids. Special tokens are not known here; their strings are ordinary text. Repeated keys
and repeated rows each keep their own row. Ids are unsigned 32-bit little-endian numbers in a binary column.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
import heapq
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import regex
import zstandard

# The split pattern of the byte-level vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_CHARS = 14_000_000
BUCKETS_PER_TASK = 4  # the words of one bucket are all that a task keeps while it encodes
COMMON = 4  # words that a block holds more often are numbered by frequency
SHORT = 192  # numbers below this fit into one byte when positions are packed


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also the order in which they are merged."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: of all neighbouring parts, the pair with the lowest rank is merged until none is a token."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts at each byte
    rank_at = lambda i: ranks.get(word[i:end[end[i]]], math.inf) if i >= 0 and end[i] < size else math.inf
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_at(i)) < math.inf]
    heapq.heapify(waiting)
    while waiting:
        _, i, until = heapq.heappop(waiting)
        # A pair is out of date once one of its parts has been merged into another.
        if end[i] is None or end[i] >= size or end[end[i]] != until:
            continue
        joined = end[i]
        end[i], end[joined] = until, None
        if until < size:
            before[until] = i
        for start in (before[i], i):
            if (rank := rank_at(start)) < math.inf:
                heapq.heappush(waiting, (rank, start, end[end[start]]))
    return [ranks[word[i:e]] for i, e in enumerate(end) if e is not None]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Small numbers compressed: their high bytes, mostly zeros, are put side by side first."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_positions(numbers: np.ndarray) -> bytes:
    """Word numbers by frequency, compressed: one byte each, and the lower bits of larger numbers put aside."""
    short = numbers < SHORT
    bits = max(8, int(numbers.max(initial=0)).bit_length() - 6 + 1)
    more = numbers[~short] - SHORT
    first = numbers.astype(np.uint8)
    first[~short] = SHORT + (more >> bits)
    head = zstandard.compress(first.tobytes(), 6)
    return b"".join([bytes([bits]), len(head).to_bytes(8, "little"), head, pack_numbers(more & ((1 << bits) - 1))])


def unpack_positions(packed: bytes) -> np.ndarray:
    size = 9 + int.from_bytes(packed[1:9], "little")
    numbers = np.frombuffer(zstandard.decompress(packed[9:size]), np.uint8).astype(np.int64)
    long = numbers >= SHORT
    numbers[long] = ((numbers[long] - SHORT) << packed[0]) + unpack_numbers(packed[size:]) + SHORT
    return numbers


def index_words(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Rows of two kinds for each block: one per bucket with the distinct words whose hashes fall into it, and one for the
    documents, whose bucket is -1.

    ``sizes`` and ``data`` hold the bucket's words, or else the documents' numbers of words and the word numbers of all
    positions in turn. ``order`` gives the common words' numbers in the order in which the buckets hold all words, with the
    number of common words in place of each rare one; those are numbered on from there.
    """
    kind = docs.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([len(t.as_py() or "") for t in batch.column(1)], np.int64)
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_CHARS)) + 1):
                own = batch.slice(int(rows[0]), len(rows)) if len(rows) else batch
                numbers: dict[str, int] = {}
                positions, lengths = [np.zeros(0, np.uint32)], []
                for value in own.column(1):
                    found = PIECES.findall(value.as_py() or "")
                    positions.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.uint32, len(found)))
                    lengths.append(len(found))
                positions = np.concatenate(positions)
                words = [w.encode() for w in numbers]
                bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
                # Words in alphabetical order within each bucket take less room.
                order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
                order = order[np.argsort(bucket[order], kind="stable")]
                # Common words get the lowest numbers, so their positions take a byte; rare ones follow in bucket order.
                times = np.bincount(positions, minlength=len(words))
                common = np.flatnonzero(times > COMMON)
                common = common[np.argsort(-times[common], kind="stable")]
                rank = np.full(len(words), len(common))
                rank[common] = np.arange(len(common))
                places = rank[order]
                rank[order[places == len(common)]] = np.arange(len(common), len(words))
                parts = [part for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)]
                held = [[words[i] for i in part] for part in parts]
                n = len(parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n + 1, block)), pa.array([*(int(bucket[part[0]]) for part in parts), -1], pa.int32()),
                    pa.array([*(pack_numbers(np.array(list(map(len, w)))) for w in held), pack_numbers(np.array(lengths))], pa.binary()),
                    pa.array([*(zstandard.compress(b"".join(w), 3) for w in held), pack_positions(rank[positions])], pa.binary()),
                    pa.array([None] * n + [pack_numbers(places)], pa.binary()),
                    pa.array([None] * n + [own.column(0).to_pylist()], pa.list_(own.column(0).type))],
                    ["block", "bucket", "sizes", "data", "order", "keys"])
                block += 1

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        index, f"block long, bucket int, sizes binary, data binary, order binary, keys array<{kind}>")


def edges_of(lengths: np.ndarray) -> np.ndarray:
    """Where ranges of these lengths, laid end to end, begin and end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges end to end, each given by its start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def cut(edges: np.ndarray, data: np.ndarray) -> pa.Array:
    """A binary column whose values are the bytes between neighbouring edges."""
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [
        None, pa.py_buffer(edges.astype(np.int64).tobytes()), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def encode(docs: DataFrame, path: str, key: str, text: str = "text") -> DataFrame:
    """Token ids of every text under the rank file at ``path``: the key, ``n_tokens`` and ``ids``."""
    buckets = BUCKETS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = index_words(docs, key, text, buckets)
    columns = index.columns
    # Words go to their bucket's task; the documents' rows pass it on their way back to the block.
    target = F.when(F.col("bucket") >= 0, F.col("bucket").cast("long")).otherwise(F.col("block"))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known, current = read_ranks(path), {}, None
        for batch in batches:
            sizes, data = [], []
            for bucket, lengths, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if bucket < 0:
                    sizes.append(lengths)
                    data.append(words)
                    continue
                if bucket != current:
                    known, current = {}, bucket
                edges, words = edges_of(unpack_numbers(lengths)).tolist(), zstandard.decompress(words)
                ids = []
                for start, end in zip(edges, edges[1:]):
                    word = words[start:end]
                    if word not in known:
                        known[word] = encode_word(word, ranks)
                    ids.append(known[word])
                sizes.append(pack_numbers(np.array(list(map(len, ids)))))
                data.append(pack_numbers(np.array([i for own in ids for i in own])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.binary()), pa.array(data, pa.binary()),
                                              *batch.columns[4:]], columns)

    encoded = index.repartition(target).sortWithinPartitions("bucket").mapInArrow(encode_words, index.schema)
    kind = docs.schema[key].dataType.simpleString()

    def assemble(block: pa.Table) -> pa.Table:
        block = block.sort_by("bucket")
        row, known = block.slice(0, 1).combine_chunks(), block.slice(1)
        join = lambda column: np.concatenate([np.zeros(0, "<u4"), *map(unpack_numbers, column.to_pylist())])
        lengths, order = (unpack_numbers(row[n][0].as_py()) for n in ("sizes", "order"))
        positions = unpack_positions(row["data"][0].as_py())
        order, common = order.astype(np.int64), int(order.max(initial=0))
        order[order == common] = np.arange(common, len(order))
        by_bucket, ids = join(known["sizes"]).astype(np.int64), join(known["data"])
        size, start = np.empty_like(by_bucket), np.empty_like(by_bucket)
        size[order], start[order] = by_bucket, np.cumsum(by_bucket) - by_bucket
        per_word = size[positions]
        edges = edges_of(per_word)[edges_of(lengths)]
        return pa.table([row["keys"].chunk(0).flatten(), pa.array(np.diff(edges)), cut(edges * 4, ids[spans(start[positions], per_word)])],
                        names=[key, "n_tokens", "ids"])

    return encoded.groupBy("block").applyInArrow(
        assemble, f"`{key}` {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that the ids stand for, as binary (a part of a text need not be valid UTF-8)."""
    columns = [c for c in encoded.columns if c != name]
    schema = encoded.select(*[F.col(f"`{c}`") for c in columns]).withColumn(name, F.lit(b"")).schema

    def join_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(path)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        tokens = pa.array(table, pa.binary())
        for batch in batches:
            texts = [np.frombuffer(i or b"", "<u4") for i in batch.column(columns.index(ids)).to_pylist()]
            joined = tokens.take(pa.array(np.concatenate([np.zeros(0, "<u4"), *texts])))
            # The tokens' bytes lie end to end, so a text is all that lies between its first and last token.
            edges = np.frombuffer(joined.buffers()[1], np.int32)[edges_of(np.array(list(map(len, texts)), np.int64))]
            column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(edges.tobytes()), joined.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*columns, name])

    return encoded.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(join_tokens, schema)
