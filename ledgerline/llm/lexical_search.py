"""Exact ranked search for the documents that fit a set of queries best, with ball trees that skip most of them.

A document scores the sum, over a query's terms, of the term's weight times how much of the document the term makes up.
So a score is an inner product of two sparse vectors, with whole numbers only. Documents are taken in blocks, and each
block is split into a tree of balls: a ball has a centre and a radius, and no document inside can score more than the
centre does plus the radius times the query's length. Terms are dealt to groups with a radius each, so that a ball is no
wider than its documents differ in the query's own terms, and rare terms, which weigh most, shape the tree. For every query the ball with the highest bound is opened first;
once no bound reaches the last place among the best so far, the rest of the tree is skipped. Documents of opened leaves
are scored exactly.

Bounds are rounded up by more than their floating-point error, and balls whose bound only equals the last place are opened
too, as ties go to the smaller key. So the result is that of scoring every document.

Queries are few beside the corpus, but their size is checked: beyond ``BLOCK_TERMS`` words they are answered in blocks, each
with a pass of its own over the documents.

Rows: terms are runs of ASCII letters and digits and of all other characters, A-Z in lower case. A NULL text has none. A
query whose rows repeat counts once; of different texts under one id the smallest counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import written

BLOCK_TERMS = 20_000
BLOCK_DOCS = 4096
LEAF_DOCS = 16
GROUPS = 4096
ROWS_AT_ONCE = 512

# Letters and digits stand for themselves, A-Z for a-z, other ASCII characters end a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class Vectors:
    """Sparse rows of whole numbers: the terms and values of row ``i`` lie between ``edges[i]`` and ``edges[i + 1]``."""

    def __init__(self, edges: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.edges, self.terms, self.values = edges, terms, values

    def take(self, rows: np.ndarray) -> "Vectors":
        length = (self.edges[1:] - self.edges[:-1])[rows]
        edges = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(self.edges[rows] - edges[:-1], length) + np.arange(edges[-1])
        return Vectors(edges, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Product of rows ``first`` to ``last`` with a dense vector. No row may be empty."""
        edges = self.edges[first:None if last is None else last + 1]
        part = slice(edges[0], edges[-1])
        return np.add.reduceat(self.values[part] * dense[self.terms[part]], edges[:-1] - edges[0])


class BallTree:
    """Balls over a block of documents; the documents of a ball lie side by side in ``order``."""

    def __init__(self, rows: Vectors, n_terms: int):
        self.n_terms = n_terms
        self.order = np.arange(len(rows.edges) - 1)
        self.balls: list[tuple[int, int, int]] = []  # first and last row, and the number of the first of two parts
        self.centres, self.radii = [], []
        self.rows = rows
        self.add(0, len(self.order))
        waiting = [0]
        while waiting:
            ball = waiting.pop()
            first, last, _ = self.balls[ball]
            if last - first <= LEAF_DOCS:
                continue
            self.split(first, last, self.centres[ball])
            middle = (first + last) // 2
            self.balls[ball] = first, last, len(self.balls)
            waiting += [len(self.balls), len(self.balls) + 1]
            self.add(first, middle)
            self.add(middle, last)
        self.rows = rows.take(self.order)
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def split(self, first: int, last: int, centre: np.ndarray) -> None:
        """Put rows near one of two far apart documents before those near the other."""
        own = self.rows.take(self.order[first:last])
        squares = np.add.reduceat(own.values.astype(float) ** 2, own.edges[:-1])

        def dense(row: int) -> np.ndarray:
            vector = np.zeros(self.n_terms)
            part = slice(own.edges[row], own.edges[row + 1])
            vector[own.terms[part]] = own.values[part]
            return vector

        one = dense(int((squares - 2 * own.dot(centre)).argmax()))
        other = dense(int((squares - 2 * own.dot(one)).argmax()))
        self.order[first:last] = self.order[first:last][np.argsort(own.dot(other - one), kind="stable")]

    def add(self, first: int, last: int) -> None:
        own = self.rows.take(self.order[first:last])
        count = last - first
        centre = np.bincount(own.terms, own.values, self.n_terms) / count
        # Squared distance to the centre by group: the centre's own length, corrected where the document has a term.
        row = np.repeat(np.arange(count), np.diff(own.edges))
        at = centre[own.terms]
        apart = (own.values - at) ** 2 - at ** 2
        length = np.bincount(np.arange(self.n_terms) % GROUPS, centre ** 2, GROUPS)
        widest = np.full(GROUPS, -np.inf)
        for start in range(0, count, ROWS_AT_ONCE):
            rows = min(ROWS_AT_ONCE, count - start)
            part = slice(own.edges[start], own.edges[start + rows])
            by_group = np.bincount((row[part] - start) * GROUPS + own.terms[part] % GROUPS, apart[part], rows * GROUPS)
            widest = np.maximum(widest, by_group.reshape(rows, GROUPS).max(0))
        widest += length
        self.balls.append((first, last, -1))
        self.centres.append(centre)
        # The squares' rounding errors are a tiny share of the lengths they are taken from.
        self.radii.append(np.sqrt(np.maximum(widest, 0) + 1e-9 * (length + np.abs(widest)) + 1))

    def search(self, terms: np.ndarray, times: np.ndarray, dense: np.ndarray, keys: list, best: list, limit: int) -> int:
        """Bring ``best``, a heap of (score, reversed key), up to date for one query; returns the documents scored.

        ``dense`` must hold how often the query has each term, and zeros elsewhere.
        """
        reach = np.sqrt(np.bincount(terms % GROUPS, times.astype(float) ** 2, GROUPS))
        near = np.flatnonzero(reach)
        bounds = (self.centres[:, terms] @ times + self.radii[:, near] @ reach[near]) * (1 + 1e-9) + 1
        scored, waiting = 0, [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            if -bound < (best[0][0] if len(best) == limit else 1):
                break
            first, last, parts = self.balls[ball]
            if parts >= 0:
                for part in (parts, parts + 1):
                    heapq.heappush(waiting, (-bounds[part], part))
                continue
            scored += last - first
            scores = self.rows.dot(dense, first, last)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == limit else 1)):
                found = (int(scores[i]), Reversed(keys[self.order[first + i]]))
                (heapq.heappush if len(best) < limit else heapq.heappushpop)(best, found)
        return scored


class Reversed:
    """A key that sorts the other way round, so that of equal scores the largest key is dropped first."""

    __slots__ = ("key",)

    def __init__(self, key):
        self.key = key

    def __lt__(self, other: "Reversed") -> bool:
        return other.key < self.key


def term_counts(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``key``, number of terms, and which terms of the vocabulary a document holds how often; texts without terms are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for at, value in enumerate(batch.column(1)):
                if words := split_terms(value.as_py()):
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    terms = np.fromiter(found, np.int32, len(found))
                    times = np.fromiter(found.values(), np.int32, len(found))
                    rows.append((at, len(words), terms.tobytes(), times.tobytes()))
            at, length, terms, times = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at, pa.int64())), pa.array(length, pa.int64()), pa.array(terms, pa.binary()),
                pa.array(times, pa.binary())], ["key", "n", "terms", "times"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        count, f"key {kind}, n long, terms binary, times binary")


def document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    held = np.zeros(n_terms, np.int64)
    for term, docs in counts.select("terms").mapInArrow(add_up, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        held[term] = docs
    return held


def search_block(docs: DataFrame, key: str, text: str, queries: list[tuple], limit: int) -> DataFrame:
    """The best documents of each partition for each query: ``query`` (its number), ``key`` and ``score``."""
    words = [Counter(split_terms(t)) for _, t in queries]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    n_terms = max(1, len(vocabulary))
    counts = written(term_counts(docs, key, text, vocabulary), "document-terms")
    n_docs, all_terms = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = document_frequencies(counts, n_terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    wanted = [(np.array([vocabulary[w] for w in own], np.int64), np.array(list(own.values()), np.int64)) for own in words]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))
    kind = docs.schema[key].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        best: list[list] = [[] for _ in wanted]
        dense = np.zeros(n_terms, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                rows = batch.slice(start, BLOCK_DOCS)
                rows = rows.filter(pa.compute.greater(pa.compute.binary_length(rows.column(2)), 0))
                if not rows.num_rows:
                    continue
                sizes = np.asarray(pa.compute.binary_length(rows.column(2))).astype(np.int64) // 4
                terms, times = (np.frombuffer(b"".join(rows.column(i).to_pylist()), np.int32).astype(np.int64) for i in (2, 3))
                length = 100 - 25 + (25 * np.asarray(rows.column(1)) * n_docs) // all_terms
                values = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * np.repeat(length, sizes)))
                tree = BallTree(Vectors(np.concatenate([[0], np.cumsum(sizes)]), terms, values), n_terms)
                keys = rows.column(0).to_pylist()
                for heap, (own, often) in zip(best, wanted):
                    if len(own):
                        dense[own] = often
                        tree.search(own, often, dense, keys, heap, limit)
                        dense[own] = 0
        found = [(query, place.key, score) for query, heap in enumerate(best) for score, place in heap]
        query, own, score = zip(*found) if found else ((),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(own, batch_type), pa.array(score, pa.int64())],
                                         ["query", "key", "score"])

    batch_type = counts.limit(0).toArrow().schema.field("key").type
    return counts.mapInArrow(search, f"query int, key {kind.simpleString()}, score long")


def best_documents(docs: DataFrame, queries: DataFrame, key: str, query_key: str, limit: int = 20, text: str = "text",
                   query_text: str = "text") -> DataFrame:
    """Each query's ``limit`` highest-scoring documents with a score above 0, equal scores by key.

    Columns: the query's key, ``rank`` from 1, the document's key and ``score``. With N documents that have terms, L terms
    in all of them, and a document of n terms, a term that df documents hold weighs ``floor(1000 ln((2N+2)/(2df+1)))``. If
    the document holds it tf times, it adds that weight times ``10^9 tf div (1000 tf + 12 m)`` with
    ``m = 75 + 25 n N div L``; repeated query terms add up.
    """
    spark = docs.sparkSession
    queries = queries.groupBy(F.col(query_key).alias("id")).agg(F.min(query_text).alias("text"))
    size = queries.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    blocks = int(size // BLOCK_TERMS) + 1
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block) if blocks > 1 else queries
        rows = [(r.id, r.text) for r in part.collect()]
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query int, id {queries.dtypes[0][1]}")
        hits = search_block(docs, key, text, rows, limit).join(F.broadcast(names), "query")
        found = hits if found is None else found.unionByName(hits)
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("score").desc(), "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= limit).select(
        F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")
