"""Near-duplicate texts: a similarity join on word n-grams with Bayesian pruning.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is 0.8 or more. Texts with equal
sets are one class from the start. Every class has a signature of MinHash values, and classes that agree in a band of
them are candidates. A candidate pair's values are compared a few at a time: after each step, the matches so far give
the posterior probability that the similarity reaches the threshold, and a pair that falls below ``TOLERANCE`` is
dropped. The pairs left are verified exactly on their shingle sets.

Large groups are settled by leaders. Jaccard distance is a metric, so two texts that are both more than 0.9 similar to
one leader are at least 0.8 similar to each other. Each member of a crowded band is compared with one leader; those near
it form a core, whose members are all linked and are counted, never compared. What is left of a crowded band is dealt to
blocks of about ``BLOCK``; every two blocks meet in one place, but for two of the same core, and only counts and a
spanning forest of the links leave it, never the pairs. A pair that shares several bands is taken in the first of them
only.

Rows: words are separated by white space and compared in lower case. A text of fewer than five words is one shingle.
NULL, empty and blank texts have no shingles; each is its own group without links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import xxhash

from .common import written
from .components import connected_components

WIDTH = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4
VALUES = BANDS * ROWS
STEP = 16
TOLERANCE = 1e-6
BLOCK = 256
CORE = (1 + THRESHOLD) / 2  # two sets that are more similar than this to a third reach the threshold with each other

_random = np.random.default_rng(20240101)
FACTORS = _random.integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, VALUES, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct word shingles."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count, total = max(1, len(words) - WIDTH + 1), np.uint64(min(len(words), WIDTH))
    for i in range(min(len(words), WIDTH)):
        total = (total ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(hashes), 1024):
        values = (hashes[i:i + 1024, None] * FACTORS + SHIFTS) >> np.uint64(32)
        np.minimum(least, values.min(0).astype(np.uint32), out=least)
    return least


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among ``compared`` values with which a pair may still reach the threshold.

    With a flat prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1) posterior. Its probability above
    the threshold t is that of at most m successes in n + 1 draws with chance t.
    """
    above = 0.0
    for matches in range(compared + 1):
        above += comb(compared + 1, matches) * threshold ** matches * (1 - threshold) ** (compared + 1 - matches)
        if above >= tolerance:
            return matches
    return compared


FLOORS = [(n, least_matches(n)) for n in range(STEP, VALUES + 1, STEP)]


def candidates(members: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a meeting's members that survive the pruning, as two arrays of positions."""
    values, blocks, cores, band = members["signature"], members["block"], members["core"], int(members["band"][0])
    left, right = np.triu_indices(len(values), 1)
    open_pairs = cores[left] != cores[right]
    if blocks[0] != members["other"][0]:
        open_pairs &= blocks[left] != blocks[right]
    left, right = left[open_pairs], right[open_pairs]
    keep_left, keep_right = [left[:0]], [right[:0]]
    for i in range(0, len(left), 20_000):
        a, b = left[i:i + 20_000], right[i:i + 20_000]
        matches = np.zeros(len(a), np.int64)
        for compared, floor in FLOORS:
            part = slice(compared - STEP, compared)
            matches += (values[a, part] == values[b, part]).sum(1)
            may = matches >= floor
            a, b, matches = a[may], b[may], matches[may]
        if band and len(a):
            earlier = (values[a, :band * ROWS] == values[b, :band * ROWS]).reshape(len(a), band, ROWS).all(2).any(1)
            a, b = a[~earlier], b[~earlier]
        keep_left.append(a)
        keep_right.append(b)
    return np.concatenate(keep_left), np.concatenate(keep_right)


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def near_leader(members: dict[str, np.ndarray]) -> list[tuple]:
    """Followers that belong to the core of the leader they meet, with that leader."""
    head = int(np.flatnonzero(members["leads"])[0])
    leader, found = np.frombuffer(members["shingles"][head], np.uint64), []
    for i in np.flatnonzero(~members["leads"].astype(bool)).tolist():
        own = np.frombuffer(members["shingles"][i], np.uint64)
        common = in_common(own, leader)
        if common > CORE * (len(own) + len(leader) - common):
            found.append((int(members["rep"][i]), int(members["rep"][head])))
    return found


def links(members: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verify pairs exactly; return each member's number of linked documents and its root in a spanning forest."""
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    count, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(left.tolist(), right.tolist()):
        a, b = sets[i], sets[j]
        if min(len(a), len(b)) < THRESHOLD * max(len(a), len(b)):
            continue
        common = in_common(a, b)
        if common >= THRESHOLD * (len(a) + len(b) - common):
            count[i] += members["copies"][j]
            count[j] += members["copies"][i]
            root[top(i)] = top(j)
    return count, np.array([top(i) for i in range(len(sets))])


def each_meeting(batches: Iterator[pa.RecordBatch], answer: Callable[[dict], list[tuple]],
                 schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Call ``answer`` with the columns of each run of rows of one ``meeting``; the rows must come sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        found, rest = answered(rest, answer, last=False)
        if found:
            yield as_batch(found, schema)
    if rest is not None and rest.num_rows:
        found, _ = answered(rest, answer, last=True)
        if found:
            yield as_batch(found, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def answered(table: pa.Table, answer: Callable, last: bool) -> tuple[list[tuple], pa.Table]:
    """Answers for all complete meetings of a table, and the rows of the one that may go on."""
    columns = {}
    for name in table.column_names:
        column = table[name].combine_chunks()
        columns[name] = (np.array(column.to_pylist(), object) if pa.types.is_binary(column.type)
                         else column.to_numpy(zero_copy_only=False))
    if "signature" in columns:
        joined = b"".join(columns["signature"])
        columns["signature"] = np.frombuffer(joined, np.uint32).reshape(table.num_rows, VALUES)
    meetings = columns["meeting"]
    edges = [0, *(np.flatnonzero(meetings[1:] != meetings[:-1]) + 1).tolist(), len(meetings)]
    complete = len(edges) - 1 if last else len(edges) - 2
    found = []
    for start, stop in zip(edges[:complete], edges[1:]):
        if stop - start > 1:
            found += answer({name: column[start:stop] for name, column in columns.items()})
    return found, table.slice(edges[complete])


def shared_bands(reps: DataFrame) -> DataFrame:
    """The bands that classes share with others: ``rep``, ``band``, ``value`` and ``size``, the number that share it."""
    width = ROWS * 4
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width))).alias("value")))
    keys = reps.select("rep", F.explode(bands).alias("key")).select("rep", "key.*")
    return keys.join(keys.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1"), ["band", "value"])


def followers(shared: DataFrame) -> DataFrame:
    """Where the members of crowded bands meet a leader: ``meeting``, ``rep`` and ``leads``.

    A band is led by the member that is in the most crowded bands, so by one in the middle of its group. A class follows
    the leader of most of its bands. The followers of one leader are dealt to several meetings, each with the leader.
    """
    crowded = shared.where(F.col("size") > BLOCK)
    central = crowded.groupBy("rep").agg(F.count("*").alias("bands"))
    leaders = crowded.join(central, "rep").groupBy("band", "value").agg(
        F.max(F.struct("bands", (-F.col("rep")).alias("least"))).alias("top"))
    chosen = (crowded.join(leaders, ["band", "value"]).groupBy("rep", (-F.col("top.least")).alias("leader")).count()
              .groupBy("rep").agg(F.max(F.struct("count", "leader"))["leader"].alias("leader")))
    chosen = written(chosen, "followers")
    parts = chosen.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("rep"), "parts").cast("int")
    return (chosen.join(parts, "leader")
            .select(F.xxhash64("leader", own).alias("meeting"), "rep", F.lit(False).alias("leads"))
            .unionByName(parts.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
                F.xxhash64("leader", "part").alias("meeting"), F.col("leader").alias("rep"), F.lit(True).alias("leads"))))


def meetings(placed: DataFrame) -> DataFrame:
    """Where classes that share a band meet: ``meeting``, ``rep``, ``band``, ``block``, ``other`` and ``core``.

    Blocks of a band's largest core do not meet each other, so a band that is nearly all one core costs a row for each
    member, and a band of one core costs none.
    """
    largest = (placed.groupBy("band", "value", "core").count().groupBy("band", "value")
               .agg(F.max(F.struct("count", "core")).alias("largest")))
    inside, small = F.col("core") == F.col("largest.core"), F.col("size") <= BLOCK
    inner = F.ceil(F.col("largest.count") / BLOCK).cast("int")
    outer = F.ceil((F.col("size") - F.col("largest.count")) / BLOCK).cast("int")
    dealt = lambda blocks: F.pmod(F.xxhash64("rep"), F.greatest(blocks, F.lit(1))).cast("int")
    others = (F.when(small, F.array(F.lit(0))).when(inside, F.sequence(inner, inner + outer - 1))
              .otherwise(F.sequence(F.lit(0), inner + outer - 1)))
    return (placed.join(largest, ["band", "value"]).where(F.col("size") > F.col("largest.count"))
            .select("rep", "band", "value", "core", F.explode(others).alias("other"),
                    F.when(small, 0).when(inside, dealt(inner)).otherwise(inner + dealt(outer)).alias("block"))
            .select(F.xxhash64("band", "value", F.least("block", "other"), F.greatest("block", "other"))
                    .alias("meeting"), "rep", "band", "block", "other", "core"))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest and the signature of each text's shingles."""
    for batch in batches:
        sets = [shingles(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["key", "same", "signature"])


def with_shingles(rows: DataFrame, source: DataFrame) -> DataFrame:
    """``rows`` with the shingle set of each ``rep``, read from its text again."""
    def collect_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["rep", "shingles"])

    # These documents are a share of all, so they are joined by shuffle at every size.
    wanted = rows.select(F.col("rep").alias("key")).distinct().hint("merge")
    sets = (source.join(wanted, "key", "left_semi").select("key", "text").dropDuplicates(["key"])
            .mapInArrow(collect_shingles, "rep long, shingles binary"))
    return rows.join(sets, "rep")


def at_meetings(rows: DataFrame, answer: Callable[[dict], list[tuple]], schema: pa.Schema) -> DataFrame:
    """Bring the rows of each ``meeting`` together and return the answers."""
    kinds = ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'long'}" for field in schema)
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        lambda batches: each_meeting(batches, answer, schema), kinds)


def similar_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose similarity reaches the threshold, copies included. ``class_id``
    is the smallest key among all documents that links lead to, directly or through others. Keys are integers.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = written(source.mapInArrow(sketch, "key long, same binary, signature binary"), "sketches")
    reps = written(sketches.where("same is not null").groupBy("same").agg(
        F.min(F.struct("key", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("same", F.col("first.key").alias("rep"), "first.signature", "copies"), "classes")
    shared = written(shared_bands(reps), "bands")

    near = at_meetings(with_shingles(written(followers(shared), "leaders"), source), near_leader,
                       pa.schema([("rep", pa.int64()), ("leader", pa.int64())]))
    near = written(near.join(reps.select("rep", "copies"), "rep"), "near")
    cores = written(near.join(near.groupBy("leader").agg(F.min("rep").alias("core"), F.sum("copies").alias("all")), "leader")
                    .select("rep", "core", (F.col("all") - F.col("copies")).alias("links")), "cores")

    ticket = pa.schema([("meeting", pa.int64()), ("rep", pa.int64()), ("band", pa.int32()), ("block", pa.int32()),
                        ("other", pa.int32()), ("core", pa.int64())])

    def survivors(members: dict) -> list[tuple]:
        stay = np.unique(np.concatenate(candidates(members)))
        return list(zip(*(members[n][stay].tolist() for n in ticket.names)))

    placed = written(shared.join(cores.select("rep", "core"), "rep", "left")
                     .withColumn("core", F.coalesce("core", "rep")), "placed")
    met = meetings(placed).join(reps.select("rep", "signature"), "rep")
    tickets = written(at_meetings(met, survivors, ticket), "candidates")

    def linked(members: dict) -> list[tuple]:
        count, root = links(members, *candidates(members))
        some = np.flatnonzero(count)
        return list(zip(*(values.tolist() for values in (
            members["rep"][some], members["core"][some], members["core"][root[some]], count[some]))))

    found = written(at_meetings(
        with_shingles(tickets, source).join(reps.select("rep", "signature", "copies"), "rep"), linked,
        pa.schema([("rep", pa.int64()), ("core", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])), "links")
    groups = connected_components(found.where("core <> root").select("core", "root"), "core", "root")
    totals = (reps.select("rep", "same", (F.col("copies") - 1).alias("links"))
              .unionByName(found.select("rep", "links"), allowMissingColumns=True)
              .unionByName(cores.select("rep", "core", "links"), allowMissingColumns=True)
              .groupBy("rep").agg(F.max("same").alias("same"), F.max("core").alias("core"), F.sum("links").alias("n_links")))
    classes = (totals.withColumn("core", F.coalesce("core", "rep"))
               .join(groups.withColumnsRenamed({"node": "core", "component": "group"}), "core", "left")
               .select("same", F.coalesce("group", "core").alias("group"), "n_links"))
    return sketches.select("key", "same").join(classes, "same", "left").select(
        F.col("key").alias(key), F.coalesce("group", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def first_of_each_group(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents without those that a document with a smaller key is linked to, directly or through others."""
    later = similar_documents(docs, key, text).where(F.col("class_id") < F.col(key)).select(key)
    return docs.join(later, key, "left_anti").select(*docs.columns)
