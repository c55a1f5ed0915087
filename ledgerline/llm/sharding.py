"""Balanced shards by longest-processing-time scheduling, with groups kept together.

Groups sorted by size, largest first, each go to the shard with the least load, taken from a heap. The heap runs over
a bounded number of units, whatever the table's size: a group larger than one part in ``units`` of all bytes is a unit
of its own (there can be at most ``units`` of those), and the many smaller ones are first gathered into ``units``
bundles by their hash. So loads differ by about one bundle, unless one group alone exceeds a shard's share.

Rows: a NULL group key is a group like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

UNITS = 8192
ROWS_PER_CELL = 50_000


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit: largest unit first, always to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, group: Column, size: Column, order: str, shards: int = 16,
                  units: int = UNITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``group`` says which rows stay together, ``size`` is what the shards balance, ``order`` is the column that
    orders the slots. The rows are written once; keep large columns out of them and join on the id if needed.
    """
    spark = rows.sparkSession
    columns = [F.col(f"`{c}`") for c in rows.columns]
    rows = written(rows.select(*columns, F.xxhash64(group).alias("_group"), size.cast("long").alias("_size")), "sizes")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    # A unit is a large group under its own hash, made even, or a bundle of small groups under an odd number.
    own = F.shiftleft(F.shiftright("_group", 1), 1)
    bundle = F.pmod("_group", F.lit(units)) * 2 + 1
    heavy = (rows.groupBy(own.alias("_unit")).agg(F.sum("_size").alias("_size"))
             .where(F.col("_size") > total / units))
    heavy = dict(heavy.collect())
    names = spark.createDataFrame([(u,) for u in heavy], "_heavy long")
    rows = (rows.join(F.broadcast(names), own == F.col("_heavy"), "left")
            .withColumn("_unit", F.coalesce("_heavy", bundle)))
    sizes = dict(rows.where(F.col("_heavy").isNull()).groupBy("_unit").agg(F.sum("_size")).collect())
    placed = spark.createDataFrame(list(longest_first(sizes | heavy, shards).items()), "_unit long, shard int")
    rows = rows.join(F.broadcast(placed), "_unit")
    return number_slots(rows, order).select(*columns, "shard", "slot")


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``, without sorting a whole shard in one task.

    Rows are numbered in cells, hashed slices of a shard of about ``ROWS_PER_CELL`` rows; a cell's numbers
    start after those of the cells before it.
    """
    cells = rows.count() // ROWS_PER_CELL + 1
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(order)) - 1
    return (rows.withColumn("_place", place).join(starts, ["shard", "_cell"])
            .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long")))
