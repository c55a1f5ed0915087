"""Scores by rank: which fifth of all rows a value belongs to, without sorting the rows in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_cuts(df: DataFrame, measures: list[str], parts: int = 5) -> dict[str, list[int]]:
    """Per measure, the least values from which scores 2, 3, ... ``parts`` begin.

    A row's score is ``1 + floor(parts * w / n)`` for ``n`` rows of which ``w`` have a smaller value, so equal values score
    equally. A score that no row reaches has no cut. Measures are whole numbers and never NULL.

    Rows are counted by value first. The values lie in bands of about equal ratio, a few thousand at most; the bands'
    totals say how many rows are below each band, and only the values of one band are ever sorted together. At most
    ``parts`` - 1 cuts a measure reach the driver.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures])).alias("v"))
    band = (F.signum("value") * F.floor(64 * F.log2(F.abs(F.col("value")) + 1.0))).cast("int")
    counts = values.groupBy("v.measure", "v.value").agg(F.count(F.lit(1)).alias("rows")).withColumn("band", band)
    below = Window.partitionBy("measure").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("measure", "band").agg(F.sum("rows").alias("band_rows")).select(
        "measure", "band", F.coalesce(F.sum("band_rows").over(below), F.lit(0)).alias("below"),
        F.sum("band_rows").over(Window.partitionBy("measure")).alias("n"))
    in_band = Window.partitionBy("measure", "band").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("below") + F.coalesce(F.sum("rows").over(in_band), F.lit(0))
    scored = counts.join(bands, ["measure", "band"]).select(
        "measure", "value", F.floor(worse * parts / F.col("n")).alias("step"))
    least = scored.groupBy("measure", "step").agg(F.min("value").alias("value")).collect()
    # A score that is skipped begins with the next one that is reached.
    return {m: [min(reached) for s in range(1, parts)
                if (reached := [r.value for r in least if r.measure == m and r.step >= s])] for m in measures}


def score(value: Column | str, cuts: list[int]) -> Column:
    """The score of a value, from 1 on."""
    value = F.col(value) if isinstance(value, str) else value
    return sum([(value >= cut).cast("int") for cut in cuts], F.lit(1)).cast("int")
