"""Ordering of results whose size is bounded by their definition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_bounded(df: DataFrame, *cols) -> DataFrame:
    """Sort a result with a fixed small number of rows (report periods, stages): one partition, sorted inside it.

    A global ``orderBy`` samples its input to plan range partitions, an extra job that buys nothing for a few
    dozen rows. Only use this where the row count cannot grow with the data.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
