"""Connected components of an edge table, by spreading the smallest node with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the edges.

    In each round a node takes the smallest component among its neighbours and then that component's own, so chains
    shorten by half or more. Edges and labels stay in tables; the number of changed nodes is all that is collected.
    """
    one_way = edges.select(F.col(source).alias("node"), F.col(target).alias("other"))
    both = written(one_way.union(one_way.select("other", "node")).distinct(), "edges")
    labels = written(both.groupBy("node").agg(F.min("other").alias("least"))
                     .select("node", F.least("node", "least").alias("component")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        taken = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                 F.least("component", "near").alias("via"))
        jumps = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = written(taken.join(jumps, "via").select("node", "before", F.least("via", "beyond").alias("component")),
                        "components")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
