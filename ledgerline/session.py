"""Session settings every job relies on.

Timestamps are UTC instants and months are UTC months, so the session zone is pinned to UTC. ANSI mode makes a
staging cast of a bad value fail the job instead of producing NULL. AQE re-plans joins at runtime (broadcast
when a side turns out small, split skewed partitions, coalesce small shuffle partitions).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session and return it."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "ledgerline",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A single-machine session for tests and local runs, with the UI server switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RUNTIME_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())
