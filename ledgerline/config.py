"""Run-wide settings: the reporting date and where durable working files go."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

AS_OF_CONF = "ledgerline.asOf"
AS_OF_VARIABLE = "LEDGERLINE_AS_OF"


def report_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """Resolve the reporting date: explicit argument, session conf, environment variable, then today in UTC.

    A rerun reproduces the same report only if one of the first three names the date.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def durable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for state that must survive lost executors and restarts (stream checkpoints, load logs).

    It lives under the cluster's shared ``spark.checkpoint.dir``. Only when the session names none, as in a
    local test session, does it fall back to a folder under the session's warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerline_state"
    return "/".join([root.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder: the session's own, else ``durable_dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = durable_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, so state kept for different sources never mixes."""
    import hashlib
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
