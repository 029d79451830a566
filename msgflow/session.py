"""Spark session settings the library relies on.

msgflow interprets every timestamp as UTC: days and hours are cut in UTC and
the log's ``timestamp_ntz`` columns are read as UTC instants.  The helpers
here pin that and give a sensible local session for tools and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage all executors share, and
    the library only reads it.  When neither the setting nor the context's
    checkpoint folder is set (local tools and tests only), a fresh local
    folder is registered so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="msgflow-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return str(path).rstrip("/")


def local_session(app: str = "msgflow", cores: int | None = None, **conf: str) -> SparkSession:
    """A local session with the settings the library expects.

    Adaptive execution re-plans joins and coalesces small shuffles, skew-join
    splitting handles hot destinations, and the UI stays off.
    """
    cores = cores or int(os.environ.get("MSGFLOW_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
