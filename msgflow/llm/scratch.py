"""Tables that one job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from msgflow.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Unlike ``checkpoint()``, which computes its rows a second time to save
    them, this runs an expensive step once.  Later steps survive lost executors
    and read only the columns they need.  The files stay in that folder, like
    checkpoints, for as long as results may still need them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``stored``, for one of several large steps: the shuffle files of finished steps may go at once.

    Spark deletes a finished job's shuffle files when the driver collects its
    garbage, which can take half an hour, so that the disks hold all steps.
    """
    table = stored(df)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table
