"""Order statistics that scale with the data, not with the largest group.

Spark's exact percentile keeps every distinct value of a group in one
buffer, so a hot destination would have to fit in one task.  Here the
k-th smallest value is found from two histograms instead:

1. count values per group and coarse bucket, and find the bucket where the
   running count reaches k;
2. count the exact values of that one bucket only, and find the value
   where the running count reaches k.

Both steps aggregate before shuffling, and their windows run over
histogram rows (bounded by the value range), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.session import checkpoint_root


def lower_quantile(df: DataFrame, groups: list[str], value: str, q: float,
                   bucket_width: int = 1_000_000, name: str = "quantile", materialize: bool = True) -> DataFrame:
    """Per group, the smallest ``value`` L with at least ``q`` of the values <= L.

    ``value`` must be an integral column (say, microseconds); nulls are
    ignored.  ``bucket_width`` sets the coarse histogram's resolution.  The
    values feed three branches, so they are checkpointed once unless the
    caller passes ``materialize=False`` for input that is already stored.
    """
    v = df.select(*groups, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        checkpoint_root(df.sparkSession)
        v = v.checkpoint(eager=True)
    sizes = v.groupBy(*groups).agg(F.count("*").alias("_n"))
    target = sizes.select(*groups, F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q))).cast("bigint").alias("_k"))

    coarse = F.floor(F.col("_v") / F.lit(bucket_width)).alias("_b")
    hist = v.groupBy(*groups, coarse).agg(F.count("*").alias("_c"))
    by_bucket = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(by_bucket)).join(target, groups)
    reached = hist.where(F.col("_cum") >= F.col("_k"))
    first_bucket = reached.groupBy(*groups).agg(F.min(F.struct("_b", "_cum", "_c", "_k")).alias("_s")).select(
        *groups,
        F.col("_s._b").alias("_b"),
        (F.col("_s._cum") - F.col("_s._c")).alias("_before"),
        F.col("_s._k").alias("_k"),
    )

    inside = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width))).join(first_bucket, groups + ["_b"])
    fine = inside.groupBy(*groups, "_v").agg(F.count("*").alias("_c"), F.first("_before").alias("_before"),
                                           F.first("_k").alias("_k"))
    by_value = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("_cum", F.col("_before") + F.sum("_c").over(by_value))
    return fine.where(F.col("_cum") >= F.col("_k")).groupBy(*groups).agg(F.min("_v").alias(name))
