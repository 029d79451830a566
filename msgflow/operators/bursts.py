"""Idle-gap bursts: runs of events that end when nothing arrives for ``gap``.

Within a group (say, a destination), events sorted by time form one burst
until the time since the previous event exceeds ``gap``; a gap of exactly
``gap`` does not split, and equal times always share a burst.

A window over each whole group would put a hot destination into one task.
Instead the events are cut into fixed time buckets:

1. equal timestamps are merged first (with their multiplicity);
2. each timestamp finds its predecessor and successor within its bucket
   (a window per group *and bucket*), or else in the nearest non-empty
   bucket before or after it (a window over per-bucket summaries, whose
   size is bounded by the time span, not by the rows);
3. burst starts and ends are the timestamps whose neighbour is more than
   ``gap`` away; the i-th start of a group pairs with its i-th end, and
   running counts give the burst size.  A group has at most
   ``span / gap + 1`` bursts, so pairing them is cheap.

Every step aggregates or windows over bounded partitions, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets.  A bucket's window holds at most its distinct
# timestamps (10 seconds = at most ten million microseconds), however hot
# the destination; the per-bucket summaries grow with the time span only.
DEFAULT_BUCKET_SECONDS = 10


def idle_gap_bursts(events: DataFrame, groups: list[str], time_col: str, gap_seconds: float,
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS, weight_col: str | None = None,
                    start_name: str = "burstStart", end_name: str = "burstEnd",
                    count_name: str = "messages") -> DataFrame:
    """One row per burst: ``groups``, start, end and number of events.

    ``events`` has one row per event (or a ``weight_col`` counting events
    per row).  ``bucket_seconds`` only tunes parallelism; results do not
    depend on it.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    width_us = max(1, int(round(bucket_seconds * 1_000_000)))
    weight = F.col(weight_col) if weight_col else F.lit(1)

    points = (
        events.where(F.col(time_col).isNotNull())
        .groupBy(*groups, F.col(time_col).alias("_t"))
        .agg(F.sum(weight).cast("bigint").alias("_n"))
        .withColumn("_us", F.unix_micros("_t"))
        .withColumn("_b", F.floor(F.col("_us") / F.lit(width_us)))
    )

    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_us")
    points = points.select(
        *groups, "_t", "_us", "_b", "_n",
        F.lag("_us").over(in_bucket).alias("_prevIn"),
        F.lead("_us").over(in_bucket).alias("_nextIn"),
        F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cumIn"),
    )

    summaries = points.groupBy(*groups, "_b").agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"), F.sum("_n").alias("_sum")
    )
    over_buckets = Window.partitionBy(*groups).orderBy("_b")
    summaries = summaries.select(
        *groups, "_b",
        F.lag("_hi").over(over_buckets).alias("_prevHi"),
        F.lead("_lo").over(over_buckets).alias("_nextLo"),
        (F.sum("_sum").over(over_buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_sum")).alias("_before"),
    )

    pts = points.join(summaries, [*groups, "_b"])
    prev = F.coalesce("_prevIn", "_prevHi")
    nxt = F.coalesce("_nextIn", "_nextLo")
    cum = F.col("_before") + F.col("_cumIn")
    pts = pts.select(
        *groups, "_t", "_n", cum.alias("_cum"),
        (prev.isNull() | ((F.col("_us") - prev) > gap_us)).alias("_isStart"),
        (nxt.isNull() | ((nxt - F.col("_us")) > gap_us)).alias("_isEnd"),
    )

    by_time = Window.partitionBy(*groups).orderBy("_t")
    starts = pts.where("_isStart").select(
        *groups, F.col("_t").alias(start_name), (F.col("_cum") - F.col("_n")).alias("_from"),
        F.row_number().over(by_time).alias("_i"),
    )
    ends = pts.where("_isEnd").select(
        *groups, F.col("_t").alias(end_name), F.col("_cum").alias("_to"),
        F.row_number().over(by_time).alias("_i"),
    )
    bursts = starts.join(ends, [*groups, "_i"])
    return bursts.select(
        *groups, start_name, end_name, (F.col("_to") - F.col("_from")).cast("bigint").alias(count_name)
    )
