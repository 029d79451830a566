"""Reports on message flow: bursts, conversation chains and relayed envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.bodies import unwrap_once
from msgflow.functions.landing import first_landing
from msgflow.operators.bursts import idle_gap_bursts
from msgflow.operators.chains import chains
from msgflow.plans.log_reports import FIRST_LANDING_SQL
from msgflow.session import checkpoint_root


def _messages(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return first_landing(tables.read_table(spark, root, "messages"), columns)


def idle_gap_batches(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Bursts of each destination's messages (all kinds) separated by more than ``gap_minutes`` of silence."""
    msgs = _messages(spark, root, ["queue", "enqueuedAt"])
    return idle_gap_bursts(msgs, ["queue"], "enqueuedAt", gap_minutes * 60)


def burst_stats(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Per destination: number of bursts, mean and largest burst size, longest burst in seconds."""
    bursts = idle_gap_batches(spark, root, gap_minutes)
    duration = (F.unix_micros("burstEnd") - F.unix_micros("burstStart")) / F.lit(1_000_000.0)
    return bursts.groupBy("queue").agg(
        F.count("*").alias("bursts"),
        F.avg("messages").alias("avgMessages"),
        F.max("messages").alias("maxMessages"),
        F.max(duration).alias("maxDurationSeconds"),
    )


def received_idle_batches(spark: SparkSession, root: str, read_interval_ms: int = 1000) -> DataFrame:
    """The micro-batches of frames already received, as ``live_batches_stream`` forms them live.

    A batch of a destination ends when the broker stays silent for longer
    than ``read_interval_ms`` between two received frames.
    """
    frames = tables.read_table(spark, root, "receipts").select("destination", "receivedAt")
    return idle_gap_bursts(
        frames, ["destination"], "receivedAt", read_interval_ms / 1000.0, bucket_seconds=1.0,
        start_name="batchStart", end_name="batchEnd", count_name="frames",
    )


def conversation_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every linked message with the root of its conversation and its depth below it."""
    msgs = _messages(spark, root, ["correlationId"])
    return chains(msgs)


def relay_unwrap_depth(spark: SparkSession, root: str, unwraps_per_pass: int = 4) -> DataFrame:
    """Relayed text messages: how many envelopes wrap each body and the original body inside.

    Each pass applies up to ``unwraps_per_pass`` unwraps in one projection;
    only rows that can still be unwrapped go on to another pass, so any
    depth is reached.
    """
    checkpoint_root(spark)
    msgs = _messages(spark, root, ["queue", "messageKind", "content"]).where(F.col("messageKind") == "text")
    state = msgs.select("messageId", "queue", F.col("content").alias("innermost"), F.lit(0).alias("depth"))
    state = state.where(unwrap_once(F.col("innermost")).isNotNull())
    finished = []
    while True:
        for _ in range(unwraps_per_pass):
            inner = unwrap_once(F.col("innermost"))
            state = state.select(
                "messageId", "queue",
                F.coalesce(inner, F.col("innermost")).alias("innermost"),
                (F.col("depth") + F.when(inner.isNotNull(), 1).otherwise(0)).alias("depth"),
            )
        state = state.checkpoint(eager=True)
        more = unwrap_once(F.col("innermost")).isNotNull()
        finished.append(state.where(~more))
        state = state.where(more)
        if state.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("messageId", "queue", F.col("depth").cast("int").alias("depth"), "innermost")


# Reference SQL (DuckDB dialect) stating what the burst reports return.

BURSTS_SQL = FIRST_LANDING_SQL + """
, g AS (SELECT queue, enqueuedAt,
               CASE WHEN lag(enqueuedAt) OVER w IS NULL
                      OR epoch_us(enqueuedAt) - epoch_us(lag(enqueuedAt) OVER w) > 1800000000
                    THEN 1 ELSE 0 END AS brk
        FROM m WINDOW w AS (PARTITION BY queue ORDER BY enqueuedAt)),
 b AS (SELECT queue, enqueuedAt, sum(brk) OVER (PARTITION BY queue ORDER BY enqueuedAt
                                                ROWS UNBOUNDED PRECEDING) AS burst FROM g),
 s AS (SELECT queue, min(enqueuedAt) AS burstStart, max(enqueuedAt) AS burstEnd, count(*) AS messages
       FROM b GROUP BY queue, burst)
"""

IDLE_GAP_BATCHES_SQL = BURSTS_SQL + """
SELECT queue, burstStart, burstEnd, messages FROM s
"""

BURST_STATS_SQL = BURSTS_SQL + """
SELECT queue, count(*) AS bursts, avg(messages) AS avgMessages, max(messages) AS maxMessages,
       max(epoch_us(burstEnd) - epoch_us(burstStart)) / 1e6 AS maxDurationSeconds
FROM s GROUP BY queue
"""

RECEIVED_IDLE_BATCHES_SQL = """
WITH g AS (SELECT destination, receivedAt,
                  CASE WHEN lag(receivedAt) OVER w IS NULL
                         OR epoch_us(receivedAt) - epoch_us(lag(receivedAt) OVER w) > 1000000
                       THEN 1 ELSE 0 END AS brk
           FROM receipts WINDOW w AS (PARTITION BY destination ORDER BY receivedAt)),
 b AS (SELECT destination, receivedAt, sum(brk) OVER (PARTITION BY destination ORDER BY receivedAt
                                                      ROWS UNBOUNDED PRECEDING) AS batch FROM g)
SELECT destination, min(receivedAt) AS batchStart, max(receivedAt) AS batchEnd, count(*) AS frames
FROM b GROUP BY destination, batch
"""
