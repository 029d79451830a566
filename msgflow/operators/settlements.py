"""Acknowledgements of consumers that settle with the broker itself.

Such a consumer ends a session with a commit, which acknowledges all frames it
received since its last session end, or a rollback, which hands them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.destinations import is_topic
from msgflow.operators.deliveries import DELIVERY_KEY


def settled_frames(receipts: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each frame (destination, messageId) with the session end that settled it.

    That is the same consumer's first end at or after the frame's arrival (ties:
    smallest settlementId).  Frames without one are left out.  The search runs hour
    by hour, so a busy consumer is spread over tasks; where an hour holds no later
    end, the first end of the next hour that has one applies.
    """
    end = F.struct("settledAt", "settlementId", "clientId", "outcome")
    ends = settlements.where("settledAt is not null").select(
        "consumerId", F.col("settledAt").alias("time"), F.lit(1).alias("ends"), "settlementId", end.alias("end")
    )
    frames = receipts.select("consumerId", F.col("receivedAt").alias("time"), F.lit(0).alias("ends"), "destination", "messageId")
    events = frames.unionByName(ends, allowMissingColumns=True).where("consumerId is not null and time is not null")
    events = events.withColumn("hour", F.date_trunc("hour", "time"))
    # Latest first, so that the last end seen is the next one in time.
    backwards = Window.partitionBy("consumerId", "hour").orderBy(F.desc("time"), F.desc("ends"), F.desc("settlementId"))
    near = events.withColumn("next", F.last("end", ignorenulls=True).over(backwards)).where("ends = 0")
    hours = events.groupBy("consumerId", "hour").agg(F.min("end").alias("first"))
    after = Window.partitionBy("consumerId").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("consumerId", "hour", F.last("first", ignorenulls=True).over(after).alias("later"))
    found = near.join(hours, ["consumerId", "hour"]).withColumn("by", F.coalesce("next", "later"))
    return found.where("by is not null").select("destination", "messageId", "by.*")


def missing_acks(receipts: DataFrame, settlements: DataFrame, acks: DataFrame) -> DataFrame:
    """Committed deliveries that ``acks`` lacks, each with the earliest commit as ``ackedAt``.

    Topic frames settled without a clientId belong to no durable subscription
    and are left out.
    """
    topic = F.coalesce(is_topic(F.col("destination")), F.lit(False))
    committed = settled_frames(receipts, settlements).where("outcome = 'commit'")
    committed = committed.where(~topic | (F.coalesce("clientId", F.lit("")) != ""))
    keyed = committed.select(
        F.col("destination").alias("queue"), F.when(topic, F.col("clientId")).otherwise("").alias("subscriber"), "messageId", "settledAt"
    )
    found = keyed.groupBy(*DELIVERY_KEY).agg(F.min("settledAt").alias("ackedAt")).alias("f")
    known = acks.select(*DELIVERY_KEY).distinct().alias("k")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"k.{c}")) for c in DELIVERY_KEY]
    return found.join(known, same, "left_anti")


def backfill_acks(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Append the acknowledgements that broker-side commits imply; return the new rows.

    Existing rows stay as they are, and a second run adds nothing.
    """
    run_id = run_id or f"settled-{uuid.uuid4().hex}"
    receipts, settlements, acks = (tables.read_table(spark, root, t) for t in ("receipts", "settlements", "acks"))
    tables.append_table(missing_acks(receipts, settlements, acks).withColumn("runId", F.lit(run_id)), root, "acks")
    return tables.read_table(spark, root, "acks").where(F.col("runId") == run_id)


# Reference SQL (DuckDB dialect) without the run id, which is new in every run.
MISSING_ACKS_SQL = """
WITH f AS (
  SELECT r.destination AS queue, r.messageId,
         (SELECT min(struct_pack(t := s.settledAt, i := s.settlementId, c := s.clientId, o := s.outcome))
          FROM settlements s WHERE s.consumerId = r.consumerId AND s.settledAt >= r.receivedAt) AS s
  FROM receipts r),
 k AS (SELECT queue, CASE WHEN starts_with(queue, 'topic://') THEN s.c ELSE '' END AS subscriber, messageId, s.t AS t
       FROM f WHERE s.o = 'commit' AND (NOT starts_with(queue, 'topic://') OR coalesce(s.c, '') <> ''))
SELECT queue, subscriber, messageId, min(t) AS ackedAt FROM k
WHERE NOT EXISTS (SELECT 1 FROM acks a WHERE a.queue = k.queue AND a.subscriber = k.subscriber AND a.messageId = k.messageId)
GROUP BY ALL
"""
