"""Reports over acknowledgements, received frames and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.envelope import envelope, row_to_text

ACK_KEY = ["queue", "subscriber", "messageId"]

# The twelve payload columns of an outbox row, in table order.
OUTBOX_PAYLOAD = [
    "orderId", "customer", "amount", "qty", "price", "paid",
    "orderDate", "placedAt", "tags", "shipTo", "blob", "note",
]


def consume_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per consume run: acks, distinct deliveries, destinations and time span."""
    acks = tables.read_table(spark, root, "acks")
    return acks.groupBy("runId").agg(
        F.count("*").alias("acks"),
        F.count_distinct(*[F.col(c) for c in ACK_KEY]).alias("deliveries"),
        F.countDistinct("queue").alias("destinations"),
        F.min("ackedAt").alias("firstAckedAt"),
        F.max("ackedAt").alias("lastAckedAt"),
    )


def double_acks(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries acknowledged by two or more distinct consume runs."""
    acks = tables.read_table(spark, root, "acks")
    return (
        acks.groupBy(*ACK_KEY)
        .agg(
            F.countDistinct("runId").alias("runs"),
            F.min("ackedAt").alias("firstAckedAt"),
            F.max("ackedAt").alias("lastAckedAt"),
        )
        .where(F.col("runs") >= 2)
    )


def orphan_acks(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledgements naming a message that the log does not hold on that destination."""
    acks = tables.read_table(spark, root, "acks")
    known = tables.read_table(spark, root, "messages").select("queue", "messageId").distinct()
    orphans = acks.join(known, ["queue", "messageId"], "left_anti")
    return orphans.groupBy(*ACK_KEY).agg(F.count("*").alias("acks"), F.max("ackedAt").alias("lastAckedAt"))


def redelivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per destination: frames, messages, redelivered frames, their share and the worst attempt."""
    frames = tables.read_table(spark, root, "receipts")
    return frames.groupBy("destination").agg(
        F.count("*").alias("frames"),
        F.countDistinct("messageId").alias("messages"),
        F.count_if(F.col("redelivered")).alias("redeliveredFrames"),
        (F.count_if(F.col("redelivered")) / F.count("*")).alias("redeliveryShare"),
        F.max("deliveryCount").alias("maxDeliveryCount"),
    )


def consumer_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Hourly frames, distinct messages and redelivered frames per live consumer."""
    frames = tables.read_table(spark, root, "receipts")
    return frames.groupBy("consumerId", F.date_trunc("hour", "receivedAt").alias("hourStart")).agg(
        F.count("*").alias("frames"),
        F.countDistinct("messageId").alias("messages"),
        F.count_if(F.col("redelivered")).alias("redeliveredFrames"),
    )


def message_envelope(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Received frames mapped onto the five-column envelope, one row per frame."""
    frames = tables.read_table(spark, root, "receipts")
    return envelope(frames, {"content": "body", "queue": "destination"}, schema=schema)


def row_to_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Each outbox row rendered as the message body its payload would be published with."""
    outbox = tables.read_table(spark, root, "outbox")
    return row_to_text(outbox, OUTBOX_PAYLOAD, keep=["streamId", "batchId", "seq"])


def outbox_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing micro-batches delivered more than once, with their size and number of deliveries."""
    outbox = tables.read_table(spark, root, "outbox")
    per_row = outbox.groupBy("streamId", "batchId", "seq").agg(F.count("*").alias("copies"))
    return (
        per_row.groupBy("streamId", "batchId")
        .agg(F.count("*").alias("rows"), F.max("copies").alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def poison_messages(frames: DataFrame, max_redeliveries: int = 6) -> DataFrame:
    """Messages the broker delivered more than ``max_redeliveries`` times after the first.

    The last frame of a message is its latest ``receivedAt`` (ties: smallest
    ``receiptId``); the dead-letter queue is ``queue://DLQ.`` plus the
    destination's bare name.
    """
    last = F.max(
        F.struct(
            F.col("receivedAt"), (-F.col("receiptId")).alias("negReceipt"),
            F.col("destination"), F.col("body"), F.col("correlationId"), F.col("jmsType"),
            F.col("kind"), F.col("brokerTime"),
        )
    )
    grouped = frames.groupBy("messageId").agg(F.max("deliveryCount").alias("deliveries"), last.alias("last"))
    return grouped.where(F.col("deliveries") >= max_redeliveries + 1).select(
        "messageId",
        F.col("last.destination").alias("destination"),
        F.concat(F.lit("queue://DLQ."), F.regexp_replace("last.destination", r"^(queue|topic)://", "")).alias("dlq"),
        F.col("deliveries").cast("int").alias("deliveries"),
        F.col("last.body").alias("lastBody"),
        F.col("last.correlationId").alias("correlationId"),
        F.col("last.jmsType").alias("jmsType"),
        F.col("last.kind").alias("kind"),
        F.col("last.brokerTime").alias("brokerTime"),
    )


# Reference SQL (DuckDB dialect) stating what each report returns.

CONSUME_RUN_SUMMARY_SQL = """
SELECT runId, count(*) AS acks, count(DISTINCT (queue, subscriber, messageId)) AS deliveries,
       count(DISTINCT queue) AS destinations, min(ackedAt) AS firstAckedAt, max(ackedAt) AS lastAckedAt
FROM acks GROUP BY runId
"""

DOUBLE_ACKS_SQL = """
SELECT queue, subscriber, messageId, count(DISTINCT runId) AS runs,
       min(ackedAt) AS firstAckedAt, max(ackedAt) AS lastAckedAt
FROM acks GROUP BY queue, subscriber, messageId HAVING count(DISTINCT runId) >= 2
"""

ORPHAN_ACKS_SQL = """
SELECT queue, subscriber, messageId, count(*) AS acks, max(ackedAt) AS lastAckedAt
FROM acks a
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.queue = a.queue AND m.messageId = a.messageId)
GROUP BY queue, subscriber, messageId
"""

REDELIVERY_RATE_SQL = """
SELECT destination, count(*) AS frames, count(DISTINCT messageId) AS messages,
       count(*) FILTER (WHERE redelivered) AS redeliveredFrames,
       count(*) FILTER (WHERE redelivered) / count(*) AS redeliveryShare,
       max(deliveryCount) AS maxDeliveryCount
FROM receipts GROUP BY destination
"""

CONSUMER_THROUGHPUT_SQL = """
SELECT consumerId, date_trunc('hour', receivedAt) AS hourStart, count(*) AS frames,
       count(DISTINCT messageId) AS messages, count(*) FILTER (WHERE redelivered) AS redeliveredFrames
FROM receipts GROUP BY 1, 2
"""

MESSAGE_ENVELOPE_SQL = """
SELECT body AS content, correlationId, jmsType, messageId, destination AS queue FROM receipts
"""

OUTBOX_REPLAY_AUDIT_SQL = """
WITH r AS (SELECT streamId, batchId, seq, count(*) AS copies FROM outbox GROUP BY 1, 2, 3)
SELECT streamId, batchId, count(*) AS rows, max(copies) AS deliveries
FROM r GROUP BY streamId, batchId HAVING max(copies) > 1
"""

POISON_MESSAGES_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY messageId ORDER BY receivedAt DESC, receiptId) AS rn
  FROM receipts),
 worst AS (SELECT messageId, max(deliveryCount) AS deliveries FROM receipts GROUP BY messageId)
SELECT w.messageId, l.destination, 'queue://DLQ.' || regexp_replace(l.destination, '^(queue|topic)://', '') AS dlq,
       w.deliveries, l.body AS lastBody
FROM worst w JOIN last l ON l.messageId = w.messageId AND l.rn = 1
WHERE w.deliveries >= 7
"""


def ack_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledgements per UTC hour, destination and subscriber: how fast each consumer drains."""
    acks = tables.read_table(spark, root, "acks")
    return acks.groupBy("queue", "subscriber", F.date_trunc("hour", "ackedAt").alias("hourStart")).agg(
        F.count("*").alias("acks"),
        F.count_distinct("messageId").alias("messages"),
        F.countDistinct("runId").alias("runs"),
    )


ACK_THROUGHPUT_HOURLY_SQL = """
SELECT queue, subscriber, date_trunc('hour', ackedAt) AS hourStart, count(*) AS acks,
       count(DISTINCT messageId) AS messages, count(DISTINCT runId) AS runs
FROM acks GROUP BY 1, 2, 3
"""
