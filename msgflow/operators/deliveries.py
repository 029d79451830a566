"""Deliveries: who is owed which message, and which copies were acknowledged.

A *delivery* is ``(queue, subscriber, messageId)`` for a text message:

* on a queue destination, one delivery with subscriber ``''``;
* on a topic, one per durable subscription of that topic whose start (its
  earliest ``subscribedAt``) is at or before the message's ``enqueuedAt``,
  with subscriber = the subscription's clientId.

A delivery is acknowledged when an acks row has the same three values.

The topic fan-out joins messages to subscription starts on the topic, with
the start condition as a join filter; the output is the deliveries
themselves, never a product beyond them.  Subscription starts are a small
dimension: they are broadcast only after counting them against
``MAX_BROADCAST_SUBSCRIPTIONS``, otherwise the join shuffles (and adaptive
execution splits a hot topic).  Acknowledgements are reduced to one row per
delivery before any join, so repeated acks cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.destinations import is_queue, is_topic
from msgflow.functions.landing import first_landing

DELIVERY_KEY = ["queue", "subscriber", "messageId"]

# Largest number of subscriptions broadcast to every task (about 100 bytes each).
MAX_BROADCAST_SUBSCRIPTIONS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows (counted now)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def subscription_starts(subscriptions: DataFrame) -> DataFrame:
    """One row per (topic, clientId), compared exactly, with its earliest start."""
    return subscriptions.groupBy("queue", "clientId").agg(F.min("subscribedAt").alias("start"))


def text_messages(log: DataFrame) -> DataFrame:
    """Distinct text messages with the destination and enqueue time of their first landing."""
    msgs = first_landing(log, ["queue", "enqueuedAt", "messageKind"])
    return msgs.where(F.col("messageKind") == "text").select("messageId", "queue", "enqueuedAt")


def topic_deliveries(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per (topic message, subscription active at its arrival)."""
    subs = bounded_broadcast(
        starts.select(F.col("queue").alias("topic"), F.col("clientId").alias("subscriber"), "start"),
        MAX_BROADCAST_SUBSCRIPTIONS,
    )
    topic_msgs = messages.where(is_topic(F.col("queue")))
    joined = topic_msgs.join(subs, (topic_msgs.queue == subs.topic) & (subs.start <= topic_msgs.enqueuedAt))
    return joined.select("queue", "subscriber", "messageId", "enqueuedAt")


def deliveries(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Every delivery owed for ``messages`` (text messages: messageId, queue, enqueuedAt)."""
    queue_part = messages.where(is_queue(F.col("queue"))).select(
        "queue", F.lit("").alias("subscriber"), "messageId", "enqueuedAt"
    )
    return queue_part.unionByName(topic_deliveries(messages, starts))


def ack_marks(acks: DataFrame) -> DataFrame:
    """One row per acknowledged delivery key with its first and last ack time."""
    return acks.groupBy(*DELIVERY_KEY).agg(
        F.min("ackedAt").alias("firstAckedAt"), F.max("ackedAt").alias("lastAckedAt")
    )


def with_acks(owed: DataFrame, marks: DataFrame) -> DataFrame:
    """Deliveries with ``acked`` and their first/last ack times (null when unacknowledged)."""
    joined = owed.join(marks, DELIVERY_KEY, "left")
    return joined.withColumn("acked", F.col("firstAckedAt").isNotNull())


def stray_acks(owed: DataFrame, marks: DataFrame) -> DataFrame:
    """Acknowledged delivery keys that match no delivery."""
    return marks.join(owed.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")


def delivery_pairs(log: DataFrame, starts: DataFrame) -> DataFrame:
    """The (destination, subscriber) pairs reports cover.

    Every queue destination in the log, with subscriber ``''``, and every
    subscription ``(topic, clientId)``.
    """
    queues = (
        log.select("queue").where(is_queue(F.col("queue"))).distinct().withColumn("subscriber", F.lit(""))
    )
    subs = starts.select("queue", F.col("clientId").alias("subscriber"))
    return queues.unionByName(subs)
