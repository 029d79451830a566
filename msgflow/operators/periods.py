"""Ends of durable topic subscriptions, and what each subscription was owed while it lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.operators import deliveries as dv

SUBSCRIPTION = ["queue", "clientId"]


def subscription_periods(registrations: DataFrame, ends: DataFrame) -> DataFrame:
    """The periods during which each (topic, clientId), compared exactly, was subscribed.

    A registration opens a period unless one is open, and an end closes the open
    one.  At equal times ends come first.  Events without a time are ignored.
    ``unsubscribedAt`` is null while a period is open.
    """
    events = registrations.select(*SUBSCRIPTION, F.col("subscribedAt").alias("time"), F.lit(1).alias("opens"))
    events = events.unionByName(ends.select(*SUBSCRIPTION, F.col("unsubscribedAt").alias("time"), F.lit(0).alias("opens")))
    # A window holds the events of one subscription only, which are few.
    in_order = Window.partitionBy(*SUBSCRIPTION).orderBy("time", "opens")
    later = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    events = events.where("time is not null").select(
        "*",
        F.coalesce(F.lag("opens").over(in_order), F.lit(0)).alias("open"),
        F.min(F.when(F.col("opens") == 0, F.col("time"))).over(later).alias("unsubscribedAt"),
    )
    return events.where("opens = 1 and open = 0").select(*SUBSCRIPTION, F.col("time").alias("subscribedAt"), "unsubscribedAt")


def owed_copies(periods: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``copies``: the text messages (messageId, queue, enqueuedAt) that arrived during each period."""
    spans = dv.bounded_broadcast(periods, dv.MAX_BROADCAST_SUBSCRIPTIONS)
    during = (F.col("enqueuedAt") >= F.col("subscribedAt")) & (
        F.col("unsubscribedAt").isNull() | (F.col("enqueuedAt") < F.col("unsubscribedAt"))
    )
    period = [*SUBSCRIPTION, "subscribedAt", "unsubscribedAt"]
    counts = messages.join(spans, "queue").where(during).groupBy(*period).agg(F.count("*").alias("copies"))
    every = counts.unionByName(periods.withColumn("copies", F.lit(0).cast("long")))
    return every.groupBy(*period).agg(F.sum("copies").alias("copies"))


def end_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Write ``subscription_periods`` from the store's registrations and ends, with the copies owed.

    The table is derived anew from all registrations, ends and messages, so a
    second run changes nothing.
    """
    periods = subscription_periods(
        tables.read_table(spark, root, "subscriptions"), tables.read_table(spark, root, "unsubscriptions")
    )
    messages = dv.text_messages(tables.read_table(spark, root, "messages"))
    before = tables.read_table(spark, root, "subscription_periods").inputFiles()
    tables.replace_files(owed_copies(periods, messages), root, "subscription_periods", before)
    return tables.read_table(spark, root, "subscription_periods")


# Reference SQL (DuckDB dialect) over subscriptions, unsubscriptions and ``m``, the distinct messages.
SUBSCRIPTION_PERIODS_SQL = """
, e AS (SELECT DISTINCT queue, clientId, subscribedAt AS t, 1 AS opens FROM subscriptions WHERE subscribedAt IS NOT NULL
        UNION ALL SELECT DISTINCT queue, clientId, unsubscribedAt, 0 FROM unsubscriptions
        WHERE unsubscribedAt IS NOT NULL),
 o AS (SELECT *, lag(opens) OVER (PARTITION BY queue, clientId ORDER BY t, opens) AS previous FROM e),
 p AS (SELECT queue, clientId, t AS subscribedAt,
              (SELECT min(x.t) FROM e x WHERE x.opens = 0 AND x.queue IS NOT DISTINCT FROM o.queue
                 AND x.clientId IS NOT DISTINCT FROM o.clientId AND x.t > o.t) AS unsubscribedAt
       FROM o WHERE opens = 1 AND coalesce(previous, 0) = 0)
SELECT p.queue, p.clientId, p.subscribedAt, p.unsubscribedAt, count(m.messageId) AS copies
FROM p LEFT JOIN m ON m.queue = p.queue AND m.messageKind = 'text' AND m.enqueuedAt >= p.subscribedAt
                  AND (p.unsubscribedAt IS NULL OR m.enqueuedAt < p.unsubscribedAt)
GROUP BY ALL
"""
