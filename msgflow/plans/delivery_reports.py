"""Reports on deliveries: what is pending, acknowledged, stray or late.

See :mod:`msgflow.operators.deliveries` for what a delivery is.  Every
report reads the log, the acknowledgements and the subscriptions of one
store root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.destinations import is_queue, is_topic
from msgflow.operators import deliveries as dv
from msgflow.operators.stats import lower_quantile
from msgflow.plans.log_reports import FIRST_LANDING_SQL
from msgflow.session import checkpoint_root

MICROS = 1_000_000.0


def hour(col):
    """The UTC hour a timestamp falls in."""
    return F.date_trunc("hour", col)


def _inputs(spark: SparkSession, root: str):
    log = tables.read_table(spark, root, "messages")
    acks = tables.read_table(spark, root, "acks")
    starts = dv.subscription_starts(tables.read_table(spark, root, "subscriptions"))
    return log, acks, starts


def _owed(spark: SparkSession, root: str):
    log, acks, starts = _inputs(spark, root)
    msgs = dv.text_messages(log)
    owed = dv.deliveries(msgs, starts)
    return log, msgs, starts, owed, dv.ack_marks(acks)


def pending_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery not yet acknowledged: queue, subscriber, messageId, enqueuedAt."""
    _, _, _, owed, marks = _owed(spark, root)
    return owed.join(marks.select(*dv.DELIVERY_KEY), dv.DELIVERY_KEY, "left_anti")


def topic_fanout_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic message copy owed to a subscription, marked acknowledged or not."""
    log, acks, starts = _inputs(spark, root)
    owed = dv.topic_deliveries(dv.text_messages(log), starts)
    return dv.with_acks(owed, dv.ack_marks(acks)).select(*dv.DELIVERY_KEY, "enqueuedAt", "acked")


def _counts_per_pair(df: DataFrame, aggs) -> DataFrame:
    return df.groupBy("queue", "subscriber").agg(*aggs)


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and per subscription: published, acked and pending deliveries, and stray acks.

    One full outer join of deliveries with acknowledged keys yields all
    three counts: a delivery with a match is acknowledged, one without is
    pending, and an acknowledged key without a delivery is stray.
    """
    log, _, starts, owed, marks = _owed(spark, root)
    both = owed.select(*dv.DELIVERY_KEY, F.lit(True).alias("_owed")).join(
        marks.select(*dv.DELIVERY_KEY, F.lit(True).alias("_acked")), dv.DELIVERY_KEY, "full_outer"
    )
    is_owed, is_acked = F.col("_owed").isNotNull(), F.col("_acked").isNotNull()
    counts = _counts_per_pair(both, [
        F.count_if(is_owed).alias("published"),
        F.count_if(is_owed & is_acked).alias("acked"),
        F.count_if(~is_owed).alias("strayAcks"),
    ])
    out = dv.delivery_pairs(log, starts).join(counts, ["queue", "subscriber"], "left")
    published = F.coalesce("published", F.lit(0)).cast("bigint")
    acked = F.coalesce("acked", F.lit(0)).cast("bigint")
    return out.select(
        "queue", "subscriber",
        published.alias("published"), acked.alias("acked"), (published - acked).alias("pending"),
        F.coalesce("strayAcks", F.lit(0)).cast("bigint").alias("strayAcks"),
    )


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and per subscription: pending deliveries and their oldest and newest enqueue time."""
    log, _, starts, owed, marks = _owed(spark, root)
    pending = owed.join(marks.select(*dv.DELIVERY_KEY), dv.DELIVERY_KEY, "left_anti")
    counts = _counts_per_pair(
        pending,
        [F.count("*").alias("pending"), F.min("enqueuedAt").alias("oldestPending"),
         F.max("enqueuedAt").alias("newestPending")],
    )
    out = dv.delivery_pairs(log, starts).join(counts, ["queue", "subscriber"], "left")
    return out.select(
        "queue", "subscriber", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
        "oldestPending", "newestPending",
    )


def stale_pending(spark: SparkSession, root: str, max_age_hours: float = 24.0) -> DataFrame:
    """Pending deliveries older than ``max_age_hours`` as of the newest message in the log."""
    log, _, _, owed, marks = _owed(spark, root)
    as_of = log.select(F.max("enqueuedAt")).scalar()
    pending = owed.join(marks.select(*dv.DELIVERY_KEY), dv.DELIVERY_KEY, "left_anti")
    age_hours = (F.unix_micros(as_of) - F.unix_micros("enqueuedAt")) / F.lit(3600 * MICROS)
    return pending.select(*dv.DELIVERY_KEY, "enqueuedAt", age_hours.alias("ageHours")).where(
        F.col("ageHours") > max_age_hours
    )


def subscriber_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription: acknowledged copies, last ack, topic's newest message and the lag behind it."""
    log, acks, starts = _inputs(spark, root)
    msgs = dv.text_messages(log)
    acked = dv.with_acks(dv.topic_deliveries(msgs, starts), dv.ack_marks(acks)).where("acked")
    per_sub = acked.groupBy("queue", "subscriber").agg(
        F.count("*").alias("acked"),
        F.max("lastAckedAt").alias("lastAckedAt"),
        F.max("enqueuedAt").alias("_ackedUpTo"),
    )
    latest = msgs.where(is_topic(F.col("queue"))).groupBy("queue").agg(F.max("enqueuedAt").alias("latestAt"))
    subs = starts.select("queue", F.col("clientId").alias("subscriber"))
    out = subs.join(per_sub, ["queue", "subscriber"], "left").join(latest, "queue", "left")
    lag = (F.unix_micros("latestAt") - F.unix_micros("_ackedUpTo")) / F.lit(MICROS)
    return out.select(
        "queue", F.col("subscriber").alias("clientId"),
        F.coalesce("acked", F.lit(0)).cast("bigint").alias("acked"),
        "lastAckedAt", "latestAt", lag.alias("lagSeconds"),
    )


def subscription_fanout_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: its text messages, its subscriptions and the copies owed to them."""
    log, _, starts = _inputs(spark, root)
    msgs = dv.text_messages(log)
    texts = msgs.where(is_topic(F.col("queue"))).groupBy("queue").agg(F.count("*").alias("textMessages"))
    subs = starts.where(is_topic(F.col("queue"))).groupBy("queue").agg(F.count("*").alias("subscriptions"))
    owed = dv.topic_deliveries(msgs, starts).groupBy("queue").agg(F.count("*").alias("deliveriesOwed"))
    topics = (
        log.select("queue").where(is_topic(F.col("queue"))).distinct()
        .unionByName(starts.select("queue").where(is_topic(F.col("queue"))))
        .distinct()
    )
    out = topics.join(texts, "queue", "left").join(subs, "queue", "left").join(owed, "queue", "left")
    return out.select(
        "queue",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("textMessages", "subscriptions", "deliveriesOwed")],
    )


def _queue_ack_latencies(spark: SparkSession, root: str) -> DataFrame:
    """Per acknowledged queue message: enqueue-to-first-ack wait in microseconds."""
    log, acks, _ = _inputs(spark, root)
    msgs = dv.text_messages(log).where(is_queue(F.col("queue")))
    marks = dv.ack_marks(acks.where(F.col("subscriber") == ""))
    acked = msgs.join(marks.drop("subscriber"), ["queue", "messageId"], "inner")
    return acked.select("queue", (F.unix_micros("firstAckedAt") - F.unix_micros("enqueuedAt")).alias("micros"))


def ack_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: acknowledged messages and the mean, median and largest wait for the first ack (seconds)."""
    checkpoint_root(spark)
    # Two small columns, read by the summary and by both histogram passes of the median.
    lat = _queue_ack_latencies(spark, root).checkpoint(eager=True)
    stats = lat.groupBy("queue").agg(
        F.count("*").alias("acked"),
        (F.avg("micros") / F.lit(MICROS)).alias("meanSeconds"),
        (F.max("micros") / F.lit(MICROS)).alias("maxSeconds"),
    )
    median = lower_quantile(lat, ["queue"], "micros", 0.5, name="p50", materialize=False)
    return stats.join(median, "queue").select(
        "queue", "acked", "meanSeconds", (F.col("p50") / F.lit(MICROS)).alias("p50Seconds"), "maxSeconds"
    )


def approx_ack_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per queue: estimated median, 90th and 99th percentile of the wait for the first ack.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error
    is at most ``1 / accuracy`` of the group size.
    """
    lat = _queue_ack_latencies(spark, root).withColumn("seconds", F.col("micros") / F.lit(MICROS))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("queue").agg(F.count("*").alias("n"), q.alias("q")).select(
        "queue", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def hourly_backlog_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly depth of every queue: enqueued, first acknowledgements and pending depth at hour end.

    Hours run from the hour of the log's earliest to that of its latest
    message, every hour included.  An acknowledgement before the first hour
    counts in the first hour.
    """
    log, acks, _ = _inputs(spark, root)
    bounds = log.agg(F.min(hour("enqueuedAt")).alias("lo"), F.max(hour("enqueuedAt")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "queue string, hourStart timestamp, enqueued bigint, acked bigint, depth bigint")
    lo, hi = F.lit(bounds["lo"]).cast("timestamp"), F.lit(bounds["hi"]).cast("timestamp")

    msgs = dv.text_messages(log).where(is_queue(F.col("queue")))
    enqueued = msgs.groupBy("queue", hour("enqueuedAt").alias("hourStart")).agg(F.count("*").alias("enqueued"))
    marks = dv.ack_marks(acks.where(F.col("subscriber") == "")).drop("subscriber")
    first_acks = msgs.join(marks, ["queue", "messageId"], "inner").select(
        "queue", F.greatest(hour("firstAckedAt"), lo).alias("hourStart")
    )
    acked = first_acks.where(F.col("hourStart") <= hi).groupBy("queue", "hourStart").agg(F.count("*").alias("acked"))

    queues = log.select("queue").where(is_queue(F.col("queue"))).distinct()
    grid = queues.select("queue", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hourStart"))
    series = grid.join(enqueued, ["queue", "hourStart"], "left").join(acked, ["queue", "hourStart"], "left")
    series = series.select(
        "queue", "hourStart",
        F.coalesce("enqueued", F.lit(0)).cast("bigint").alias("enqueued"),
        F.coalesce("acked", F.lit(0)).cast("bigint").alias("acked"),
    )
    running = Window.partitionBy("queue").orderBy("hourStart").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("depth", F.sum(F.col("enqueued") - F.col("acked")).over(running).cast("bigint"))


# Reference SQL (DuckDB dialect) stating what each report returns.

DELIVERIES_SQL = FIRST_LANDING_SQL + """,
 t AS (SELECT messageId, queue, enqueuedAt FROM m WHERE messageKind = 'text'),
 s AS (SELECT queue, clientId, min(subscribedAt) AS start FROM subscriptions GROUP BY queue, clientId),
 d AS (SELECT queue, '' AS subscriber, messageId, enqueuedAt FROM t WHERE starts_with(queue, 'queue://')
       UNION ALL
       SELECT t.queue, s.clientId, t.messageId, t.enqueuedAt
       FROM t JOIN s ON s.queue = t.queue AND s.start <= t.enqueuedAt
       WHERE starts_with(t.queue, 'topic://')),
 a AS (SELECT queue, subscriber, messageId, min(ackedAt) AS firstAckedAt, max(ackedAt) AS lastAckedAt
       FROM acks GROUP BY queue, subscriber, messageId),
 da AS (SELECT d.*, a.firstAckedAt, a.lastAckedAt, a.messageId IS NOT NULL AS acked
        FROM d LEFT JOIN a USING (queue, subscriber, messageId)),
 pairs AS (SELECT DISTINCT queue, '' AS subscriber FROM messages WHERE starts_with(queue, 'queue://')
           UNION ALL SELECT queue, clientId FROM s)
"""

PENDING_DELIVERIES_SQL = DELIVERIES_SQL + """
SELECT queue, subscriber, messageId, enqueuedAt FROM da WHERE NOT acked
"""

TOPIC_FANOUT_DELIVERIES_SQL = DELIVERIES_SQL + """
SELECT queue, subscriber, messageId, enqueuedAt, acked FROM da WHERE starts_with(queue, 'topic://')
"""

DELIVERY_RECONCILIATION_SQL = DELIVERIES_SQL + """
, c AS (SELECT queue, subscriber, count(*) AS published, count(*) FILTER (WHERE acked) AS acked
        FROM da GROUP BY queue, subscriber),
 stray AS (SELECT queue, subscriber, count(*) AS strayAcks FROM a
           WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.queue = a.queue AND d.subscriber = a.subscriber
                                               AND d.messageId = a.messageId)
           GROUP BY queue, subscriber)
SELECT p.queue, p.subscriber, coalesce(c.published, 0) AS published, coalesce(c.acked, 0) AS acked,
       coalesce(c.published, 0) - coalesce(c.acked, 0) AS pending, coalesce(stray.strayAcks, 0) AS strayAcks
FROM pairs p LEFT JOIN c USING (queue, subscriber) LEFT JOIN stray USING (queue, subscriber)
"""

PENDING_BACKLOG_SQL = DELIVERIES_SQL + """
, c AS (SELECT queue, subscriber, count(*) AS pending, min(enqueuedAt) AS oldestPending,
               max(enqueuedAt) AS newestPending FROM da WHERE NOT acked GROUP BY queue, subscriber)
SELECT p.queue, p.subscriber, coalesce(c.pending, 0) AS pending, c.oldestPending, c.newestPending
FROM pairs p LEFT JOIN c USING (queue, subscriber)
"""

STALE_PENDING_SQL = DELIVERIES_SQL + """
, newest AS (SELECT max(enqueuedAt) AS t FROM messages)
SELECT queue, subscriber, messageId, enqueuedAt,
       (epoch_us((SELECT t FROM newest)) - epoch_us(enqueuedAt)) / 3.6e9 AS ageHours
FROM da WHERE NOT acked AND ageHours > 24
"""

SUBSCRIBER_LAG_SQL = DELIVERIES_SQL + """
, ak AS (SELECT queue, subscriber, count(*) AS acked, max(lastAckedAt) AS lastAckedAt, max(enqueuedAt) AS upTo
         FROM da WHERE acked AND starts_with(queue, 'topic://') GROUP BY queue, subscriber),
 latest AS (SELECT queue, max(enqueuedAt) AS latestAt FROM t WHERE starts_with(queue, 'topic://') GROUP BY queue)
SELECT s.queue, s.clientId, coalesce(ak.acked, 0) AS acked, ak.lastAckedAt, latest.latestAt,
       (epoch_us(latest.latestAt) - epoch_us(ak.upTo)) / 1e6 AS lagSeconds
FROM s LEFT JOIN ak ON ak.queue = s.queue AND ak.subscriber = s.clientId LEFT JOIN latest ON latest.queue = s.queue
"""

SUBSCRIPTION_FANOUT_VOLUME_SQL = DELIVERIES_SQL + """
, topics AS (SELECT queue FROM messages WHERE starts_with(queue, 'topic://')
             UNION SELECT queue FROM s WHERE starts_with(queue, 'topic://'))
SELECT queue,
       (SELECT count(*) FROM t WHERE t.queue = topics.queue) AS textMessages,
       (SELECT count(*) FROM s WHERE s.queue = topics.queue) AS subscriptions,
       (SELECT count(*) FROM d WHERE d.queue = topics.queue) AS deliveriesOwed
FROM topics
"""

ACK_LATENCY_STATS_SQL = DELIVERIES_SQL + """
, l AS (SELECT queue, epoch_us(firstAckedAt) - epoch_us(enqueuedAt) AS us FROM da
        WHERE acked AND subscriber = '' AND starts_with(queue, 'queue://'))
SELECT queue, count(*) AS acked, avg(us) / 1e6 AS meanSeconds,
       quantile_disc(us, 0.5) / 1e6 AS p50Seconds, max(us) / 1e6 AS maxSeconds
FROM l GROUP BY queue
"""

HOURLY_BACKLOG_SERIES_SQL = DELIVERIES_SQL + """
, b AS (SELECT date_trunc('hour', min(enqueuedAt)) AS lo, date_trunc('hour', max(enqueuedAt)) AS hi FROM messages),
 q AS (SELECT DISTINCT queue FROM messages WHERE starts_with(queue, 'queue://')),
 grid AS (SELECT q.queue, h.hourStart FROM q, b,
          LATERAL (SELECT unnest(range(b.lo, b.hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hourStart) h),
 e AS (SELECT queue, date_trunc('hour', enqueuedAt) AS hourStart, count(*) AS n FROM t
       WHERE starts_with(queue, 'queue://') GROUP BY 1, 2),
 k AS (SELECT queue, greatest(date_trunc('hour', firstAckedAt), (SELECT lo FROM b)) AS hourStart, count(*) AS n
       FROM da WHERE acked AND subscriber = '' AND starts_with(queue, 'queue://') GROUP BY 1, 2),
 s2 AS (SELECT grid.queue, grid.hourStart, coalesce(e.n, 0) AS enqueued, coalesce(k.n, 0) AS acked
        FROM grid LEFT JOIN e USING (queue, hourStart) LEFT JOIN k USING (queue, hourStart))
SELECT queue, hourStart, enqueued, acked,
       sum(enqueued - acked) OVER (PARTITION BY queue ORDER BY hourStart) AS depth
FROM s2
"""
