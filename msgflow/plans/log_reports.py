"""Reports over the message log.

Each report takes a Spark session and a store root and returns a lazy
DataFrame.  Unless a report says otherwise it counts *messages*, i.e.
distinct messageIds with the values of their first landing
(:func:`msgflow.functions.landing.first_landing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.bodies import bracket_fields, is_json_object, json_fields, json_keys
from msgflow.functions.destinations import family, queue_dest
from msgflow.functions.envelope import ENVELOPE_COLUMNS, MESSAGE_KINDS
from msgflow.functions.landing import first_landing


def _is_text():
    return F.col("messageKind") == "text"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "messages")


def seconds_between(later, earlier):
    """``later - earlier`` in (fractional) seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def correlation_threads(spark: SparkSession, root: str) -> DataFrame:
    """One row per correlation id: messages, destinations and time span of its thread."""
    msgs = first_landing(_log(spark, root), ["correlationId", "queue", "enqueuedAt"])
    return (
        msgs.where(F.col("correlationId").isNotNull())
        .groupBy("correlationId")
        .agg(
            F.count("*").alias("messages"),
            F.countDistinct("queue").alias("destinations"),
            F.min("enqueuedAt").alias("firstAt"),
            F.max("enqueuedAt").alias("lastAt"),
        )
    )


def request_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of each reply (text, on ``*.reply``) to its request on the matching ``*.request``."""
    msgs = first_landing(_log(spark, root), ["correlationId", "queue", "enqueuedAt", "messageKind"])
    replies = msgs.where(_is_text() & F.col("queue").endswith(".reply")).select(
        F.col("messageId").alias("replyId"),
        F.col("correlationId").alias("wantedId"),
        F.regexp_replace("queue", r"\.reply$", ".request").alias("wantedQueue"),
        F.col("enqueuedAt").alias("replyAt"),
    )
    requests = msgs.select(
        F.col("messageId").alias("requestId"),
        F.col("queue").alias("requestQueue"),
        F.col("enqueuedAt").alias("requestAt"),
    )
    joined = replies.join(
        requests,
        (replies.wantedId == requests.requestId) & (replies.wantedQueue == requests.requestQueue),
        "inner",
    )
    return joined.select(
        "replyId", "requestId", "requestQueue",
        seconds_between(F.col("replyAt"), F.col("requestAt")).alias("latencySeconds"),
    )


def unmatched_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies (text, on ``*.reply``) whose request is not in the log on the matching ``*.request``.

    The counterpart of :func:`request_reply_latency`: each reply is in
    exactly one of the two reports.
    """
    msgs = first_landing(_log(spark, root), ["correlationId", "queue", "enqueuedAt", "messageKind"])
    replies = msgs.where(_is_text() & F.col("queue").endswith(".reply")).select(
        F.col("messageId").alias("replyId"),
        F.col("correlationId"),
        F.col("queue").alias("replyQueue"),
        F.regexp_replace("queue", r"\.reply$", ".request").alias("expectedQueue"),
        F.col("enqueuedAt"),
    )
    requests = msgs.select(F.col("messageId").alias("correlationId"), F.col("queue").alias("expectedQueue"))
    return replies.join(requests, ["correlationId", "expectedQueue"], "left_anti").select(
        "replyId", "replyQueue", "correlationId", "enqueuedAt"
    )


def body_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per destination: text messages, null and empty bodies, length range, mean and total bytes."""
    msgs = first_landing(
        _log(spark, root), ["queue", "messageKind"],
        derived={"chars": F.char_length("content"), "bytes": F.octet_length("content")},
    ).where(_is_text())
    chars = F.col("chars")
    return msgs.groupBy("queue").agg(
        F.count("*").alias("textMessages"),
        F.count_if(chars.isNull()).alias("nullBodies"),
        F.count_if(chars == 0).alias("emptyBodies"),
        F.min(chars).cast("bigint").alias("minChars"),
        F.max(chars).cast("bigint").alias("maxChars"),
        F.avg(chars).alias("avgChars"),
        F.sum("bytes").cast("bigint").alias("totalBytes"),
    )


def message_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Text body lengths per destination in power-of-two buckets (-1 for empty bodies)."""
    msgs = first_landing(
        _log(spark, root), ["queue", "messageKind"], derived={"chars": F.char_length("content")}
    ).where(_is_text() & F.col("chars").isNotNull())
    chars = F.col("chars").cast("bigint")
    # floor(log2(n)) exactly: one less than the number of binary digits of n.
    bucket = F.when(chars == 0, F.lit(-1)).otherwise(F.length(F.bin(chars)) - 1).cast("int")
    return (
        msgs.select("queue", bucket.alias("bucket"), chars.alias("chars"))
        .groupBy("queue", "bucket")
        .agg(F.count("*").alias("messages"), F.max("chars").alias("maxChars"))
    )


def jms_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per destination and producer type label (exact, null included): messages and share."""
    counts = (
        first_landing(_log(spark, root), ["queue", "jmsType"])
        .groupBy("queue", "jmsType")
        .agg(F.count("*").alias("messages"))
    )
    # The window runs over (destination, label) groups, not over messages.
    total = F.sum("messages").over(Window.partitionBy("queue"))
    return counts.select("queue", "jmsType", "messages", (F.col("messages") / total).alias("share"))


def kind_daily_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Daily message counts with one column per body kind, plus any other kind."""
    msgs = first_landing(_log(spark, root), ["messageKind", "enqueuedAt"])
    kind = F.col("messageKind")
    aggs = [F.count_if(kind == k).alias(k) for k in MESSAGE_KINDS]
    aggs.append(F.count_if(~kind.isin(MESSAGE_KINDS) | kind.isNull()).alias("other"))
    return msgs.groupBy(F.to_date("enqueuedAt").alias("day")).agg(*aggs)


def daily_destination_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Message counts rolled up from (family, destination, day) to a grand total.

    level 0 is per family, destination and day; 1 per family and destination;
    2 per family (``queue`` vs ``topic``); 3 the grand total.
    """
    msgs = first_landing(_log(spark, root), ["queue", "enqueuedAt"]).select(
        family(F.col("queue")).alias("family"), "queue", F.to_date("enqueuedAt").alias("day")
    )
    rolled = msgs.rollup("family", "queue", "day").agg(
        F.count("*").alias("messages"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    ).cast("int")
    return rolled.select(level.alias("level"), "family", "queue", "day", "messages")


def top_destinations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest destinations, ranked by messages (ties by name)."""
    counts = first_landing(_log(spark, root), ["queue"]).groupBy("queue").agg(F.count("*").alias("messages"))
    order = [F.col("messages").desc(), F.col("queue").asc()]
    top = counts.orderBy(*order).limit(n)
    # Top-n is taken per task before one small merge; the ranking window then sees only n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "queue", "messages")


def top_correlations_per_destination(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per destination, the ``n`` correlation ids carrying the most messages (ties by id)."""
    counts = (
        first_landing(_log(spark, root), ["queue", "correlationId"])
        .where(F.col("correlationId").isNotNull())
        .groupBy("queue", "correlationId")
        .agg(F.count("*").alias("messages"))
    )
    order = [F.col("messages").desc(), F.col("correlationId").asc()]
    # Filtering on row_number lets Spark keep only the top rows per
    # destination in each map task before the shuffle (window group limit).
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("queue").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "queue", F.col("rank").cast("int").alias("rank"), "correlationId", "messages"
    )


def repeated_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty text bodies carried by at least two messages, with destinations reached."""
    msgs = first_landing(_log(spark, root), ["queue", "messageKind", "content"]).where(
        _is_text() & F.col("content").isNotNull() & (F.col("content") != "")
    )
    return (
        msgs.groupBy("content")
        .agg(F.count("*").alias("messages"), F.countDistinct("queue").alias("destinations"))
        .where(F.col("messages") >= 2)
    )


def content_search(spark: SparkSession, root: str, term: str = "timeout") -> DataFrame:
    """Text messages whose body contains ``term``, ignoring case (Unicode lower-casing)."""
    needle = term.lower()
    content = F.col("content")
    hit = (F.length(content) > 0) & F.lower(content).contains(needle)
    msgs = first_landing(_log(spark, root), ["queue", "enqueuedAt", "messageKind"], derived={"hit": hit})
    return msgs.where(_is_text() & F.col("hit")).select("messageId", "queue", "enqueuedAt")


def destination_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per destination and UTC day: messages, text messages and text body bytes."""
    msgs = first_landing(
        _log(spark, root), ["queue", "enqueuedAt", "messageKind"],
        derived={"bytes": F.coalesce(F.octet_length("content"), F.lit(0))},
    )
    return msgs.groupBy("queue", F.to_date("enqueuedAt").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(_is_text()).alias("textMessages"),
        F.sum(F.when(_is_text(), F.col("bytes")).otherwise(0)).cast("bigint").alias("contentBytes"),
    )


def late_arrivals(spark: SparkSession, root: str, late_after_seconds: float = 600.0) -> DataFrame:
    """Per destination: log rows that landed late, rows that landed before enqueue, worst lateness.

    Counts log rows, not messages: every landing is a landing.
    """
    lateness = seconds_between(F.col("landedAt"), F.col("enqueuedAt"))
    per_row = _log(spark, root).select("queue", lateness.alias("lateness"))
    return (
        per_row.groupBy("queue")
        .agg(
            F.count_if(F.col("lateness") > late_after_seconds).alias("lateRows"),
            F.count_if(F.col("lateness") < 0).alias("skewRows"),
            F.max("lateness").alias("maxLatenessSeconds"),
        )
        .where((F.col("lateRows") > 0) | (F.col("skewRows") > 0))
    )


def publish_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing or publishing run: rows, distinct messages, destinations and time span."""
    return _log(spark, root).groupBy("publishId").agg(
        F.count("*").alias("rows"),
        F.countDistinct("messageId").alias("messages"),
        F.countDistinct("queue").alias("destinations"),
        F.min("enqueuedAt").alias("firstEnqueuedAt"),
        F.max("landedAt").alias("lastLandedAt"),
    )


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages with more than one log row: rows, landings and whether the copies agree."""
    content = F.sha2("content", 256)  # digests travel through the shuffle instead of whole bodies
    grouped = _log(spark, root).groupBy("messageId").agg(
        F.min("queue").alias("queue"),
        F.count("*").alias("rows"),
        F.countDistinct("publishId").alias("landings"),
        F.count_if(content.isNull()).alias("_nulls"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    same = (F.col("_nulls") == F.col("rows")) | ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")))
    return grouped.where(F.col("rows") > 1).select(
        "messageId", "queue", "rows", "landings", same.alias("sameContent")
    )


def non_text_summary(messages: DataFrame) -> DataFrame:
    """Per destination and non-text kind: messages and time span."""
    msgs = first_landing(messages, ["queue", "messageKind", "enqueuedAt"])
    return (
        msgs.where(~F.col("messageKind").eqNullSafe("text"))
        .groupBy("queue", "messageKind")
        .agg(
            F.count("*").alias("messages"),
            F.min("enqueuedAt").alias("firstAt"),
            F.max("enqueuedAt").alias("lastAt"),
        )
    )


def approx_distinct_correlations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct correlation ids per destination (HyperLogLog++, bounded memory).

    Counts raw log rows: a repeated row carries the same id, and the sketch
    ignores repeats, so no deduplication shuffle is needed.
    """
    return _log(spark, root).groupBy("queue").agg(
        F.approx_count_distinct("correlationId", rsd).cast("double").alias("approxCorrelations")
    )


def sample_key(message_id, seed: int):
    """A uniform number in [0, 1) fixed by the message id and the seed."""
    return F.xxhash64(F.lit(seed), message_id).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def destination_stratified_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                                  seed: int = 42) -> DataFrame:
    """Keep each text message independently with probability ``fraction``.

    The decision is a hash of the message id and the seed, so every
    destination is sampled at the same rate, a message's landings agree,
    the same seed gives the same sample, and the sample is drawn before the
    deduplication shuffle.
    """
    log = _log(spark, root).where(sample_key(F.col("messageId"), seed) < fraction)
    msgs = first_landing(log, ENVELOPE_COLUMNS + ["messageKind"])
    return msgs.where(_is_text()).select(*ENVELOPE_COLUMNS)


def json_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per destination and day: JSON object bodies and the sorted set of top-level keys they carry."""
    msgs = first_landing(
        _log(spark, root), ["queue", "enqueuedAt", "messageKind"], derived={"keys": json_keys(F.col("content"))}
    ).where(_is_text() & F.col("keys").isNotNull())
    msgs = msgs.select("queue", F.to_date("enqueuedAt").alias("day"), "keys")
    counts = msgs.groupBy("queue", "day").agg(F.count("*").alias("parsed"))
    keys = (
        msgs.select("queue", "day", F.explode("keys").alias("key"))
        .distinct()
        .groupBy("queue", "day")
        .agg(F.array_sort(F.collect_list("key")).alias("keys"))
    )
    return counts.join(keys, ["queue", "day"], "left").select(
        "queue", "day", "parsed", F.coalesce("keys", F.array().cast("array<string>")).alias("keys")
    )


ORDER_FIELDS = "orderId bigint, sku string, qty int, amount decimal(12,2), currency string"


def body_json_fields(spark: SparkSession, root: str, queue: str = "orders.inbound",
                     ddl_schema: str = ORDER_FIELDS) -> DataFrame:
    """Typed fields of the JSON bodies of one queue; malformed bodies keep a row with null fields."""
    log = _log(spark, root).where(F.col("queue") == queue_dest(queue))
    msgs = first_landing(log, ["messageKind", "content"]).where(_is_text())
    parsed = msgs.select(
        "messageId",
        is_json_object(F.col("content")).alias("parsed"),
        json_fields(F.col("content"), ddl_schema).alias("f"),
    )
    return parsed.select("messageId", "parsed", "f.*")


def bracket_body_fields(spark: SparkSession, root: str, queue: str = "clickstream.raw") -> DataFrame:
    """Split ``[eventId,eventTime,eventType,value,props]`` bodies back into typed fields.

    Only the first four commas split; ``props`` keeps the rest, commas and
    all.  A field that does not convert is null, and so are all fields when
    the body does not have the bracketed shape.
    """
    log = _log(spark, root).where(F.col("queue") == queue_dest(queue))
    msgs = first_landing(log, ["messageKind", "content"]).where(_is_text())
    parts = msgs.select("messageId", bracket_fields(F.col("content"), 4).alias("p"))
    p = F.col("p")
    return parts.select(
        "messageId",
        p.isNotNull().alias("parsed"),
        F.expr("try_cast(p[0] as bigint)").alias("eventId"),
        F.try_to_timestamp(p[1], F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast("timestamp").alias("eventTime"),
        p[2].alias("eventType"),
        F.expr("try_cast(p[3] as double)").alias("value"),
        p[4].alias("props"),
    )


# Reference SQL (DuckDB dialect) stating what each report returns, over
# tables registered under their store names.  Tests run these against the
# same data and compare.

def first_landing_sql(where: str = "") -> str:
    """A ``WITH m AS (...)`` clause: one row per messageId, its first landing."""
    condition = f"WHERE {where}" if where else ""
    return f"""
WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY messageId
      ORDER BY landedAt, publishId, correlationId NULLS FIRST, jmsType NULLS FIRST, queue NULLS FIRST,
               messageKind NULLS FIRST, enqueuedAt NULLS FIRST, content NULLS FIRST) AS rn
    FROM messages {condition}) WHERE rn = 1)
"""


FIRST_LANDING_SQL = first_landing_sql()

CORRELATION_THREADS_SQL = FIRST_LANDING_SQL + """
SELECT correlationId, count(*) AS messages, count(DISTINCT queue) AS destinations,
       min(enqueuedAt) AS firstAt, max(enqueuedAt) AS lastAt
FROM m WHERE correlationId IS NOT NULL GROUP BY correlationId
"""

REQUEST_REPLY_LATENCY_SQL = FIRST_LANDING_SQL + r"""
SELECT r.messageId AS replyId, q.messageId AS requestId, q.queue AS requestQueue,
       (epoch_us(r.enqueuedAt) - epoch_us(q.enqueuedAt)) / 1e6 AS latencySeconds
FROM m r JOIN m q
  ON q.messageId = r.correlationId AND q.queue = regexp_replace(r.queue, '\.reply$', '.request')
WHERE r.messageKind = 'text' AND suffix(r.queue, '.reply')
"""

BODY_SIZE_PROFILE_SQL = FIRST_LANDING_SQL + """
SELECT queue, count(*) AS textMessages,
       count(*) FILTER (WHERE content IS NULL) AS nullBodies,
       count(*) FILTER (WHERE content = '') AS emptyBodies,
       min(length(content)) AS minChars, max(length(content)) AS maxChars,
       avg(length(content)) AS avgChars, sum(strlen(content)) AS totalBytes
FROM m WHERE messageKind = 'text' GROUP BY queue
"""

MESSAGE_SIZE_HISTOGRAM_SQL = FIRST_LANDING_SQL + """
SELECT queue,
       CAST(CASE WHEN length(content) = 0 THEN -1 ELSE length(bin(length(content))) - 1 END AS INTEGER) AS bucket,
       count(*) AS messages, max(length(content)) AS maxChars
FROM m WHERE messageKind = 'text' AND content IS NOT NULL GROUP BY 1, 2
"""

JMS_TYPE_MIX_SQL = FIRST_LANDING_SQL + """
, c AS (SELECT queue, jmsType, count(*) AS messages FROM m GROUP BY queue, jmsType)
SELECT queue, jmsType, messages, messages / sum(messages) OVER (PARTITION BY queue) AS share FROM c
"""

KIND_DAILY_PIVOT_SQL = FIRST_LANDING_SQL + """
SELECT CAST(enqueuedAt AS DATE) AS day,
       count(*) FILTER (WHERE messageKind = 'text') AS "text",
       count(*) FILTER (WHERE messageKind = 'bytes') AS bytes,
       count(*) FILTER (WHERE messageKind = 'map') AS map,
       count(*) FILTER (WHERE messageKind = 'object') AS object,
       count(*) FILTER (WHERE messageKind = 'stream') AS stream,
       count(*) FILTER (WHERE messageKind IS NULL
                        OR messageKind NOT IN ('text', 'bytes', 'map', 'object', 'stream')) AS other
FROM m GROUP BY 1
"""

DAILY_DESTINATION_ROLLUP_SQL = FIRST_LANDING_SQL + """
, b AS (SELECT CASE WHEN contains(queue, '://') THEN split_part(queue, '://', 1) ELSE queue END AS family,
               queue, CAST(enqueuedAt AS DATE) AS day FROM m)
SELECT 0 AS level, family, queue, day, count(*) AS messages FROM b GROUP BY family, queue, day
UNION ALL SELECT 1, family, queue, NULL, count(*) FROM b GROUP BY family, queue
UNION ALL SELECT 2, family, NULL, NULL, count(*) FROM b GROUP BY family
UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM b
"""

TOP_DESTINATIONS_SQL = FIRST_LANDING_SQL + """
, c AS (SELECT queue, count(*) AS messages FROM m GROUP BY queue)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, queue) AS INTEGER) AS rank, queue, messages
FROM c QUALIFY rank <= 10
"""

TOP_CORRELATIONS_PER_DESTINATION_SQL = FIRST_LANDING_SQL + """
, c AS (SELECT queue, correlationId, count(*) AS messages FROM m
        WHERE correlationId IS NOT NULL GROUP BY queue, correlationId)
SELECT queue,
       CAST(row_number() OVER (PARTITION BY queue ORDER BY messages DESC, correlationId) AS INTEGER) AS rank,
       correlationId, messages
FROM c QUALIFY rank <= 3
"""

REPEATED_BODIES_SQL = FIRST_LANDING_SQL + """
SELECT content, count(*) AS messages, count(DISTINCT queue) AS destinations
FROM m WHERE messageKind = 'text' AND content IS NOT NULL AND content <> ''
GROUP BY content HAVING count(*) >= 2
"""

CONTENT_SEARCH_SQL = FIRST_LANDING_SQL + """
SELECT messageId, queue, enqueuedAt FROM m
WHERE messageKind = 'text' AND length(content) > 0 AND contains(lower(content), 'timeout')
"""

DESTINATION_DAILY_VOLUME_SQL = FIRST_LANDING_SQL + """
SELECT queue, CAST(enqueuedAt AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE messageKind = 'text') AS textMessages,
       coalesce(sum(coalesce(strlen(content), 0)) FILTER (WHERE messageKind = 'text'), 0) AS contentBytes
FROM m GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT queue, (epoch_us(landedAt) - epoch_us(enqueuedAt)) / 1e6 AS lateness FROM messages)
SELECT queue, count(*) FILTER (WHERE lateness > 600) AS lateRows,
       count(*) FILTER (WHERE lateness < 0) AS skewRows, max(lateness) AS maxLatenessSeconds
FROM l GROUP BY queue HAVING lateRows > 0 OR skewRows > 0
"""

PUBLISH_BATCH_SUMMARY_SQL = """
SELECT publishId, count(*) AS rows, count(DISTINCT messageId) AS messages,
       count(DISTINCT queue) AS destinations, min(enqueuedAt) AS firstEnqueuedAt, max(landedAt) AS lastLandedAt
FROM messages GROUP BY publishId
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT messageId, min(queue) AS queue, count(*) AS rows, count(DISTINCT publishId) AS landings,
       (count(content) = 0) OR (count(content) = count(*) AND count(DISTINCT content) = 1) AS sameContent
FROM messages GROUP BY messageId HAVING count(*) > 1
"""

JSON_SCHEMA_DRIFT_SQL = FIRST_LANDING_SQL + """
, j AS (SELECT queue, CAST(enqueuedAt AS DATE) AS day, json_keys(content) AS keys FROM m
        WHERE messageKind = 'text' AND json_valid(content) AND json_type(content) = 'OBJECT')
SELECT queue, day, count(*) AS parsed, list_sort(list_distinct(flatten(list(keys)))) AS keys
FROM j GROUP BY queue, day
"""

TEXT_MESSAGES_SQL = """
SELECT content, correlationId, jmsType, messageId, queue FROM messages WHERE messageKind = 'text'
"""

BRACKET_BODY_FIELDS_SQL = first_landing_sql("queue = 'queue://clickstream.raw'") + r"""
, b AS (SELECT messageId, content FROM m WHERE messageKind = 'text'),
 p AS (SELECT messageId,
              CASE WHEN starts_with(content, '[') AND suffix(content, ']') AND length(content) >= 2
                        AND regexp_matches(substr(content, 2, length(content) - 2), '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 's')
                   THEN regexp_extract(substr(content, 2, length(content) - 2),
                                       '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a', 'b', 'c', 'd', 'e'], 's')
              END AS f
       FROM b)
SELECT messageId, f IS NOT NULL AS parsed, TRY_CAST(f.a AS BIGINT) AS eventId,
       coalesce(try_strptime(f.b, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(f.b, '%Y-%m-%d %H:%M:%S')) AS eventTime,
       f.c AS eventType, TRY_CAST(f.d AS DOUBLE) AS value, f.e AS props
FROM p
"""

UNMATCHED_REPLIES_SQL = FIRST_LANDING_SQL + r"""
SELECT r.messageId AS replyId, r.queue AS replyQueue, r.correlationId, r.enqueuedAt
FROM m r
WHERE r.messageKind = 'text' AND suffix(r.queue, '.reply')
  AND NOT EXISTS (SELECT 1 FROM m q WHERE q.messageId = r.correlationId
                                      AND q.queue = regexp_replace(r.queue, '\.reply$', '.request'))
"""
