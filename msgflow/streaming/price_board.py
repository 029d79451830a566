"""The newest quote of every symbol in each market, kept up to date from the price topics.

The state is one quote per topic and symbol, however long the stream runs.  It
needs no watermark: a quote counts however late it lands, and never replaces
a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow import tables
from msgflow.functions.bodies import field_type, strict_json
from msgflow.streaming.log_stream import first_landings, log_stream

PRICES = "topic://prices."
KEY = ["queue", "symbol"]


def quote_of(body: Column) -> Column:
    """``symbol, bid, ask`` of a JSON body as a struct, or null if one is missing or of another type."""
    parsed = strict_json(body)
    number = lambda name: field_type(parsed, name).isin("integer", "number")
    value = lambda name, kind: F.try_variant_get(parsed, f"$.{name}", kind).alias(name)
    quote = F.struct(value("symbol", "string"), value("bid", "double"), value("ask", "double"))
    return F.when((field_type(parsed, "symbol") == "string") & number("bid") & number("ask"), quote)


def newest_quotes(messages: DataFrame) -> DataFrame:
    """One row per topic and symbol from its newest quote; ``messages`` may be a stream."""
    quotes = messages.where("messageKind = 'text'").withColumn("quote", quote_of(F.col("content"))).where("quote is not null")
    # Of several landings of one message the earliest has the largest value here.
    ranked = F.struct("enqueuedAt", "messageId", (-F.unix_micros("landedAt")).alias("_landed"), "quote")
    newest = quotes.groupBy("queue", F.col("quote.symbol").alias("symbol")).agg(F.max(ranked).alias("n"))
    return newest.select(*KEY, "n.quote.bid", "n.quote.ask", "n.messageId", F.col("n.enqueuedAt").alias("quotedAt"))


def update_board(changed: DataFrame, root: str) -> None:
    """Put the changed rows in place of those of the same topic and symbol in ``price_board``.

    Rows that a crashed update left twice are reduced to the newest.
    """
    spark = changed.sparkSession
    changed = changed.persist()
    try:
        placed = tables.read_table(spark, root, "price_board").select(*KEY, F.input_file_name().alias("file"))
        twice = placed.groupBy(*KEY).count().where("count > 1").select(*KEY)
        files = tables.files_of(placed.join(changed.select(*KEY).unionByName(twice), KEY, "left_semi"))
        rows = changed
        if files:
            kept = tables.read_files(spark, root, "price_board", files).join(changed, KEY, "left_anti")
            newest = F.max(F.struct("quotedAt", "messageId", "bid", "ask")).alias("n")
            rows = rows.unionByName(kept.groupBy(*KEY).agg(newest).select(*KEY, "n.*"))
        tables.replace_files(rows, root, "price_board", files)
    finally:
        changed.unpersist()


def keep_price_board(spark: SparkSession, root: str, checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Update ``price_board`` with every micro-batch of the log; a restart resumes from ``checkpoint``.

    Messages that landed more than once before the start have the values of
    their first landing.
    """
    wanted = F.col("queue").startswith(PRICES)
    log = tables.read_table(spark, root, "messages")
    firsts = first_landings(log.join(log.where(wanted).select("messageId").distinct(), "messageId", "left_semi"))
    stream = log_stream(spark, root, max_files_per_trigger).where(wanted)
    first = lambda c: F.when(F.col("_first").isNotNull(), F.col(f"_first.{c}")).otherwise(F.col(c)).alias(c)
    stream = stream.join(firsts, "messageId", "left").select("messageId", *[first(c) for c in stream.columns if c != "messageId"])
    writer = newest_quotes(stream.where(wanted)).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda changed, _: update_board(changed, root)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Reference SQL (DuckDB dialect) over ``m``, the distinct messages.
PRICE_BOARD_SQL = """
, j AS (SELECT queue, messageId, enqueuedAt, CASE WHEN json_valid(content) THEN content END AS body
        FROM m WHERE messageKind = 'text' AND starts_with(queue, 'topic://prices.')),
 q AS (SELECT *, body ->> '$.symbol' AS symbol FROM j
       WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.symbol') = 'VARCHAR'
         AND json_type(body, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(body, '$.ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT queue, symbol, CAST(body ->> '$.bid' AS DOUBLE) AS bid, CAST(body ->> '$.ask' AS DOUBLE) AS ask,
       messageId, enqueuedAt AS quotedAt
FROM q QUALIFY row_number() OVER (PARTITION BY queue, symbol ORDER BY enqueuedAt DESC, messageId DESC) = 1
"""
