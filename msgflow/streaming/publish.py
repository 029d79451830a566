"""Publishing streams to the log, safely across replays; previews and relays.

Every micro-batch is published under ``publishId = <query id>:<batch id>``.
The query id lives in the checkpoint, so it survives restarts, and a new
checkpoint (whose batch ids restart at 0) gets a new one.  Message ids are
``ID:<publishId>:<body digest>:<number>``, where the number tells equal bodies
of a batch apart: a replay produces the same ids, whatever the order of its
rows, and identical rows within a batch get different ones.

Only the first batch after a (re)start can be a replay.  If the ``publishes``
record has it, it was published in full.  Otherwise those of its messages that
an interrupted append left in the log are skipped and the rest is added.
"""

from __future__ import annotations

import json
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow import tables
from msgflow.functions.destinations import DEFAULT_RELAY_TOPIC, stream_sink_destination, topic_dest
from msgflow.functions.envelope import ENVELOPE_COLUMNS, render_row
from msgflow.sinks.queue import log_rows
from msgflow.streaming.log_stream import persisted

PREVIEW_ROWS = 20


def batch_rows(batch: DataFrame, publish_id: str, destination: str, written_at: datetime,
               columns: list[str] | None = None, body_col: str | None = None) -> DataFrame:
    """The log rows of a micro-batch, with message ids that a replay gives again.

    Log rows with equal bodies differ in nothing else, so they are counted, which
    starts before the shuffle, and written out again by number.  However many rows
    share a body, one row for each task that read them is shuffled.
    """
    rows = log_rows(batch, destination, publish_id, written_at, columns, body_col)
    others = [c for c in rows.columns if c not in ("content", "messageId")]
    counted = rows.groupBy("content", *others).agg(F.count("*").alias("_copies"))
    digest = F.md5(F.coalesce("content", F.lit("~")))
    numbered = counted.withColumn("_number", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    message_id = F.concat_ws(":", F.lit("ID"), F.lit(publish_id), digest, F.col("_number").cast("string"))
    return numbered.withColumn("messageId", message_id).select(rows.columns)


def publish_batch(batch: DataFrame, publish_id: str, root: str, destination: str,
                  columns: list[str] | None = None, body_col: str | None = None, check_log: bool = True) -> bool:
    """Append one micro-batch to the log, leaving out what an earlier run of it has added.

    Returns whether the batch still had to be published.  The log append comes
    first and the publish record second.  Only the first batch that a
    (re)started query runs can be a replay, so streams pass ``check_log=False``
    for later ones, which then read neither table.
    """
    spark = batch.sparkSession
    now = datetime.now(timezone.utc)
    rows = batch_rows(batch, publish_id, destination, now, columns, body_col)
    if check_log:
        mine = (F.col("queue") == destination) & (F.col("publishId") == publish_id)
        if not tables.read_table(spark, root, "publishes").where(mine).isEmpty():
            return False
        there = tables.read_table(spark, root, "messages").where(mine).select("messageId")
        rows = rows.join(there, "messageId", "left_anti")
    tables.append_table(rows, root, "messages")
    record = spark.createDataFrame(
        [(publish_id, destination, None, now)], tables.SCHEMAS["publishes"]
    )
    tables.append_table(record, root, "publishes")
    return True


def query_id(checkpoint: str, spark: SparkSession) -> str:
    """The streaming query id stored in a checkpoint's metadata file."""
    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(text)["id"]


def write_stream(df: DataFrame, root: str, checkpoint: str, topic: str | None = None,
                 queue: str | None = None, columns: list[str] | None = None, body_col: str | None = None,
                 output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Publish every micro-batch of ``df`` to a topic or queue; replays add nothing.

    ``topic`` wins over ``queue``; with neither the default topic is used.
    Each message is stored once; topic subscribers get their copies on read.
    Any output mode is accepted.
    """
    destination = stream_sink_destination(topic, queue)
    spark = df.sparkSession
    ident: dict[str, str] = {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        first = "id" not in ident
        if first:
            ident["id"] = query_id(checkpoint, spark)
        publish_batch(batch, f"{ident['id']}:{batch_id}", root, destination, columns, body_col, check_log=first)

    writer = df.writeStream.foreachBatch(publish).outputMode(output_mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish_batches(batches: DataFrame, root: str, destination: str, stream_col: str, batch_col: str,
                    row_cols: list[str], columns: list[str]) -> DataFrame:
    """Publish many already-formed micro-batches in one job (for backfills and replays).

    ``batches`` holds rows of several micro-batches, identified by
    ``(stream_col, batch_col)``; ``row_cols`` identify a row within its
    batch and become part of its message id, so ids are stable without
    sorting a batch.  Batches in the publish record are skipped, and so are rows
    that are in the destination's log already.  Returns the ``(publishId)`` of
    batches that added rows.
    """
    spark = batches.sparkSession
    pid = F.concat_ws(":", F.col(stream_col).cast("string"), F.col(batch_col).cast("string"))
    rows = batches.withColumn("_publishId", pid)
    candidates = rows.select("_publishId").distinct()
    in_record = (
        tables.read_table(spark, root, "publishes")
        .where(F.col("queue") == destination)
        .select(F.col("publishId").alias("_publishId"))
    )
    fresh = rows.join(in_record.distinct(), "_publishId", "left_anti")
    position = F.concat_ws(":", *[F.col(c).cast("string") for c in row_cols])
    now = datetime.now(timezone.utc)
    ts = F.lit(now).cast("timestamp")
    out = fresh.select(
        render_row(batches, columns).alias("content"),
        F.lit(None).cast("string").alias("correlationId"),
        F.lit(None).cast("string").alias("jmsType"),
        F.concat(F.lit("ID:"), F.col("_publishId"), F.lit(":"), position).alias("messageId"),
        F.lit(destination).alias("queue"),
        F.lit("text").alias("messageKind"),
        ts.alias("enqueuedAt"),
        F.col("_publishId").alias("publishId"),
        ts.alias("landedAt"),
    )
    # An interrupted run may have added some of a batch's rows.  Only the candidate
    # ids are looked up in the destination's log partition, which is never shuffled.
    there = (
        tables.read_table(spark, root, "messages")
        .where(F.col("queue") == destination)
        .join(candidates.withColumnRenamed("_publishId", "publishId"), "publishId", "left_semi")
        .select("messageId")
    )
    out = out.join(there, "messageId", "left_anti").checkpoint(eager=True)
    tables.append_table(out, root, "messages")
    record = out.groupBy("publishId").agg(F.count("*").alias("messages")).select(
        "publishId", F.lit(destination).alias("queue"), "messages", ts.alias("publishedAt")
    )
    tables.append_table(record, root, "publishes")
    return record.select("publishId")


def interactive() -> bool:
    """Whether this driver runs in an interactive shell or notebook."""
    return bool(getattr(sys, "ps1", None)) or "IPython" in sys.modules


def preview_batch(batch: DataFrame, batch_id: int, audit_path: str, limit: int = PREVIEW_ROWS,
                  console: bool | None = None) -> None:
    """Record a micro-batch's id and first rows in an audit table (idempotent per batch).

    The rows are also printed when ``console`` is true, or by default when
    the driver is interactive.
    """
    sample = batch.limit(limit)
    sample.write.mode("overwrite").parquet(f"{audit_path.rstrip('/')}/batchId={batch_id}")
    show = interactive() if console is None else console
    if show:
        print(f"micro-batch {batch_id}")
        sample.show(limit, truncate=False)


def read_previews(spark: SparkSession, audit_path: str, columns: list[str]) -> DataFrame:
    """The audit table: ``batchId`` and the previewed columns."""
    audit = spark.read.parquet(audit_path)
    return audit.select(F.col("batchId").cast("bigint").alias("batchId"), *columns)


def preview_stream(df: DataFrame, audit_path: str, checkpoint: str, limit: int = PREVIEW_ROWS,
                   console: bool | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's id and first ``limit`` rows to ``audit_path`` instead of a console."""

    def preview(batch: DataFrame, batch_id: int) -> None:
        preview_batch(batch, batch_id, audit_path, limit, console)

    writer = df.writeStream.foreachBatch(preview).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def relay(df: DataFrame, root: str, checkpoint: str, audit_path: str, topic: str = DEFAULT_RELAY_TOPIC,
          limit: int = PREVIEW_ROWS, console: bool | None = None, trigger: dict | None = None,
          broker_options: dict | None = None) -> StreamingQuery:
    """Preview each micro-batch of an envelope stream and republish it, wrapped whole, to ``topic``.

    Each batch is computed once (persisted) for both steps; the body of a
    relayed message is its whole envelope rendered as a row.  The query
    resumes from ``checkpoint``, and a replayed batch is not republished to
    the log.  With ``broker_options`` (``connection``, ``brokerUrl``, ...)
    batches go to a live broker instead, at least once.  Returns the
    running query.
    """
    destination = topic_dest(topic)
    spark = df.sparkSession
    ident: dict[str, str] = {}

    def step(batch: DataFrame, batch_id: int) -> None:
        first = "id" not in ident
        if first:
            ident["id"] = query_id(checkpoint, spark)
        batch = persisted(batch)
        try:
            preview_batch(batch, batch_id, audit_path, limit, console)
            if broker_options:
                from msgflow.sinks.broker import publish_to_broker

                publish_to_broker(batch, ENVELOPE_COLUMNS, topic=topic, **broker_options)
            else:
                publish_batch(batch, f"{ident['id']}:{batch_id}", root, destination, ENVELOPE_COLUMNS,
                              check_log=first)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()

