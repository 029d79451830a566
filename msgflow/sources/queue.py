"""Batch reads of a queue: read (non-destructive) and consume (acknowledging).

A queue's *pending* messages are its log messages (one per messageId, with
the values of the first landing) that have no acknowledgement with the
same queue, subscriber ``''`` and messageId.

The destination filter prunes the log to one ``queue=`` partition, only
the envelope columns are read, and acknowledgements are reduced to
distinct keys before the anti-join, so a message acknowledged many times
cannot skew it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.destinations import queue_dest
from msgflow.functions.envelope import ENVELOPE_COLUMNS, reject_user_schema, text_only
from msgflow.functions.landing import first_landing


def acked_ids(acks: DataFrame, destination: str, subscriber: str = "") -> DataFrame:
    """Distinct messageIds acknowledged by ``subscriber`` on ``destination``."""
    return (
        acks.where((F.col("queue") == destination) & (F.col("subscriber") == subscriber))
        .select("messageId")
        .distinct()
    )


def pending_messages(spark: SparkSession, root: str, destination: str, subscriber: str = "",
                     on_non_text: str = "fail", since=None) -> DataFrame:
    """Pending messages of one destination for one subscriber, as envelopes.

    ``since`` keeps only messages enqueued at or after that time (a topic
    subscription's start).
    """
    log = tables.read_table(spark, root, "messages").where(F.col("queue") == destination)
    if since is not None:
        log = log.where(F.col("enqueuedAt") >= F.lit(since).cast("timestamp"))
    messages = first_landing(log, ENVELOPE_COLUMNS + ["messageKind", "enqueuedAt"])
    acks = tables.read_table(spark, root, "acks")
    pending = messages.join(acked_ids(acks, destination, subscriber), "messageId", "left_anti")
    return text_only(pending, on_non_text).select(*ENVELOPE_COLUMNS)


def read_queue(spark: SparkSession, root: str, queue: str | None = None, onNonText: str = "fail",
               schema=None) -> DataFrame:
    """Every pending text message of ``queue``; nothing is acknowledged.

    Reading twice gives the same rows; an unknown queue gives an empty
    table with the five envelope columns.  With ``onNonText="fail"`` (the
    default) a pending non-text message fails the read.
    """
    reject_user_schema(schema)
    if not queue:
        raise ValueError("option 'queue' is required to read a queue")
    return pending_messages(spark, root, queue_dest(queue), "", onNonText)


def consume_queue(spark: SparkSession, root: str, queue: str | None = None, onNonText: str = "fail",
                  schema=None, run_id: str | None = None) -> DataFrame:
    """Return the pending text messages of ``queue`` and acknowledge them.

    The result is written to ``consumed.parquet/runId=<run>`` under the
    store first; only once it is durable are the acknowledgements appended,
    one per returned message under one new run id.  The returned DataFrame
    reads that stored result, so it does not change between actions, and a
    second consume returns only messages that arrived since.
    """
    reject_user_schema(schema)
    if not queue:
        raise ValueError("option 'queue' is required to consume a queue")
    destination = queue_dest(queue)
    run_id = run_id or uuid.uuid4().hex
    acked_at = datetime.now(timezone.utc)
    result_path = f"{tables.table_path(root, 'consumed')}/runId={run_id}"
    pending_messages(spark, root, destination, "", onNonText).write.mode("errorifexists").parquet(result_path)
    result = tables.conform(spark.read.parquet(result_path), tables.SCHEMAS["messages"]).select(*ENVELOPE_COLUMNS)
    acks = result.select(
        F.lit(destination).alias("queue"),
        F.lit("").alias("subscriber"),
        "messageId",
        F.lit(run_id).alias("runId"),
        F.lit(acked_at).cast("timestamp").alias("ackedAt"),
    )
    tables.append_table(acks, root, "acks")
    return result
