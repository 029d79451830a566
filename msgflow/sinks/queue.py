"""Publishing rows as text messages by appending them to the log.

Each published row becomes one log row: the body is the rendered row, the
destination is ``queue://name`` or ``topic://name``, the message kind is
``text``, and enqueue and landing times are the write time.

Message ids are ``ID:<publishId>:<position>``, where the position is the
row's place in the written data.  Two identical rows therefore get two
messages, and a micro-batch that is planned again from the same input gets
the same ids.  A topic message is stored once; subscribers get their own
copies when they read (see :mod:`msgflow.operators.deliveries`).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.destinations import queue_dest
from msgflow.functions.envelope import render_row

ALLOWED_MODES = ("append", "error", "errorifexists", "ignore", "default", None)


def check_save_mode(mode: str | None) -> None:
    """The log is append-only: overwrite is refused before any data moves."""
    if mode is not None and mode.lower() == "overwrite":
        raise ValueError("the message log is append-only: overwrite mode is not supported")
    if mode is not None and mode.lower() not in ALLOWED_MODES:
        raise ValueError(f"unknown save mode {mode!r}")


def log_rows(df: DataFrame, destination: str, publish_id: str, written_at: datetime | None = None,
             columns: list[str] | None = None, body_col: str | None = None) -> DataFrame:
    """The log rows that publishing ``df`` to ``destination`` adds.

    ``body_col`` names a column that already holds the body; otherwise the
    ``columns`` of each row (all by default) are rendered.
    """
    written_at = written_at or datetime.now(timezone.utc)
    body = F.col(body_col) if body_col else render_row(df, columns)
    ts = F.lit(written_at).cast("timestamp")
    return df.select(
        body.alias("content"),
        F.lit(None).cast("string").alias("correlationId"),
        F.lit(None).cast("string").alias("jmsType"),
        F.concat(F.lit(f"ID:{publish_id}:"), F.monotonically_increasing_id().cast("string")).alias("messageId"),
        F.lit(destination).alias("queue"),
        F.lit("text").alias("messageKind"),
        ts.alias("enqueuedAt"),
        F.lit(publish_id).alias("publishId"),
        ts.alias("landedAt"),
    )


def write_queue(df: DataFrame, root: str, queue: str | None = None, mode: str | None = "append",
                columns: list[str] | None = None, publish_id: str | None = None,
                destination: str | None = None, body_col: str | None = None) -> str:
    """Publish one text message per row of ``df`` to ``queue``.

    Options are checked on the driver before anything is read: a missing
    queue and overwrite mode are errors.  Returns the publish id, which
    tags every row written by this call.
    """
    check_save_mode(mode)
    if destination is None:
        if not queue:
            raise ValueError("option 'queue' is required to publish")
        destination = queue_dest(queue)
    publish_id = publish_id or uuid.uuid4().hex
    tables.append_table(log_rows(df, destination, publish_id, columns=columns, body_col=body_col),
                        root, "messages")
    return publish_id


def published(spark, root: str, publish_id: str, destination: str | None = None) -> DataFrame:
    """The log rows written under ``publish_id`` (pruned to one destination if given)."""
    log = tables.read_table(spark, root, "messages")
    if destination is not None:
        log = log.where(F.col("queue") == destination)
    return log.where(F.col("publishId") == publish_id)
