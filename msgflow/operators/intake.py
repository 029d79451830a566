"""Jobs that take pending messages off a queue and pass them on: order intake and dead-letter redrive.

Both write what they made of the messages first and acknowledge only then, so
a failed run can repeat work but never lose a message.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.bodies import field_type, strict_json
from msgflow.functions.destinations import queue_dest
from msgflow.functions.landing import first_landing

DEAD_LETTERS = "queue://DLQ."
ORDER_COLUMNS = [f.name for f in tables.SCHEMAS["current_orders"].fields]


def pending_on(spark: SparkSession, root: str, wanted: Column) -> DataFrame:
    """Pending text messages whose first landing is on a queue that ``wanted`` accepts, all columns.

    Only messages with some landing there are read in full.
    """
    log = tables.read_table(spark, root, "messages")
    there = log.where(wanted).select("messageId").distinct()
    messages = first_landing(log.join(there, "messageId", "left_semi")).where(wanted & (F.col("messageKind") == "text"))
    acked = tables.read_table(spark, root, "acks").where(wanted & (F.col("subscriber") == ""))
    return messages.join(acked.select("queue", "messageId").distinct(), ["queue", "messageId"], "left_anti")


def acknowledge(messages: DataFrame, root: str, run_id: str, at: Column) -> None:
    """Append an acknowledgement for each queue message (queue, messageId)."""
    acks = messages.select("queue", F.lit("").alias("subscriber"), "messageId", F.lit(run_id).alias("runId"), at.alias("ackedAt"))
    tables.append_table(acks, root, "acks")


def order_of(body: Column) -> Column:
    """The order in a JSON body as a struct, or null if the body is not a readable order.

    Types are those of the JSON text: ``"4"`` and ``4.0`` are no integers.  An
    amount is rounded half up to two places.
    """
    parsed = strict_json(body)
    text = lambda name: F.try_variant_get(parsed, f"$.{name}", "string")
    order = F.struct(
        text("orderId").try_cast("bigint").alias("orderId"), text("sku").alias("sku"), text("qty").try_cast("int").alias("qty"),
        text("amount").try_cast("decimal(12,2)").alias("amount"), text("currency").alias("currency"),
    )
    allowed = {"orderId": ["integer"], "qty": ["integer"], "amount": ["integer", "number"], "sku": ["string"], "currency": ["string"]}
    typed = reduce(and_, [field_type(parsed, name).isin(types) for name, types in allowed.items()])
    fits = order["orderId"].isNotNull() & order["qty"].isNotNull() & order["amount"].isNotNull()
    return F.when(typed & fits, order)


def take_orders(spark: SparkSession, root: str, queue: str = "orders.inbound", run_id: str | None = None) -> DataFrame:
    """Move the pending orders of ``queue`` into ``current_orders``, one row per order.

    Each order has the values of its newest message, whatever the order of
    reading.  Messages that hold no readable order go to ``unreadable_orders``.
    Both kinds are acknowledged once both tables are written.
    """
    run_id = run_id or f"intake-{uuid.uuid4().hex}"
    taken = pending_on(spark, root, F.col("queue") == queue_dest(queue)).withColumn("order", order_of(F.col("content")))
    taken = taken.checkpoint(eager=True)

    unreadable = taken.where("order is null").drop("order")
    known = tables.read_table(spark, root, "unreadable_orders").select(F.col("messageId").alias("known"))
    tables.append_table(
        unreadable.join(known, F.col("messageId").eqNullSafe(F.col("known")), "left_anti"), root, "unreadable_orders"
    )

    new = taken.where("order is not null").select(
        "order.*", F.col("jmsType").alias("lastType"), "messageId", F.col("enqueuedAt").alias("updatedAt")
    )
    current = tables.read_table(spark, root, "current_orders")
    placed = current.select("orderId", F.input_file_name().alias("file"))
    files = tables.files_of(placed.join(new, "orderId", "left_semi"))  # the other files hold no order that changes
    if files:
        new = new.unionByName(tables.read_files(spark, root, "current_orders", files))
    rest = [c for c in ORDER_COLUMNS if c not in ("orderId", "updatedAt", "messageId")]
    newest = new.groupBy("orderId").agg(F.max(F.struct("updatedAt", "messageId", *rest)).alias("newest"))
    tables.replace_files(newest.select("orderId", "newest.*"), root, "current_orders", files)
    acknowledge(taken, root, run_id, F.lit(datetime.now(timezone.utc)).cast("timestamp"))
    return tables.read_table(spark, root, "current_orders")


def redrive_dead_letters(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Send pending dead letters back to the queue or topic that their queue is named after.

    A dead letter whose destination is not in the log stays pending.  The new
    message's id derives from the dead letter's, so if a run fails before it
    acknowledges, the next one lands the same message again instead of a
    second one.  Returns ``sourceId, source, target, content``.
    """
    run_id = run_id or f"redrive-{uuid.uuid4().hex}"
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    letters = pending_on(spark, root, F.col("queue").startswith(DEAD_LETTERS))
    name = F.substring("queue", len(DEAD_LETTERS) + 1, 1 << 30)
    held = tables.read_table(spark, root, "messages").select(F.col("queue").alias("held")).distinct()
    targets = (
        letters.select("queue").distinct()
        .withColumn("held", F.explode(F.array(F.concat(F.lit("queue://"), name), F.concat(F.lit("topic://"), name))))
        .join(held, "held").groupBy("queue").agg(F.min("held").alias("target"))  # a queue comes before a topic
    )
    sent = letters.join(targets, "queue").checkpoint(eager=True)
    tables.append_table(
        sent.select(
            "content", "correlationId", "jmsType", F.concat(F.lit("ID:redrive:"), F.sha2("messageId", 256)).alias("messageId"),
            F.col("target").alias("queue"), "messageKind", now.alias("enqueuedAt"), F.lit(run_id).alias("publishId"), now.alias("landedAt"),
        ),
        root, "messages",
    )
    acknowledge(sent, root, run_id, now)
    return sent.select(F.col("messageId").alias("sourceId"), F.col("queue").alias("source"), "target", "content")


# Reference SQL (DuckDB dialect) over ``m``, the distinct messages: dead letters that have a way back.
REDRIVE_SQL = """
, d AS (SELECT messageId AS sourceId, queue AS source, content, substr(queue, 13) AS name FROM m
        WHERE messageKind = 'text' AND starts_with(queue, 'queue://DLQ.')
          AND NOT EXISTS (SELECT 1 FROM acks a WHERE a.queue = m.queue AND a.subscriber = '' AND a.messageId = m.messageId))
SELECT sourceId, source, target, content FROM (
  SELECT *, CASE WHEN 'queue://' || name IN (SELECT queue FROM messages) THEN 'queue://' || name
                 WHEN 'topic://' || name IN (SELECT queue FROM messages) THEN 'topic://' || name END AS target FROM d)
WHERE target IS NOT NULL
"""
