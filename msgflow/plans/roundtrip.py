"""End-to-end check of publish and read: totals survive a round trip through a queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.sinks.queue import write_queue
from msgflow.sources.queue import read_queue


def roundtrip_totals(spark: SparkSession, root: str, queue: str = "totals.check") -> DataFrame:
    """Publish ``[orderId,paid,amount]`` per outbox row, read the queue back, total per paid flag.

    Publishing appends to the store's log; the read goes through the queue
    (pending messages of this publish), not through the outbox.  The result
    must equal grouping the outbox directly by ``paid``.
    """
    outbox = tables.read_table(spark, root, "outbox").select("orderId", "paid", "amount")
    publish_id = write_queue(outbox, root, queue)
    back = read_queue(spark, root, queue, onNonText="skip").where(
        F.col("messageId").startswith(f"ID:{publish_id}:")
    )
    inner = F.substring("content", F.lit(2), F.length("content") - 2)
    parts = back.select(F.split(inner, ",", 3).alias("p"))
    fields = parts.select(
        F.col("p")[1].alias("paid"),
        F.expr("try_cast(p[2] as decimal(18,2))").alias("amount"),
    )
    return fields.groupBy("paid").agg(
        F.count("*").alias("n"), F.sum("amount").cast("decimal(18,2)").alias("total")
    )
