"""Ready-made read jobs for the store's standard destinations.

These wrap the general sources with the destinations a deployment watches
most: the hot inbound order queue, the alert topic, and so on.  Every job
takes a session and a store root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow import tables
from msgflow.functions.envelope import text_only
from msgflow.plans.log_reports import first_landing_sql
from msgflow.sources.queue import read_queue

INBOUND_ORDERS = "orders.inbound"


def queue_read(spark: SparkSession, root: str, queue: str = INBOUND_ORDERS,
               on_non_text: str = "skip") -> DataFrame:
    """Pending text messages of the inbound order queue, left pending."""
    return read_queue(spark, root, queue, onNonText=on_non_text)


def text_messages(spark: SparkSession, root: str, on_non_text: str = "skip") -> DataFrame:
    """Every text row of the log as an envelope; other kinds skipped (or failing the read)."""
    log = tables.read_table(spark, root, "messages")
    return text_only(log, on_non_text).select("content", "correlationId", "jmsType", "messageId", "queue")


# Reference SQL (DuckDB dialect): pending text messages of the inbound order queue.
QUEUE_READ_SQL = first_landing_sql("queue = 'queue://orders.inbound'") + """
SELECT content, correlationId, jmsType, messageId, queue FROM m
WHERE messageKind = 'text'
  AND NOT EXISTS (SELECT 1 FROM acks a WHERE a.queue = m.queue AND a.subscriber = '' AND a.messageId = m.messageId)
"""
