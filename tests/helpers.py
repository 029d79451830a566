"""Build small message stores from rows written in a test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from msgflow import tables

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def message(mid, queue="queue://orders.inbound", content="body", kind="text", enq=0.0, landed=None,
            publish="pub-1", corr=None, jms_type=None):
    landed_at = at(enq + 1 if landed is None else landed)
    return (content, corr, jms_type, mid, queue, kind, at(enq), publish, landed_at)


def write_messages(spark, root, rows):
    df = spark.createDataFrame(rows, tables.SCHEMAS["messages"])
    tables.append_table(df, root, "messages")


def write_acks(spark, root, rows):
    df = spark.createDataFrame(
        [(q, s, m, r, at(t)) for q, s, m, r, t in rows], tables.SCHEMAS["acks"]
    )
    tables.append_table(df, root, "acks")


def write_subscriptions(spark, root, rows):
    df = spark.createDataFrame([(q, c, at(t)) for q, c, t in rows], tables.SCHEMAS["subscriptions"])
    tables.append_table(df, root, "subscriptions")


def ids(df) -> list[str]:
    return sorted(r["messageId"] for r in df.select("messageId").collect())
