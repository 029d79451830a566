"""Batch reads, consumes and publishes of a queue."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.sinks.queue import published, write_queue
from msgflow.sources.queue import consume_queue, read_queue
from tests.helpers import ids, message, write_acks, write_messages

Q = "queue://orders.inbound"


def seed(spark, root):
    write_messages(spark, root, [
        message("ID:1", content="a,b", enq=0),
        message("ID:2", content=None, enq=1),                  # a text message with a null body
        message("ID:3", content="", enq=2),
        message("ID:3", content="", enq=2, landed=50, publish="pub-2"),  # landed twice
        message("ID:4", kind="bytes", content=None, enq=3),
        message("ID:5", enq=4, queue="queue://Orders.Inbound"),  # another queue: case counts
        message("ID:6", enq=5),
    ])
    write_acks(spark, root, [(Q, "", "ID:6", "run-0", 10), (Q, "", "ID:6", "run-0", 10), (Q, "x", "ID:1", "r", 10)])


def test_read_returns_pending_text_messages_and_leaves_them(spark, store):
    seed(spark, store)
    first = read_queue(spark, store, "orders.inbound", onNonText="skip")
    assert ids(first) == ["ID:1", "ID:2", "ID:3"]
    assert ids(read_queue(spark, store, "orders.inbound", onNonText="skip")) == ids(first)
    row = {r["messageId"]: r for r in first.collect()}
    assert row["ID:2"]["content"] is None and row["ID:3"]["content"] == "" and row["ID:1"]["content"] == "a,b"


def test_read_fails_on_pending_non_text_by_default(spark, store):
    seed(spark, store)
    with pytest.raises(Exception, match="bytes"):
        read_queue(spark, store, "orders.inbound").collect()


def test_unknown_queue_reads_empty_with_envelope(spark, store):
    seed(spark, store)
    out = read_queue(spark, store, "nothing.here", onNonText="skip")
    assert out.count() == 0 and out.columns == ["content", "correlationId", "jmsType", "messageId", "queue"]


def test_read_rejects_missing_queue_and_user_schema(spark, store):
    with pytest.raises(ValueError):
        read_queue(spark, store, None)
    with pytest.raises(ValueError):
        read_queue(spark, store, "q", schema="content string")


def test_consume_acknowledges_once_and_then_returns_only_newer(spark, store):
    seed(spark, store)
    before = read_queue(spark, store, "orders.inbound", onNonText="skip").count()
    got = consume_queue(spark, store, "orders.inbound", onNonText="skip")
    first_ids = ids(got)
    assert len(first_ids) == before
    assert ids(got) == first_ids  # stable across actions
    assert consume_queue(spark, store, "orders.inbound", onNonText="skip").count() == 0
    write_messages(spark, store, [message("ID:9", enq=99)])
    assert ids(consume_queue(spark, store, "orders.inbound", onNonText="skip")) == ["ID:9"]
    assert ids(got) == first_ids
    acks = tables.read_table(spark, store, "acks").where(F.col("queue") == Q)
    assert acks.where(F.col("messageId") == "ID:4").count() == 0  # non-text never acknowledged
    # the two seeded runs, plus one per consume that returned rows
    assert acks.groupBy("runId").count().count() == 4


def test_write_refuses_overwrite_and_missing_queue(spark, store):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        write_queue(df, store, "q", mode="overwrite")
    with pytest.raises(ValueError):
        write_queue(df, store, None)
    assert not tables.exists(spark, tables.table_path(store, "messages"))


def test_identical_rows_become_distinct_messages_and_round_trip(spark, store):
    df = spark.createDataFrame([(1, "x,y"), (1, "x,y"), (2, None)], "a int, b string")
    pid = write_queue(df, store, "orders.outbound")
    rows = published(spark, store, pid).collect()
    assert len({r["messageId"] for r in rows}) == 3
    assert all(r["messageId"].startswith("ID:") and r["messageKind"] == "text" for r in rows)
    back = read_queue(spark, store, "orders.outbound")
    assert sorted(r["content"] for r in back.collect()) == ["[1,x,y]", "[1,x,y]", "[2,null]"]


def test_awkward_document_bodies_round_trip_whole(spark, data_dir, store):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text")
    write_queue(docs, store, "docs")
    back = [r["content"] for r in read_queue(spark, store, "docs").collect()]
    sent = Counter(r["text"] if r["text"] is not None else "null" for r in docs.collect())
    assert all(b.startswith("[") and b.endswith("]") for b in back)
    assert Counter(b[1:-1] for b in back) == sent
    assert max(len(b) for b in back) > 30_000
