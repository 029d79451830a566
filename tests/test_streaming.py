"""Streams over the log: resume, acknowledgement after handling, subscriptions, replay-safe publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.streaming import  publish
from tests.helpers import at, ids

Q = "queue://orders.inbound"


def run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def to_parquet(df, out, ckpt):
    return df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt).trigger(
        availableNow=True
    ).start()


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned when no side is small enough to broadcast."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_replay_safe_publish_skips_a_replayed_batch(spark, store):
    source = f"{store}/source"
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    rows.write.parquet(source)
    ckpt = f"{store}/ckpt"

    def start():
        stream = spark.readStream.schema("k int, v string").parquet(source)
        return publish.write_stream(stream, store, ckpt, queue="orders.outbound")

    run(start())
    log = tables.read_table(spark, store, "messages")
    assert sorted(r["content"] for r in log.collect()) == ["[1,a]", "[1,a]", "[2,b]"]
    assert log.select("messageId").distinct().count() == 3
    publish_id = log.first()["publishId"]
    assert publish.publish_batch(rows, publish_id, store, "queue://orders.outbound") is False
    run(start())  # restarted on its checkpoint: nothing new
    assert tables.read_table(spark, store, "messages").count() == 3


def test_stream_sink_destination_rules():
    from msgflow.functions.destinations import stream_sink_destination

    assert stream_sink_destination("alerts.fanout", "orders.outbound") == "topic://alerts.fanout"
    assert stream_sink_destination(None, "orders.outbound") == "queue://orders.outbound"
    assert stream_sink_destination(None, None) == "topic://sample_topic"


def test_replay_completes_a_partly_appended_batch(spark, store):
    destination = "queue://orders.outbound"
    batch = spark.createDataFrame([(i // 2, "v") for i in range(10)], "k int, v string")
    rows = publish.batch_rows(batch, "query:7", destination, at(0))
    tables.append_table(rows.orderBy("messageId").limit(3), store, "messages")
    assert publish.publish_batch(batch.repartition(3), "query:7", store, destination)
    log = tables.read_table(spark, store, "messages")
    assert log.count() == 10 and log.select("messageId").distinct().count() == 10
    assert not publish.publish_batch(batch, "query:7", store, destination)
    backfill = batch.selectExpr("'s' AS stream", "7 AS batch", "k", "v", "monotonically_increasing_id() AS seq").persist()
    publish.publish_batches(backfill.where("seq % 2 = 0"), store, "queue://b", "stream", "batch", ["seq"], ["k", "v"])
    assert tables.read_table(spark, store, "messages").where(F.col("queue") == "queue://b").count() == backfill.where("seq % 2 = 0").count()


def test_many_equal_bodies_get_ids_of_their_own(spark):
    batch = spark.range(5000, numPartitions=7).selectExpr("IF(id % 5 = 0, NULL, 'same') AS body", "id")
    ids = [publish.batch_rows(b, "query:1", "queue://a", at(0), body_col="body") for b in (batch, batch.repartition(3))]
    first, again = ({(r["messageId"], r["content"]) for r in rows.collect()} for rows in ids)
    assert first == again and len(first) == 5000 and sum(content is None for _, content in first) == 1000
