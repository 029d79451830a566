"""The live-broker connectors, run against a stand-in client."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.sinks.broker import publish_to_broker
from msgflow.sources import broker
from tests.broker_stub import calls

STUB = "tests.broker_stub:FolderClient"


def frame(mid, body, kind="text", dest="queue://orders.inbound", t=0):
    """A frame made up for the test, as a live broker would hand it out."""
    stamp = f"2026-11-02T00:00:{t:02d}+00:00"
    return {"messageId": mid, "body": body, "kind": kind, "destination": dest, "correlationId": None,
            "jmsType": "T", "brokerTime": stamp, "receivedAt": stamp}


def make_broker(folder, frames):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "frames.json"), "w", encoding="utf-8") as f:
        json.dump(frames, f)
    return folder


def test_scan_reads_until_idle_without_acknowledging(spark, tmp_path):
    url = make_broker(str(tmp_path / "b"), {
        "queue://orders.inbound": [frame("ID:1", "a,b"), frame("ID:2", None, kind="bytes"), frame("ID:1", "a,b", t=5)],
        "queue://other": [frame("ID:9", "x", dest="queue://other")],
    })
    df = broker.scan(spark, connection=STUB, brokerUrl=url, queue="orders.inbound,other", onNonText="skip")
    got = sorted((r["messageId"], r["content"], r["queue"]) for r in df.collect())
    assert got == [("ID:1", "a,b", "queue://orders.inbound"), ("ID:1", "a,b", "queue://orders.inbound"),
                   ("ID:9", "x", "queue://other")]
    made = calls(url)
    assert made and all(c["closed"] and c["acknowledged"] == 0 for c in made)


def test_scan_closes_the_client_when_a_read_fails(spark, tmp_path):
    url = make_broker(str(tmp_path / "b"), {"queue://q": [frame("ID:1", "ok", dest="queue://q"), frame("ID:2", "explode")]})
    with pytest.raises(Exception):
        broker.scan(spark, connection=STUB, brokerUrl=url, queue="q").collect()
    assert calls(url) and all(c["closed"] for c in calls(url))


def test_options_are_checked_before_any_data_moves(spark, tmp_path):
    url = make_broker(str(tmp_path / "b"), {})
    with pytest.raises(ValueError):
        broker.connection_settings({"connection": STUB})
    with pytest.raises(ValueError):
        broker.connection_settings({"connection": "no-such-broker", "brokerUrl": url})
    with pytest.raises(ValueError):
        broker.connection_settings({"connection": STUB, "brokerUrl": url, "username": "u"})
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        publish_to_broker(df, mode="overwrite", connection=STUB, brokerUrl=url, queue="q")
    assert calls(url) == []


def test_publish_sends_each_row_once_with_one_client_per_task(spark, tmp_path):
    url = make_broker(str(tmp_path / "b"), {})
    df = spark.createDataFrame([(1, "x,y"), (1, "x,y"), (2, None)], "a int, b string").repartition(2)
    publish_to_broker(df, connection=STUB, brokerUrl=url, topic="alerts")
    made = calls(url)
    sent = sorted(tuple(s) for c in made for s in c["sends"])
    assert sent == [("topic://alerts", "[1,x,y]"), ("topic://alerts", "[1,x,y]"), ("topic://alerts", "[2,null]")]
    assert all(c["closed"] for c in made) and len(made) <= 2


def test_ingest_lands_once_then_acknowledges(spark, store, tmp_path):
    url = make_broker(str(tmp_path / "b"), {
        "queue://a": [frame("ID:1", "one", dest="queue://a", t=1), frame("ID:1", "one", dest="queue://a", t=2),
                      frame("ID:2", "two", dest="queue://a", t=3)],
        "queue://b": [frame("ID:3", "three", dest="queue://b", t=1), frame("ID:old", "x", dest="queue://b", t=2)],
    })
    from tests.helpers import message, write_messages
    write_messages(spark, store, [message("ID:old", queue="queue://b")])
    out = broker.ingest(spark, store, ["queue://a", "queue://b"], chunk_size=2, connection=STUB, brokerUrl=url)
    got = sorted((r["destination"], r["frames"], r["landed"], r["duplicates"]) for r in out.collect())
    assert got == [("queue://a", 3, 2, 1), ("queue://b", 2, 1, 1)]
    log = tables.read_table(spark, store, "messages")
    assert log.groupBy("messageId").count().where(F.col("count") > 1).count() == 0
    made = {c["destination"]: c for c in calls(url)}
    assert made["queue://a"]["acknowledged"] == 3 and made["queue://a"]["closed"]


def test_stream_to_broker_sends_every_row(spark, tmp_path):
    from msgflow.sinks.broker import stream_to_broker

    url = make_broker(str(tmp_path / "b"), {})
    source = str(tmp_path / "src")
    spark.createDataFrame([(1, "a"), (2, None)], "k int, v string").write.parquet(source)
    stream = spark.readStream.schema("k int, v string").parquet(source)
    q = stream_to_broker(stream, str(tmp_path / "ckpt"), connection=STUB, brokerUrl=url, queue="orders.outbound")
    q.awaitTermination()
    sent = sorted(tuple(s) for c in calls(url) for s in c["sends"])
    assert sent == [("queue://orders.outbound", "[1,a]"), ("queue://orders.outbound", "[2,null]")]


def test_ingest_accepts_a_uri_style_store_root(spark, store, tmp_path):
    url = make_broker(str(tmp_path / "b"), {"queue://a": [frame("ID:1", "one", dest="queue://a")]})
    root = f"file:{store}"
    out = broker.ingest(spark, root, ["queue://a"], connection=STUB, brokerUrl=url)
    assert [(r["frames"], r["landed"]) for r in out.collect()] == [(1, 1)]
    assert tables.read_table(spark, root, "messages").count() == 1


def test_ingest_never_acknowledges_when_landing_fails(spark, store, tmp_path):
    bad = frame("ID:1", "one", dest="queue://a")
    bad["brokerTime"] = "not a time"  # made up for the test: this frame cannot be written
    url = make_broker(str(tmp_path / "b"), {"queue://a": [bad]})
    with pytest.raises(Exception):
        broker.ingest(spark, store, ["queue://a"], connection=STUB, brokerUrl=url)
    made = calls(url)
    assert made and all(c["acknowledged"] == 0 and c["closed"] for c in made)
    assert tables.read_table(spark, store, "messages").count() == 0


def test_frames_acknowledged_before_a_crash_are_merged_by_the_next_run(spark, store, tmp_path, monkeypatch):
    url = make_broker(str(tmp_path / "b"), {"queue://a": [frame("ID:1", "one", dest="queue://a")]})
    with monkeypatch.context() as patch:
        patch.setattr(broker, "merge_landing", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            broker.ingest(spark, store, ["queue://a"], connection=STUB, brokerUrl=url)
    assert tables.read_table(spark, store, "messages").count() == 0
    empty = make_broker(str(tmp_path / "c"), {})
    broker.ingest(spark, store, ["queue://a"], connection=STUB, brokerUrl=empty).collect()
    assert [r["messageId"] for r in tables.read_table(spark, store, "messages").collect()] == ["ID:1"]
    assert broker.merge_leftovers(spark, store) == []


def test_ingest_ends_while_the_producer_goes_on(spark, store, tmp_path):
    url = make_broker(str(tmp_path / "b"), {"queue://a": [frame(f"ID:{i}", "x", dest="queue://a", t=i) for i in range(9)]})
    out = broker.ingest(spark, store, ["queue://a"], chunk_size=2, max_frames=5, connection=STUB, brokerUrl=url)
    assert [(r["frames"], r["landed"]) for r in out.collect()] == [(5, 5)]
    assert calls(url)[0]["acknowledged"] == 5


def test_any_table_is_written_with_the_same_bodies_as_row_to_text(spark, tmp_path):
    df = spark.sql("""
        select * from values
          (1, 'x,y', true, 1.5d, float(0.1), 12.30bd, timestamp'2026-11-02 01:02:03.45', date'2026-11-02', array(1, null), named_struct('a', 1e10d, 'b', null), X'01ff'),
          (null, null, false, 1e-5d, float(3e9), -0.01bd, timestamp'2026-11-02 00:00:00', null, null, null, null),
          (3, '', null, double('NaN'), float('-Infinity'), null, null, date'0999-01-01', array(), named_struct('a', 123456.0d, 'b', null), X'')
        as t(i, text, flag, d, f, n, at, day, list, inner, raw)""")
    sent = []
    for name, publish in (("a", publish_to_broker), ("b", lambda df, **o: df.write.format("jms").mode("append").options(**o).save())):
        url = make_broker(str(tmp_path / name), {})
        publish(df, connection=STUB, brokerUrl=url, queue="orders.outbound")
        sent.append(sorted(s[1] for c in calls(url) for s in c["sends"]))
    assert len(sent[0]) == 3 and sent[0] == sent[1]


def test_filters_reach_the_broker(spark, tmp_path):
    """A filter on ``queue`` opens only that destination; one on a header becomes a selector."""
    url = make_broker(str(tmp_path / "b"), {f"queue://{q}": [frame(f"ID:{q}", q, dest=f"queue://{q}")] for q in ("a", "b", " a")})
    df = broker.scan(spark, connection="tests.broker_stub:SelectingClient", brokerUrl=url, queue="a,b, a")
    assert [r["content"] for r in df.where("queue = 'queue:// a' and messageId = 'ID: a'").collect()] == [" a"]
    assert [(c["destination"], c["selector"]) for c in calls(url)] == [("queue:// a", "JMSMessageID = 'ID: a'")]
    assert df.where("queue = 'queue://none'").count() == 0 and df.where("queue in ('queue://a', 'queue://b')").count() == 2


def test_a_stream_without_a_destination_goes_to_the_default_topic(spark, tmp_path):
    url = make_broker(str(tmp_path / "b"), {})
    spark.createDataFrame([("x",)], "text string").write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("text string").parquet(str(tmp_path / "in"))
    broker.register(spark)
    stream.writeStream.format("jms").options(connection=STUB, brokerUrl=url, checkpointLocation=str(tmp_path / "c")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert [s for c in calls(url) for s in c["sends"]] == [["topic://sample_topic", "x"]]
