"""Live queues and topics read as a stream, against the stand-in client."""

from __future__ import annotations

import json
import os

import pytest

from msgflow.sources import broker, broker_stream
from tests.broker_stub import calls

STUB = "tests.broker_stub:LastingClient"


def frame(number, dest="queue://a", kind="text"):
    """A frame made up for the test."""
    return {"messageId": f"ID:{number}", "body": f"body {number}" if kind == "text" else None, "kind": kind, "destination": dest}


def hand_out(folder, frames):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "frames.json"), "w", encoding="utf-8") as out:
        json.dump(frames, out)
    return str(folder)


def read(spark, url, landing, **options):
    settings = {"connection": STUB, "brokerUrl": url, "landing": str(landing), "acknowledge": "true", "onNonText": "skip",
                "mqSrcType": "queue", "mqSrcName": "a", **options}
    broker.register(spark)
    return spark.readStream.format("jms").options(**settings).load()


def drain(stream, out, checkpoint):
    query = (stream.writeStream.format("parquet").option("path", str(out)).option("checkpointLocation", str(checkpoint))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return [p for p in query.recentProgress if p["numInputRows"]]


def ids(spark, out):
    return sorted(r["messageId"] for r in spark.read.parquet(str(out)).collect())


def test_a_stopped_stream_goes_on_without_repeats_or_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(broker_stream, "CHUNK_FRAMES", 2)
    first = {"queue://a": [frame(i) for i in range(5)] + [frame(9, kind="map")], "queue://b": [frame(7, "queue://b")]}
    url = hand_out(tmp_path / "broker", first)

    def stream():
        return read(spark, url, tmp_path / "landing", mqSrcName="a,b,idle")

    drain(stream(), tmp_path / "out", tmp_path / "ckpt")
    assert ids(spark, tmp_path / "out") == [f"ID:{i}" for i in (0, 1, 2, 3, 4, 7)]
    assert drain(stream(), tmp_path / "out", tmp_path / "ckpt") == []  # no news, no micro-batch
    hand_out(tmp_path / "broker", {**first, "queue://a": first["queue://a"] + [frame(5), frame(6)]})
    drain(stream(), tmp_path / "out", tmp_path / "ckpt")
    assert ids(spark, tmp_path / "out") == [f"ID:{i}" for i in range(8)]
    rows = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert ("body 7", None, None, "ID:7", "queue://b") in rows
    made = calls(url)
    assert all(c["closed"] for c in made) and sum(c["acknowledged"] for c in made) == 9


def test_a_failed_micro_batch_gets_the_same_rows_again(spark, tmp_path):
    url = hand_out(tmp_path / "broker", {"queue://a": [frame(i) for i in range(4)]})
    seen = []

    def handle(batch, number):
        seen.append((number, sorted(r["messageId"] for r in batch.collect())))
        if len(seen) == 1:
            hand_out(tmp_path / "broker", {"queue://a": [frame(i) for i in range(6)]})
            raise RuntimeError("the handler failed")

    def run():
        writer = read(spark, url, tmp_path / "landing").writeStream.foreachBatch(handle)
        writer.option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(Exception, match="the handler failed"):
        run()
    run()
    run()
    assert seen[0] == seen[1] == (0, [f"ID:{i}" for i in range(4)])
    assert [x for _, found in seen[2:] for x in found] == ["ID:4", "ID:5"]


def test_without_acknowledge_every_frame_stays_on_the_broker(spark, tmp_path):
    url = hand_out(tmp_path / "broker", {"topic://news": [frame(i, "topic://news") for i in range(3)]})
    options = {"acknowledge": "false", "mqSrcType": "topic", "mqSrcName": "news"}
    for _ in range(2):
        drain(read(spark, url, tmp_path / "landing", **options), tmp_path / "out", tmp_path / "ckpt")
    assert ids(spark, tmp_path / "out") == ["ID:0", "ID:1", "ID:2"]
    assert all(c["acknowledged"] == 0 and c["closed"] for c in calls(url))


def test_a_task_that_died_part_way_goes_on_after_its_landed_chunks(tmp_path, monkeypatch):
    monkeypatch.setattr(broker_stream, "CHUNK_FRAMES", 2)
    url = hand_out(tmp_path / "broker", {"queue://a": [frame(i) for i in range(8)]})
    reader = broker_stream.BrokerStreamReader({
        "connection": STUB, "brokerUrl": url, "landing": str(tmp_path / "landing"), "acknowledge": "true", "queue": "a",
    })
    part = reader.partitions({"batch": 0}, reader.latestOffset())[0]
    rows = reader.read(part)
    got = [next(rows).num_rows, next(rows).num_rows]
    rows.close()  # the first chunk is landed and acknowledged by now
    assert got == [1, 2] and all(c["closed"] for c in calls(url))
    for _ in range(2):
        found = [x for batch in reader.read(part) for x in batch["messageId"].to_pylist()]
        assert found == [f"ID:{i}" for i in range(8)]


@pytest.mark.parametrize("wrong", [{"mqSrcType": "table"}, {"landing": ""}, {"brokerUrl": ""}, {"username": "u"}, {"onNonText": "x"}])
def test_wrong_options_are_refused(tmp_path, wrong):
    options = {"connection": STUB, "brokerUrl": "x", "landing": str(tmp_path), "mqSrcType": "queue", "mqSrcName": "a", **wrong}
    with pytest.raises(ValueError):
        broker_stream.BrokerStreamReader(options)


def test_a_schema_is_refused(spark, tmp_path):
    broker.register(spark)
    url = hand_out(tmp_path / "broker", {})
    reader = spark.readStream.format("jms").schema("a int").options(connection=STUB, brokerUrl=url, landing=str(tmp_path), queue="a")
    with pytest.raises(Exception, match="fixed schema"):
        drain(reader.load(), tmp_path / "out", tmp_path / "ckpt")
