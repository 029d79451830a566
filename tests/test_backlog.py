"""The index of a table's keys and the stored backlog, compared with reads of the whole tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from msgflow import tables
from msgflow.operators import key_index
from msgflow.sources.backlog import read_backlog, save_backlog
from msgflow.sources.queue import read_queue
from tests.helpers import message, write_acks, write_messages

Q, OTHER = "queue://orders.inbound", "queue://other"


def known(spark, store, *wanted):
    found = key_index.known_keys(spark.createDataFrame([(w,) for w in wanted], "messageId string"), store, "messages")
    return sorted(r["messageId"] for r in found.collect())


def test_index_answers_like_the_table_at_every_age(spark, store):
    assert known(spark, store, "ID:1", None) == []
    assert not key_index.refresh(spark, store, "messages", most_loose=1)
    for day in range(5):
        write_messages(spark, store, [message(f"ID:{day}-{i}") for i in range(20)] + [message(None), message("ID:again")])
        assert known(spark, store, f"ID:{day}-7", f"ID:{day + 1}-7", "ID:again", None) == [f"ID:{day}-7", "ID:again"]
        if day != 3:
            assert key_index.refresh(spark, store, "messages", most_loose=1)
        assert known(spark, store, "ID:0-3", f"ID:{day}-19", "ID:x") == sorted({"ID:0-3", f"ID:{day}-19"})


def test_lookup_opens_only_folders_that_can_hold_its_keys(spark, store, monkeypatch):
    monkeypatch.setattr(key_index, "FOLDER_KEYS", 10)
    write_messages(spark, store, [message(f"ID:{i}") for i in range(600)])
    key_index.refresh(spark, store, "messages", most_loose=1)
    wanted = spark.createDataFrame([("ID:5",), ("ID:77",)], "messageId string")
    found = key_index.known_keys(wanted, store, "messages")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 2 and "PartitionFilters: [folder" in plan and "messages.parquet" not in plan


def test_ids_that_left_the_log_are_unknown_again(spark, store):
    write_messages(spark, store, [message("ID:1"), message("ID:2")])
    key_index.refresh(spark, store, "messages", most_loose=1)
    files = tables.data_files(spark, store, "messages")
    kept = tables.read_files(spark, store, "messages", files).where("messageId = 'ID:2'")
    tables.replace_files(kept, store, "messages", files)
    assert known(spark, store, "ID:1", "ID:2") == ["ID:2"]


def same_as_full_read(spark, store):
    for queue in (Q, OTHER, "queue://unknown"):
        name = queue.removeprefix("queue://")
        full = read_queue(spark, store, name, onNonText="skip")
        got = read_backlog(spark, store, name, onNonText="skip")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, full.collect()))


def test_second_read_opens_only_the_backlog_and_new_files(spark, store):
    write_messages(spark, store, [message(f"ID:{i}") for i in range(50)])
    write_acks(spark, store, [(Q, "", f"ID:{i}", "r", 1) for i in range(40)])
    old = set(tables.data_files(spark, store, "messages") + tables.data_files(spark, store, "acks"))
    save_backlog(spark, store)
    assert not old.intersection(read_backlog(spark, store, "orders.inbound").inputFiles())
    write_messages(spark, store, [message("ID:new"), message("ID:3")])
    key_index.refresh(spark, store, "acks", most_loose=1)
    again = read_backlog(spark, store, "orders.inbound")
    assert not old.intersection(again.inputFiles())
    assert again.count() == 11 and again.where(F.col("messageId") == "ID:new").count() == 1
