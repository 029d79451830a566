"""Jobs that settle, take in and send back messages, on small stores and against SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from msgflow import tables
from msgflow.operators import intake, periods, settlements
from msgflow.plans.log_reports import FIRST_LANDING_SQL
from msgflow.sources.queue import read_queue
from tests.helpers import at, ids, message, write_acks, write_messages, write_subscriptions
from tests.oracle import assert_same, duck

TOPIC, Q = "topic://alerts", "queue://orders.inbound"
COPIED = ["messages", "acks", "subscriptions", "unsubscriptions", "receipts", "settlements"]


def copy(spark, folder, store, names=COPIED):
    for name in names:
        tables.append_table(tables.read_table(spark, folder, name), store, name)


def write(spark, store, name, rows):
    tables.append_table(spark.createDataFrame(rows, tables.SCHEMAS[name]), store, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_their_sql(spark, data_dir, store, folder):
    path = f"{data_dir}/{folder}"
    copy(spark, path, store)
    assert_same(periods.end_subscriptions(spark, store), duck(path), FIRST_LANDING_SQL + periods.SUBSCRIPTION_PERIODS_SQL)
    assert_same(settlements.backfill_acks(spark, store).drop("runId"), duck(path), settlements.MISSING_ACKS_SQL)
    assert settlements.backfill_acks(spark, store).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redrive_matches_its_sql_and_sends_once(spark, data_dir, store, folder):
    path = f"{data_dir}/{folder}"
    copy(spark, path, store, ["messages", "acks"])
    assert_same(intake.redrive_dead_letters(spark, store), duck(path), FIRST_LANDING_SQL + intake.REDRIVE_SQL)
    assert intake.redrive_dead_letters(spark, store).count() == 0


def test_periods_open_once_and_close_before_a_registration_of_the_same_time(spark, store):
    write_subscriptions(spark, store, [(TOPIC, "a", 10), (TOPIC, "a", 10), (TOPIC, "a", 20), (TOPIC, "a", 30), (TOPIC, "b", 5)])
    write(spark, store, "unsubscriptions", [
        (TOPIC, "a", at(30)), (TOPIC, "a", at(5)), (TOPIC, "b", at(5)), (TOPIC, "none", at(9)), (TOPIC, None, at(9)),
    ])
    write_messages(spark, store, [message(f"ID:{t}", queue=TOPIC, enq=t) for t in (9, 10, 29, 30)])
    once = {(r[1], r[2], r[3]): r[4] for r in periods.end_subscriptions(spark, store).collect()}
    naive = lambda t: at(t).replace(tzinfo=None)
    assert once == {("a", naive(10), naive(30)): 2, ("a", naive(30), None): 1, ("b", naive(5), None): 4}


def test_a_frame_is_settled_by_the_next_session_end_even_hours_later(spark, store):
    frame = lambda i, consumer, dest, mid, t: (i, consumer, dest, mid, None, None, "x", "text", False, 1, at(t), at(t))
    write(spark, store, "receipts", [
        frame(1, "c", Q, "ID:1", 10), frame(2, "c", Q, "ID:2", 20), frame(3, "c", Q, "ID:3", 21), frame(4, "c", Q, "ID:1", 30),
        frame(5, "c", Q, "ID:4", 40_001), frame(6, "d", TOPIC, "ID:5", 1), frame(7, "e", TOPIC, "ID:6", 1), frame(8, None, Q, "ID:7", 1),
    ])
    write(spark, store, "settlements", [
        (2, "c", None, "rollback", at(20)), (1, "c", None, "commit", at(20)), (3, "c", None, "commit", at(40_000)),
        (4, "d", "audit", "commit", at(1)), (5, "e", "", "commit", at(2)),
    ])
    write_acks(spark, store, [(Q, "", "ID:2", "r", 1)])
    got = sorted((r["messageId"], r["subscriber"], r["ackedAt"]) for r in settlements.backfill_acks(spark, store).collect())
    naive = lambda t: at(t).replace(tzinfo=None)
    assert got == [("ID:1", "", naive(20)), ("ID:3", "", naive(40_000)), ("ID:5", "audit", naive(1))]


def body(order="1", qty="2", amount="3.005", more=""):
    return f'{{"orderId":{order},"sku":" A ","qty":{qty},"amount":{amount},"currency":"EUR"{more}}}'


def test_intake_keeps_each_orders_newest_state_and_sets_unreadable_bodies_aside(spark, store):
    bad = [body(order='"1"'), body(order="1.0"), body(qty="3000000000"), body(amount='"3"'), body(amount="1e12"), body() + " x", "", None, "[1]"]
    write_messages(spark, store, [
        message("ID:new", content=body(qty="7", more=',"x":[1]'), enq=50), message("ID:old", content=body(), enq=10),
        message("ID:two", content=body(order="2", amount="1e1"), enq=1), message("ID:bytes", kind="bytes", content=None),
        *[message(f"ID:bad{i}", content=text) for i, text in enumerate(bad)],
    ])
    want = [(1, " A ", 7, Decimal("3.01"), "EUR", None, "ID:new"), (2, " A ", 2, Decimal("10.00"), "EUR", None, "ID:two")]
    state = lambda df: sorted(tuple(r)[:7] for r in df.collect())
    assert state(intake.take_orders(spark, store)) == want
    assert ids(tables.read_table(spark, store, "unreadable_orders")) == sorted(f"ID:bad{i}" for i in range(len(bad)))
    assert read_queue(spark, store, "orders.inbound", onNonText="skip").count() == 0
    write_messages(spark, store, [message("ID:late", content=body(qty="9"), enq=20), message("ID:three", content=body(order="3"), enq=60)])
    assert state(intake.take_orders(spark, store)) == [*want, (3, " A ", 2, Decimal("3.01"), "EUR", None, "ID:three")]
    assert len(state(intake.take_orders(spark, store))) == 3


def test_redrive_prefers_the_queue_and_leaves_letters_without_a_way_back(spark, store):
    write_messages(spark, store, [
        message("ID:1", queue="queue://DLQ.both", content=None), message("ID:2", queue="queue://DLQ.news"), message("ID:3", queue="queue://DLQ.Both"),
        message("ID:4", queue="queue://both"), message("ID:5", queue="topic://both"), message("ID:6", queue="topic://news"),
    ])
    sent = {r["sourceId"]: (r["target"], r["content"]) for r in intake.redrive_dead_letters(spark, store).collect()}
    assert sent == {"ID:1": ("queue://both", None), "ID:2": ("topic://news", "body")}
    assert ids(read_queue(spark, store, "DLQ.Both")) == ["ID:3"]
    assert read_queue(spark, store, "both").count() == 2
