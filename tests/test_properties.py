"""Properties over generated rows: publishing keeps bodies, and deliveries add up."""

from __future__ import annotations

import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from msgflow.functions.envelope import row_to_text
from msgflow.plans.delivery_reports import delivery_reconciliation, pending_deliveries
from msgflow.sinks.queue import write_queue
from msgflow.sources.queue import read_queue
from tests.helpers import message, write_acks, write_messages, write_subscriptions

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), text), min_size=1, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_publish_then_read_keeps_the_multiset_of_bodies(spark, data):
    root = tempfile.mkdtemp(prefix="msgflow-prop-")
    df = spark.createDataFrame(data, "n int, s string")
    expected = Counter(r["body"] for r in row_to_text(df).collect())
    write_queue(df, root, "prop.q")
    got = Counter(r["content"] for r in read_queue(spark, root, "prop.q").collect())
    assert got == expected


@SETTINGS
@given(st.lists(st.booleans(), min_size=1, max_size=10), st.lists(st.booleans(), min_size=1, max_size=10))
def test_pending_plus_acknowledged_equals_published(spark, queue_acks, topic_acks):
    root = tempfile.mkdtemp(prefix="msgflow-prop-")
    q, t = "queue://prop.q", "topic://prop.t"
    msgs = [message(f"ID:q{i}", queue=q, enq=i) for i in range(len(queue_acks))]
    msgs += [message(f"ID:t{i}", queue=t, enq=i) for i in range(len(topic_acks))]
    write_messages(spark, root, msgs)
    write_subscriptions(spark, root, [(t, "a", 0), (t, "b", 3)])
    acks = [(q, "", f"ID:q{i}", "r", 99) for i, on in enumerate(queue_acks) if on]
    acks += [(t, "a", f"ID:t{i}", "r", 99) for i, on in enumerate(topic_acks) if on]
    acks += [(q, "", "ID:nowhere", "r", 99)]
    write_acks(spark, root, acks)
    rec = {(r["queue"], r["subscriber"]): r for r in delivery_reconciliation(spark, root).collect()}
    pending = Counter((r["queue"], r["subscriber"]) for r in pending_deliveries(spark, root).collect())
    for key, r in rec.items():
        assert r["published"] == r["acked"] + r["pending"]
        assert r["pending"] == pending.get(key, 0)
    assert rec[(q, "")]["acked"] == sum(queue_acks) and rec[(q, "")]["strayAcks"] == 1
    assert rec[(t, "a")]["acked"] == sum(topic_acks)
    assert rec[(t, "b")]["published"] == max(0, len(topic_acks) - 3)
