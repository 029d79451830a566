"""Operators and reports without reference SQL, checked against brute force and error bounds."""

from __future__ import annotations

import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions import bodies
from msgflow.operators.bursts import idle_gap_bursts
from msgflow.operators.chains import chains
from msgflow.operators.stats import lower_quantile
from msgflow.plans import delivery_reports, flow_reports, log_reports
from tests.helpers import message, write_messages


def first_landings(spark, root) -> pd.DataFrame:
    """First landing of every message, computed in pandas (brute force)."""
    log = tables.read_table(spark, root, "messages").toPandas()
    log = log.sort_values(["messageId", "landedAt", "publishId"], kind="mergesort")
    return log.drop_duplicates("messageId", keep="first")


def brute_chains(parent: dict[str, str]) -> dict[str, tuple[str, int]]:
    out = {}
    linked = set(parent) | set(parent.values())
    for start in linked:
        path, seen, node = [], {}, start
        while node in parent and node not in seen:
            seen[node] = len(path)
            path.append(node)
            node = parent[node]
        if node in seen:  # entered a cycle: its root is the smallest id on it
            cycle = path[seen[node]:]
            root = min(cycle)
            depth = path.index(root) if root in path[: seen[node]] else None
            if depth is None:
                steps_to_cycle = seen[node]
                pos = cycle.index(root)
                entry = 0
                depth = steps_to_cycle + (pos - entry) % len(cycle)
            out[start] = (root, depth)
        else:
            out[start] = (node, len(path))
    return out


def test_chains_with_cycles_match_brute_force(spark):
    links = {"b": "a", "c": "b", "d": "c", "y": "x", "x": "y", "t": "x", "q": "r", "r": "s", "s": "q", "p": "s"}
    rows = [(k, v) for k, v in links.items()] + [("a", None), ("z", "nobody"), ("self", "self")]
    msgs = spark.createDataFrame(rows, "messageId string, correlationId string")
    got = {r["messageId"]: (r["rootId"], r["depth"]) for r in chains(msgs).collect()}
    want = brute_chains(links)
    assert got == want
    assert got["x"] == ("x", 0) and got["y"] == ("x", 1) and got["t"] == ("x", 1)
    assert got["s"] == ("q", 1) and got["r"] == ("q", 2) and got["p"] == ("q", 2)


def test_conversation_chains_match_brute_force_on_the_log(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = first_landings(spark, root)
    known = set(m["messageId"])
    parent = {r.messageId: r.correlationId for r in m.itertuples()
              if r.correlationId is not None and r.correlationId in known and r.correlationId != r.messageId}
    got = {r["messageId"]: (r["rootId"], r["depth"]) for r in flow_reports.conversation_chains(spark, root).collect()}
    assert got == brute_chains(parent)


def wrapped_content(text):
    """The content of a relayed envelope by string operations, or None."""
    parts = text[1:-1].rsplit(",", 4)
    if text[:1] != "[" or text[-1:] != "]" or len(parts) < 5 or not parts[3].startswith("ID:"):
        return None
    return parts[0] if parts[4].startswith(("queue://", "topic://")) else None


def brute_unwrap(text):
    depth = 0
    while text is not None and (inner := wrapped_content(text)) is not None:
        text, depth = inner, depth + 1
    return depth, text


def test_relay_unwrap_depth_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = first_landings(spark, root)
    want = {}
    for r in m[m["messageKind"] == "text"].itertuples():
        depth, inner = brute_unwrap(r.content)
        if depth >= 1:
            want[r.messageId] = (r.queue, depth, inner)
    got = {r["messageId"]: (r["queue"], r["depth"], r["innermost"])
           for r in flow_reports.relay_unwrap_depth(spark, root, unwraps_per_pass=2).collect()}
    assert got == want and max(d for _, d, _ in got.values()) >= 2


def test_json_fields_of_awkward_bodies(spark, store):
    # Made-up order bodies: valid, trailing junk, wrong types, truncated, not an object.
    bodies = {
        "ID:1": '{"orderId": 7, "sku": "A", "qty": 2, "amount": 1.5, "currency": "eur"}',
        "ID:2": '{"orderId": 7} junk',
        "ID:3": '{"orderId": "7", "sku": 5, "qty": 2.5, "amount": "x", "currency": null}',
        "ID:4": '{"orderId": 8, "sku": "B", "qty',
        "ID:5": "[1, 2]",
        "ID:6": "",
        "ID:7": None,
        "ID:8": '  {"OrderId": 9, "orderId": 10}  ',
        "ID:9": '{"orderId": 3, "qty": "3", "amount": "12.5"}',
    }
    write_messages(spark, store, [message(k, content=v) for k, v in bodies.items()])
    got = {r["messageId"]: r.asDict() for r in log_reports.body_json_fields(spark, store).collect()}
    assert got["ID:1"]["parsed"] and got["ID:1"]["orderId"] == 7 and str(got["ID:1"]["amount"]) == "1.50"
    assert not got["ID:2"]["parsed"] and got["ID:2"]["orderId"] is None
    assert got["ID:3"]["parsed"] and got["ID:3"]["orderId"] is None and got["ID:3"]["qty"] is None
    assert got["ID:3"]["sku"] == "5" and got["ID:3"]["currency"] is None
    for mid in ("ID:4", "ID:5", "ID:6", "ID:7"):
        assert not got[mid]["parsed"] and all(got[mid][k] is None for k in ("orderId", "sku", "qty", "amount"))
    assert got["ID:8"]["parsed"] and got["ID:8"]["orderId"] == 10
    assert got["ID:9"]["qty"] is None and str(got["ID:9"]["amount"]) == "12.50"


def test_json_parsed_flag_matches_python_on_the_log(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = first_landings(spark, root)
    m = m[(m["queue"] == "queue://orders.inbound") & (m["messageKind"] == "text")]

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            return False

    want = {r.messageId: is_object(r.content) for r in m.itertuples()}
    got = {r["messageId"]: r["parsed"] for r in log_reports.body_json_fields(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_correlations_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = tables.read_table(spark, root, "messages")
    exact = {r["queue"]: r["n"] for r in log.groupBy("queue").agg(F.countDistinct("correlationId").alias("n")).collect()}
    for r in log_reports.approx_distinct_correlations(spark, root).collect():
        n = exact[r["queue"]]
        assert abs(r["approxCorrelations"] - n) <= 0.05 * n


def test_approx_ack_latency_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lat = delivery_reports._queue_ack_latencies(spark, root).toPandas()
    for r in delivery_reports.approx_ack_latency_quantiles(spark, root).collect():
        values = sorted(lat[lat["queue"] == r["queue"]]["micros"] / 1e6)
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v + 1e-9 for x in values) >= (q - 0.01) * n
            assert sum(x < v - 1e-9 for x in values) <= (q + 0.01) * n


def test_stratified_sample_is_stable_real_and_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    one = log_reports.destination_stratified_sample(spark, root)
    rows = one.collect()
    assert sorted(r["messageId"] for r in rows) == sorted(
        r["messageId"] for r in log_reports.destination_stratified_sample(spark, root).collect()
    )
    m = first_landings(spark, root)
    texts = m[m["messageKind"] == "text"]
    by_id = texts.set_index("messageId")
    for r in rows:
        assert by_id.loc[r["messageId"], "queue"] == r["queue"]
    kept = pd.Series([r["queue"] for r in rows]).value_counts()
    for queue, n in texts.groupby("queue").size().items():
        k = kept.get(queue, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1


def test_lower_quantile_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("a", rnd.randint(-5_000_000, 90_000_000)) for _ in range(2000)] + [("b", 5)] + [("c", 3), ("c", 3), ("c", 9)]
    rows += [("hot", 42)] * 500 + [("hot", 41)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["q"] for r in lower_quantile(df, ["g"], "v", 0.5, bucket_width=1_000_000, name="q").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        k = max(1, math.ceil(0.5 * len(vals)))
        assert got[g] == vals[k - 1]


def test_idle_gap_bursts_match_brute_force(spark):
    rnd = random.Random(3)
    events = []
    for queue in ("q1", "q2", "hot"):
        t = 0
        for _ in range(400 if queue == "hot" else 60):
            t += rnd.choice([0, 0, 1, 5, 30, 60, 61, 200, 3600])
            events.append((queue, t))
    df = spark.createDataFrame(events, "queue string, s long").withColumn("ts", F.timestamp_seconds("s"))
    got = sorted((r["queue"], r["burstStart"], r["messages"])
                 for r in idle_gap_bursts(df, ["queue"], "ts", 60, bucket_seconds=7).collect())
    want = []
    for queue in ("q1", "q2", "hot"):
        times = sorted(s for q, s in events if q == queue)
        start, n, prev = times[0], 0, times[0]
        for s in times:
            if s - prev > 60:
                want.append((queue, start, n))
                start, n = s, 0
            n += 1
            prev = s
        want.append((queue, start, n))
    assert [(q, n) for q, _, n in got] == [(q, n) for q, _, n in sorted(want)]


def test_bodies_with_something_after_their_end_are_not_taken_whole(spark):
    # Made-up bodies for the test.
    rows = [('{"a":1}] junk',), ('{"a":1} junk',), (' {"a":1} ',), ('{"a":1},{"b":2}',), ("[1]",)]
    got = spark.createDataFrame(rows, "b string").select(bodies.is_json_object(F.col("b"))).collect()
    assert [r[0] for r in got] == [False, False, True, False, False]
    wrapped = "[x,null,null,ID:1,queue://a]"
    got = spark.createDataFrame([(wrapped,), (wrapped + "\n",)], "b string").select(bodies.unwrap_once(F.col("b"))).collect()
    assert [r[0] for r in got] == ["x", None]
