"""First landings in running streams, strict bodies, shortest doubles and repeated board rows."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T
from msgflow.functions.bodies import is_json_object
from msgflow.functions.envelope import row_to_text, value_text
from tests.helpers import at
from tests.test_streaming import run


def test_only_strict_json_counts_as_an_object(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, "x\\n"]}} ', "{}", '{"a": "it\'s"}']
    bad = ["{'a': 1}", '{"a": "x\ny"}', '{"a": 1} x', "[1]", "1", "", '{"a": 1', None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string").select("body", is_json_object(F.col("body")).alias("ok"))
    assert {r["body"]: r["ok"] for r in rows.collect()} == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_doubles_have_the_shortest_text(spark):
    draw = random.Random(1)
    values = [1e23, 2e23, 0.1, 1e7, 1e-4, -1.5, 0.0, float("inf"), 123456.789, 9007199254740993.0, 2.0**-44]
    while len(values) < 100_000:
        value = struct.unpack("d", draw.randbytes(8))[0] if len(values) % 2 else draw.uniform(-1e6, 1e6)
        if value == value and (value == 0 or abs(value) > 1e-300):
            values.append(value)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r["body"][1:-1] for r in row_to_text(df).collect()]
    # Two texts of the same length can read back as one double: either will do.
    wrong = [(v, t) for v, t in zip(values, texts) if float(t) != v or len(t) != len(value_text(v, T.DoubleType()))]
    assert not wrong, (len(wrong), wrong[:5])
