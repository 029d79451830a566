"""The envelope, body rendering and the text-only rule."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from msgflow import tables
from msgflow.functions.envelope import ENVELOPE_COLUMNS, envelope, row_to_text, text_only
from msgflow.plans.store_reports import OUTBOX_PAYLOAD, row_to_text_report


def body_of(spark, rows, schema):
    return [r["body"] for r in row_to_text(spark.createDataFrame(rows, schema)).collect()]


def test_bodies_of_awkward_rows(spark):
    assert body_of(spark, [(1, None, "x,y")], "a int, b string, c string") == ["[1,null,x,y]"]
    assert body_of(spark, [("",)], "a string") == ["[]"]
    assert body_of(spark, [(True, dt.date(2024, 1, 2), Decimal("1.50"))], "a boolean, b date, c decimal(3,2)") == [
        "[true,2024-01-02,1.50]"
    ]
    assert body_of(spark, [(1.0e7,)], "a double") == ["[1.0E7]"]
    assert body_of(spark, [(1.0e-4,)], "a double") == ["[1.0E-4]"]
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert body_of(spark, [(ts,)], "a timestamp") == ["[2024-01-01 00:00:00.0]"]
    assert body_of(spark, [(Row(x=1, y=None),)], "s struct<x:int,y:string>") == ["[[1,null]]"]
    assert body_of(spark, [(["a", None],)], "a array<string>") == ["[[a, null]]"]
    assert body_of(spark, [([],)], "a array<string>") == ["[[]]"]
    assert body_of(spark, [(bytearray(b"\x00\xff"),)], "b binary") == ["[AP8=]"]


def py_render(value, dtype):
    """Brute-force reference renderer for one value (the body format, written out in Python)."""
    if value is None:
        return "null"
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.DecimalType):
        return f"{value:.{dtype.scale}f}"
    if isinstance(dtype, T.DoubleType):
        mag = abs(value)
        if mag != 0 and (mag >= 1e7 or mag < 1e-3):
            sign, digits, exp = Decimal(repr(value)).as_tuple()
            all_digits = "".join(map(str, digits))
            kept = all_digits.rstrip("0") or "0"
            power = exp + len(all_digits) - 1
            return f"{'-' if sign else ''}{kept[0]}.{kept[1:] or '0'}E{power}"
        text = repr(value)
        return text if "." in text or "e" in text else text + ".0"
    if isinstance(dtype, T.DateType):
        return value.isoformat()
    if isinstance(dtype, T.TimestampType):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        frac = f"{value.microsecond:06d}".rstrip("0")
        return f"{text}.{frac or '0'}"
    if isinstance(dtype, T.ArrayType):
        return "[" + ", ".join(py_render(v, dtype.elementType) for v in value) + "]"
    if isinstance(dtype, T.StructType):
        return "[" + ",".join(py_render(value[f.name], f.dataType) for f in dtype.fields) + "]"
    if isinstance(dtype, T.BinaryType):
        return base64.b64encode(bytes(value)).decode()
    return str(value)


def test_outbox_bodies_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    outbox = tables.read_table(spark, root, "outbox")
    types = {f.name: f.dataType for f in outbox.schema.fields}
    got = {(r["streamId"], r["batchId"], r["seq"], r["body"]) for r in row_to_text_report(spark, root).collect()}
    want = set()
    for r in outbox.collect():
        body = "[" + ",".join(py_render(r[c], types[c]) for c in OUTBOX_PAYLOAD) + "]"
        want.add((r["streamId"], r["batchId"], r["seq"], body))
    assert got == want


def test_envelope_keeps_values_and_fills_missing_headers(spark):
    df = spark.createDataFrame([(" x ", "", "queue://a"), (None, "ID:1", "queue://b")], "body string, messageId string, destination string")
    out = envelope(df, {"content": "body", "queue": "destination"}).collect()
    assert out[0] == Row(content=" x ", correlationId=None, jmsType=None, messageId="", queue="queue://a")
    assert out[1]["content"] is None
    assert envelope(df, {"content": "body"}).columns == ENVELOPE_COLUMNS


def test_envelope_rejects_a_user_schema(spark):
    df = spark.createDataFrame([("a",)], "content string")
    with pytest.raises(ValueError):
        envelope(df, schema="content string")


def test_text_only_fails_by_default_and_skips_on_request(spark):
    df = spark.createDataFrame([("a", "text"), (None, "bytes"), ("", "text")], "content string, messageKind string")
    assert text_only(df, "skip").count() == 2
    with pytest.raises(Exception, match="bytes"):
        text_only(df).select("content").collect()
