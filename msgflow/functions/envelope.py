"""The message envelope, body rendering and the text-only rule.

Every read returns the same five nullable string columns, the *envelope*:
``content, correlationId, jmsType, messageId, queue``.  Every publish turns
a row into one text body ``[v1,v2,...]``: the row's values in order,
comma-separated, unquoted, with ``null`` for nulls.  Both are plain column
expressions, so they stay inside whole-stage code generation; ``value_text``
renders the same text for writers that are handed Python rows.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Mapping
from datetime import timezone

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["content", "correlationId", "jmsType", "messageId", "queue"]

ENVELOPE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ENVELOPE_COLUMNS])

# The body kinds a broker delivers; only text bodies can be read.
MESSAGE_KINDS = ["text", "bytes", "map", "object", "stream"]


def reject_user_schema(schema) -> None:
    """Readers have a fixed schema; a caller-supplied one is an error."""
    if schema is not None:
        raise ValueError("the message envelope has a fixed schema; a user-supplied schema is not accepted")


def envelope(df: DataFrame, mapping: Mapping[str, str] | None = None, schema=None) -> DataFrame:
    """Map any table of received messages onto the five envelope columns.

    ``mapping`` names the source column for an envelope column, e.g.
    ``{"content": "body", "queue": "destination"}``; otherwise a column of
    the same name is used, and a header the source lacks becomes null.
    Values are cast to strings and otherwise left unchanged.
    """
    reject_user_schema(schema)
    mapping = dict(mapping or {})
    present = set(df.columns)
    cols = []
    for name in ENVELOPE_COLUMNS:
        source = mapping.get(name, name)
        if source in present:
            cols.append(F.col(source).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def text_only(df: DataFrame, on_non_text: str = "fail", kind_col: str = "messageKind") -> DataFrame:
    """Admit only text messages.

    ``on_non_text="fail"`` (the default) makes the read raise an error that
    names the offending kind as soon as a non-text row is evaluated;
    ``"skip"`` drops such rows.  The check is a filter, so column pruning
    above it cannot remove it.
    """
    kind = F.col(kind_col)
    is_text = kind.eqNullSafe(F.lit("text"))
    if on_non_text == "skip":
        return df.where(is_text)
    if on_non_text != "fail":
        raise ValueError(f"onNonText must be 'fail' or 'skip', not {on_non_text!r}")
    message = F.concat(
        F.lit("cannot read a non-text message of kind '"),
        F.coalesce(kind, F.lit("null")),
        F.lit("'; read with onNonText='skip' to leave such messages out"),
    )
    return df.where(F.when(is_text, F.lit(True)).otherwise(F.raise_error(message)))


def double_text(col: Column) -> Column:
    """The shortest decimal that reads back as the same double.

    The JVM's own text can be longer than needed, or not the nearest, once it has 16 digits or
    more.  Then 15 and 16 digits are tried, and 17 in place of 18; trailing zeros show that still fewer are enough.
    """
    text = col.cast("string")
    digits = F.length(F.regexp_replace(text, r"E.*|\D", ""))
    size = F.abs(col)
    best = text
    for places in (16, 15, 14):
        tried = F.format_string(f"%.{places}e", col)
        mantissa = F.regexp_replace(F.substring_index(tried, "e", 1), "(?<=[0-9])0+$", "")
        power = F.substring_index(tried, "e", -1).cast("int").cast("string")
        plain = F.regexp_replace(tried.cast("decimal(38,19)").cast("string"), r"(?<=\d)0+$", "")
        short = F.when((size >= 1e-3) & (size < 1e7), plain).otherwise(F.concat(mantissa, F.lit("E"), power))
        best = F.when((tried.cast("double") == col) & (digits > (17 if places == 16 else 15)), short).otherwise(best)
    # Rounding up 17 digits that end in 5 can miss the double that 16 of them give.
    cut = F.regexp_replace(best, r"^([^E]*)\d(E.*)?$", "$1$2")
    long = F.length(F.regexp_replace(best, r"E.*|\D", "")) > 16
    best = F.when(long & (cut.cast("double") == col), cut).otherwise(best)
    return F.when((digits >= 16) & (size < float("inf")) & (size > 1e-300), best).otherwise(text)


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Render one value as text the way a message body shows it (null stays null)."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    if isinstance(dtype, T.DoubleType):
        return double_text(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = col.cast(T.TimestampType()).cast("string")
        return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    if isinstance(dtype, T.StructType):
        parts = [F.coalesce(render_value(col[f.name], f.dataType), F.lit("null")) for f in dtype.fields]
        inner = F.concat_ws(",", *parts) if parts else F.lit("")
        return F.when(col.isNull(), F.lit(None)).otherwise(F.concat(F.lit("["), inner, F.lit("]")))
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        items = F.transform(col, lambda x: F.coalesce(render_value(x, element), F.lit("null")))
        return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    return col.cast("string")


def render_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The body expression for ``columns`` of ``df`` (all columns by default)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(df.columns)
    parts = [F.coalesce(render_value(F.col(n), fields[n]), F.lit("null")) for n in names]
    inner = F.concat_ws(",", *parts) if parts else F.lit("")
    return F.concat(F.lit("["), inner, F.lit("]"))


def value_text(value, dtype: T.DataType) -> str:
    """``render_value`` for one Python value, for writers that are handed rows instead of columns; null is ``null``."""
    if value is None:
        return "null"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.BinaryType):
        return b64encode(value).decode()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _float_text(np.float32(value) if isinstance(dtype, T.FloatType) else np.float64(value))
    if isinstance(dtype, T.DecimalType):
        return format(value, "f")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.TimestampType):
            value = value.astimezone(timezone.utc)
        fraction = f"{value.microsecond:06d}".rstrip("0") or "0"
        return f"{value:%Y-%m-%d %H:%M:%S}.{fraction}"
    if isinstance(dtype, T.StructType):
        return "[" + ",".join(value_text(v, f.dataType) for v, f in zip(value, dtype.fields, strict=True)) + "]"
    if isinstance(dtype, T.ArrayType):
        return "[" + ", ".join(value_text(v, dtype.elementType) for v in value) + "]"
    if isinstance(dtype, (T.StringType, T.IntegralType, T.DateType)):
        return str(value)
    raise ValueError(f"render {dtype.simpleString()} columns with row_to_text first")


def _float_text(value: np.floating) -> str:
    """A float as the JVM prints it: plain from 0.001 to below ten million, else with an exponent."""
    if not np.isfinite(value):
        return "NaN" if np.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, unique=True, trim="0")
    digits, exponent = np.format_float_scientific(value, unique=True, trim="0").split("e")
    return f"{digits}E{int(exponent)}"


def row_to_text(df: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None,
                body_col: str = "body") -> DataFrame:
    """Render each row as a message body, keeping ``keep`` columns beside it."""
    return df.select(*(keep or []), render_row(df, columns).alias(body_col))
