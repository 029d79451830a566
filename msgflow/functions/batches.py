"""Rendering whole Arrow batches as message bodies, for writers that run in Python workers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

from msgflow.functions.envelope import value_text


def column_texts(column: pa.Array, dtype: T.DataType) -> pa.Array:
    """A column's values as ``value_text`` renders them; nulls stay null."""
    if isinstance(dtype, T.StringType):
        return column.cast(pa.string())
    if isinstance(dtype, (T.IntegralType, T.BooleanType, T.DateType)) or (isinstance(dtype, T.DecimalType) and dtype.scale <= 6):
        return pc.cast(column, pa.string())
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        found = column.dictionary_encode()  # each value is rendered once
        texts = pa.array([value_text(v, dtype) for v in found.dictionary.to_pylist()], pa.string())
        return texts.take(found.indices)
    if isinstance(dtype, T.StructType):
        fields = [pc.struct_field(column, k) for k in range(len(dtype.fields))]
        return pc.if_else(column.is_valid(), _bodies(fields, dtype, len(column)), pa.scalar(None, pa.string()))
    if isinstance(dtype, T.ArrayType):
        items = column_texts(column.values, dtype.elementType).fill_null("null")
        inner = pc.binary_join(pa.ListArray.from_arrays(column.offsets, items), ", ")
        texts = pc.binary_join_element_wise("[", inner, "]", "")
        return pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))
    return pa.array([None if v is None else value_text(v, dtype) for v in column.to_pylist()], pa.string())


def batch_texts(batch: pa.RecordBatch, schema: T.StructType) -> pa.Array:
    """Each row of a batch as one body, ``[v1,v2,...]``, as ``row_to_text`` renders it."""
    return _bodies(batch.columns, schema, batch.num_rows)


def _bodies(columns: list[pa.Array], schema: T.StructType, rows: int) -> pa.Array:
    if not columns:
        return pa.array(["[]"] * rows, pa.string())
    texts = [column_texts(column, field.dataType) for column, field in zip(columns, schema.fields, strict=True)]
    inner = pc.binary_join_element_wise(*texts, ",", null_handling="replace", null_replacement="null")
    return pc.binary_join_element_wise("[", inner, "]", "")
