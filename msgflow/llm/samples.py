"""Bounded samples and folds that depend on a row's id alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def about(df: DataFrame, rows: int, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df`` picked by a hash of their id, or all if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30))
    return df.where(draw < int(rows / total * (1 << 30)))


def about_each(df: DataFrame, by: str, rows: int, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """About ``rows`` rows of each value of ``by``, picked by a hash of their id, or all of a value that has fewer.

    Adds ``share``, the part of the value's rows that is picked.  Rows without a value are left out.
    """
    shares = df.groupBy(by).agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30))
    return df.join(F.broadcast(shares), by).where(draw < F.col("share") * (1 << 30))
