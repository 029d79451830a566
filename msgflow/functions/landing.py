"""One row per message: the values of its first landing.

A message may land in the log more than once (a redelivery landed again, or
a landing job re-run).  Its *first landing* is the row with the smallest
``landedAt``, then the smallest ``publishId``; identical rows count once.

Rows that tie on both (possible when a landing job wrote two versions of
a message in one run) are ordered by their headers and then by their body,
nulls first and strings by code point, so every report picks the same row.
For callers that read no bodies, tied rows with equal headers are
interchangeable, and the body column stays out of their scan.

This is an aggregation, not a window: ``min(struct(landedAt, publishId,
...))`` combines partially before the shuffle, so a messageId that landed a
million times costs one row per map task, and only the columns a caller
asks for travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["landedAt", "publishId"]

# Header columns that decide, in this order, between rows tied on ORDER.
HEADER_TIE_COLUMNS = ["correlationId", "jmsType", "queue", "messageKind", "enqueuedAt"]


def first_landing(messages: DataFrame, columns: list[str] | None = None,
                  derived: dict | None = None, per: Sequence[str] = ("messageId",)) -> DataFrame:
    """Collapse ``messages`` to one row per ``messageId``, or per other key columns given in ``per``.

    ``columns`` are the log columns to keep (default: all).  ``derived`` maps
    new column names to expressions over the body, computed on each log row.
    """
    derived = dict(derived or {})
    if columns is None:
        columns = [c for c in messages.columns if c not in per]
    keep = [c for c in columns if c not in per]
    order = ORDER + [c for c in HEADER_TIE_COLUMNS if c not in per] + (["content"] if "content" in keep or derived else [])
    fields = order + [c for c in keep if c not in order]
    ranked = F.struct(*fields, *[e.alias(n) for n, e in derived.items()])
    first = messages.groupBy(*per).agg(F.min(ranked).alias("_first"))
    return first.select(*per, *[F.col(f"_first.{c}").alias(c) for c in [*keep, *derived]])
