"""Table maintenance: compaction, upserts, pruning, validation, dead letters."""

from __future__ import annotations

import os

import pytest

from msgflow import tables
from msgflow.plans.delivery_reports import pending_deliveries
from tests.helpers import at, message, write_messages

Q, TOPIC = "queue://orders.inbound", "topic://alerts"


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_rewrites_of_the_same_files_do_not_both_succeed(spark, store):
    write_messages(spark, store, [message("ID:1"), message("ID:1", publish="again")])
    log = tables.read_table(spark, store, "messages")
    files = log.inputFiles()
    rest = log.limit(1).checkpoint()
    tables.replace_files(rest, store, "messages", files)
    with pytest.raises(OSError):
        tables.replace_files(rest, store, "messages", files)
    assert tables.read_table(spark, store, "messages").count() == 1
