"""Keep the pending messages of all queues, so that a read need not go through the whole log.

:func:`save_backlog` stores every queue's pending messages with the names of the
log and acknowledgement files that they reflect.  :func:`read_backlog` then reads
one queue's stored messages and the files that came since, and returns exactly
what :func:`msgflow.sources.queue.read_queue` returns.

A message that lands again after it was acknowledged stays acknowledged: the keys
of new log rows are looked up in the index of all acknowledgements.  If a rewrite
took away a file that a saved backlog reflects, that backlog no longer counts and
the next read or save starts from the whole log.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow import tables
from msgflow.functions.destinations import is_queue, queue_dest
from msgflow.functions.envelope import ENVELOPE_COLUMNS, text_only
from msgflow.functions.landing import first_landing
from msgflow.operators import key_index
from msgflow.operators.deliveries import DELIVERY_KEY

SAVES_SCHEMA = "save string, savedAt timestamp, log array<string>, acks array<string>"


def _path(root: str) -> str:
    return f"{root.rstrip('/')}/backlog"


def _last_save(spark: SparkSession, root: str, log: set[str], acks: set[str]):
    """The newest save whose files are all still there, or None."""
    record = f"{_path(root)}/saves"
    if not tables.exists(spark, record):
        return None
    saves = spark.read.schema(SAVES_SCHEMA).parquet(record).orderBy(F.desc("savedAt"), "save").limit(1).collect()
    return next((s for s in saves if log.issuperset(s["log"]) and acks.issuperset(s["acks"])), None)


def _pending(spark: SparkSession, root: str, log: list[str], acks: list[str], queue: str | None = None) -> DataFrame:
    """Pending messages of one or all queues as of these files, as log rows, non-text ones included."""
    save = _last_save(spark, root, set(log), set(acks))
    new_log = sorted(set(log).difference(save["log"] if save else []))
    new_acks = sorted(set(acks).difference(save["acks"] if save else []))
    own = is_queue(F.col("queue")) if queue is None else F.col("queue") == queue
    read = lambda name, files: (tables.read_files(spark, root, name, files) if files else tables.empty(spark, name)).where(own)
    fresh = read("messages", new_log)
    stored = tables.empty(spark, "messages")
    if save:
        stored = tables.conform(spark.read.schema(tables.SCHEMAS["messages"]).parquet(f"{_path(root)}/{save['save']}"),
                                tables.SCHEMAS["messages"]).where(own)
    acked = read("acks", new_acks).where("subscriber = ''").select(*DELIVERY_KEY)
    if save and new_log:
        keys = fresh.select("queue", F.lit("").alias("subscriber"), "messageId").distinct()
        acked = acked.unionByName(key_index.known_keys(keys, root, "acks").select(*DELIVERY_KEY))
    messages = first_landing(stored.unionByName(fresh), per=["queue", "messageId"])
    return messages.join(acked.select("queue", "messageId").distinct(), ["queue", "messageId"], "left_anti")


def save_backlog(spark: SparkSession, root: str) -> None:
    """Bring the stored backlog of all queues up to date, reading only what came since the last save.

    The save counts once it is complete, so a job that dies on the way changes
    nothing.  Earlier saves stay, since other jobs may be reading them.
    """
    log, acks = (tables.data_files(spark, root, name) for name in ("messages", "acks"))
    save = f"save-{uuid.uuid4().hex}"
    rows = tables.conform(_pending(spark, root, log, acks), tables.SCHEMAS["messages"])
    rows.hint("rebalance", "queue").write.partitionBy("queue").parquet(f"{_path(root)}/{save}")
    record = spark.createDataFrame([(save, datetime.now(timezone.utc), log, acks)], SAVES_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{_path(root)}/saves")
    key_index.refresh(spark, root, "acks")


def read_backlog(spark: SparkSession, root: str, queue: str, onNonText: str = "fail") -> DataFrame:
    """Every pending text message of ``queue``, as ``read_queue`` returns them; nothing is acknowledged."""
    log, acks = (tables.data_files(spark, root, name) for name in ("messages", "acks"))
    return text_only(_pending(spark, root, log, acks, queue_dest(queue)), onNonText).select(*ENVELOPE_COLUMNS)
