"""Layout of a message store and safe reads and writes of its tables.

A store is one root folder with one Parquet dataset per table, each named
``<table>.parquet``:

=================  ============================================================
``messages``       the message log; append-only, partitioned by ``queue``
``acks``           acknowledgements ``(queue, subscriber, messageId, runId,
                   ackedAt)``; ``subscriber`` is ``''`` for queues
``subscriptions``  durable topic subscriptions; the earliest row of a
                   ``(queue, clientId)`` is its start
``outbox``         rows waiting to be published, as micro-batches
``receipts``       frames received from a live broker before landing
``publishes``      durable record of published micro-batches (replay guard)
=================  ============================================================

Readers always return the declared columns in the declared order with
UTC ``timestamp`` types, whatever layout the files have, so callers can
rely on names and types.  A missing table reads as an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.session import ensure_utc

S, TS, L = T.StringType(), T.TimestampType(), T.LongType()

ENVELOPE_COLUMNS = ["content", "correlationId", "jmsType", "messageId", "queue"]

SCHEMAS: dict[str, T.StructType] = {
    "messages": T.StructType(
        [T.StructField(c, S) for c in ENVELOPE_COLUMNS]
        + [
            T.StructField("messageKind", S),
            T.StructField("enqueuedAt", TS),
            T.StructField("publishId", S),
            T.StructField("landedAt", TS),
        ]
    ),
    "acks": T.StructType(
        [
            T.StructField("queue", S),
            T.StructField("subscriber", S),
            T.StructField("messageId", S),
            T.StructField("runId", S),
            T.StructField("ackedAt", TS),
        ]
    ),
    "subscriptions": T.StructType(
        [T.StructField("queue", S), T.StructField("clientId", S), T.StructField("subscribedAt", TS)]
    ),
    "receipts": T.StructType(
        [
            T.StructField("receiptId", L),
            T.StructField("consumerId", S),
            T.StructField("destination", S),
            T.StructField("messageId", S),
            T.StructField("correlationId", S),
            T.StructField("jmsType", S),
            T.StructField("body", S),
            T.StructField("kind", S),
            T.StructField("redelivered", T.BooleanType()),
            T.StructField("deliveryCount", T.IntegerType()),
            T.StructField("brokerTime", TS),
            T.StructField("receivedAt", TS),
        ]
    ),
    "unsubscriptions": T.StructType(
        [T.StructField("queue", S), T.StructField("clientId", S), T.StructField("unsubscribedAt", TS)]
    ),
    "subscription_periods": T.StructType(
        [
            T.StructField("queue", S),
            T.StructField("clientId", S),
            T.StructField("subscribedAt", TS),
            T.StructField("unsubscribedAt", TS),
            T.StructField("copies", L),
        ]
    ),
    "settlements": T.StructType(
        [
            T.StructField("settlementId", L),
            T.StructField("consumerId", S),
            T.StructField("clientId", S),
            T.StructField("outcome", S),
            T.StructField("settledAt", TS),
        ]
    ),
    "current_orders": T.StructType(
        [
            T.StructField("orderId", L),
            T.StructField("sku", S),
            T.StructField("qty", T.IntegerType()),
            T.StructField("amount", T.DecimalType(12, 2)),
            T.StructField("currency", S),
            T.StructField("lastType", S),
            T.StructField("messageId", S),
            T.StructField("updatedAt", TS),
        ]
    ),
    "price_board": T.StructType(
        [
            T.StructField("queue", S),
            T.StructField("symbol", S),
            T.StructField("bid", T.DoubleType()),
            T.StructField("ask", T.DoubleType()),
            T.StructField("messageId", S),
            T.StructField("quotedAt", TS),
        ]
    ),
    "publishes": T.StructType(
        [
            T.StructField("publishId", S),
            T.StructField("queue", S),
            T.StructField("messages", L),
            T.StructField("publishedAt", TS),
        ]
    ),
}

SCHEMAS["unreadable_orders"] = SCHEMAS["messages"]

# Tables written partitioned by destination, so a destination filter prunes files.
PARTITIONED_BY = {"messages": "queue", "publishes": "queue"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in order, cast to its types.

    ``timestamp_ntz`` columns become UTC ``timestamp`` values; columns the
    data lacks are filled with nulls.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table; a missing or empty table gives no rows."""
    ensure_utc(spark)
    path = table_path(root, name)
    if not exists(spark, path):
        if name in SCHEMAS:
            return empty(spark, name)
        raise FileNotFoundError(path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if name in SCHEMAS:
            return empty(spark, name)
        raise
    if name in SCHEMAS:
        return conform(df, SCHEMAS[name])
    return normalize_timestamps(df)


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Cast every top-level ``timestamp_ntz`` column to a UTC ``timestamp``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast(TS).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a store table, partitioned as the layout says."""
    if name in SCHEMAS:
        df = conform(df, SCHEMAS[name])
    writer = df.write.mode("append")
    if name in PARTITIONED_BY:
        writer = writer.partitionBy(PARTITIONED_BY[name])
    writer.parquet(table_path(root, name))


def files_of(rows: DataFrame) -> list[str]:
    """The distinct data files named by ``rows``' column ``file`` (from ``input_file_name``)."""
    return [row["file"] for row in rows.select("file").distinct().collect()]


def data_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The data files of a store table now, named as :func:`read_files` takes them."""
    return read_table(spark, root, name).inputFiles()


def read_files(spark: SparkSession, root: str, name: str, files: list[str]) -> DataFrame:
    """Read only the given data files of a store table."""
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in files]
    fs, target = _hadoop_path(spark, table_path(root, name))
    reader = spark.read
    if fs.getFileStatus(target).isDirectory():
        reader = reader.option("basePath", table_path(root, name))
    df = reader.parquet(*paths)
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def replace_files(df: DataFrame, root: str, name: str, files: list[str]) -> str:
    """Put the rows of ``df`` in place of a store table's data files ``files``.

    ``files`` are names as ``input_file_name`` and ``DataFrame.inputFiles`` give
    them; ``df`` must stem from exactly these files.  All other files stay, so
    rows appended in the meantime are kept.

    The new files are written beside the table and move in only when complete,
    before the old ones leave.  A reader or a crash in between can thus see a
    row twice but never miss one; reports take a message's first landing, a
    delivery's first acknowledgement and a subscription's first registration,
    so a repeated row does not change them.  If another rewrite took any of
    ``files`` away, nothing is changed and an error is raised.  Returns the
    folder that keeps the old files, which are never deleted.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    if name in SCHEMAS:
        df = conform(df, SCHEMAS[name])
    target = table_path(root, name)
    tag = uuid.uuid4().hex[:12]
    staged, kept = f"{target}.next-{tag}", f"{target}.replaced-{tag}"
    if name in PARTITIONED_BY:
        # A destination's rows meet in few tasks, which keeps files large; a hot one is split by size.
        df.hint("rebalance", PARTITIONED_BY[name]).write.partitionBy(PARTITIONED_BY[name]).parquet(staged)
    else:
        df.write.parquet(staged)
    fs, _ = _hadoop_path(spark, target)
    target_path, staged_path, kept_path = (
        fs.makeQualified(jvm.org.apache.hadoop.fs.Path(p)) for p in (target, staged, kept)
    )
    old = [fs.makeQualified(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f))) for f in files]
    if not all(fs.exists(f) for f in old):
        raise OSError(f"another job rewrote {target} in the meantime")
    if fs.exists(target_path) and fs.getFileStatus(target_path).isFile():
        # A table given as one file becomes a folder; here alone the old rows must leave first.
        fs.mkdirs(kept_path)
        _move(jvm, fs, target_path, jvm.org.apache.hadoop.fs.Path(kept_path, target_path.getName()))
        old = []
    fs.mkdirs(target_path)
    found = fs.listFiles(staged_path, True)
    new = []
    while found.hasNext():
        path = found.next().getPath()
        if path.getName()[0] not in "_.":
            new.append(path)
    for path in new:
        _move(jvm, fs, path, _moved(jvm, path, staged_path, target_path))
    for path in old:
        _move(jvm, fs, path, _moved(jvm, path, target_path, kept_path))
    fs.delete(staged_path, True)  # written above and empty by now
    return kept


def _moved(jvm, path, source, destination):
    """``path`` below ``source`` as the same path below ``destination``."""
    return jvm.org.apache.hadoop.fs.Path(destination.toString() + path.toString()[len(source.toString()):])


def _move(jvm, fs, path, destination) -> None:
    fs.mkdirs(destination.getParent())
    if not fs.rename(path, destination):
        raise OSError(f"could not move {path.toString()} to {destination.toString()}")
