"""Connecting the log to a live broker: the ``jms`` data source and parallel ingest.

msgflow does not ship a broker client.  The ``connection`` option names a
factory as ``"package.module:callable"``; it is imported where it is used
and called as ``factory(brokerUrl=..., username=..., password=...,
clientId=..., destination=...)``.  The client it returns must offer:

* ``receive(timeout_ms)`` -> a frame dict (``body``, ``correlationId``,
  ``jmsType``, ``messageId``, ``destination``, ``kind``, ``brokerTime``) or
  ``None`` once nothing arrives within the timeout;
* ``acknowledge()`` -> acknowledge every frame received so far;
* ``send(destination, text)`` and ``close()``.

A factory that also takes ``selector=`` gets a JMS message selector for filters on
headers.

Reads run on executors, one task per destination, and never acknowledge:
a lazy DataFrame may be evaluated more than once.  Destructive receiving is
:func:`ingest`, which lands frames in the log before acknowledging them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StringType, StructType

from msgflow import tables
from msgflow.functions.batches import batch_texts
from msgflow.functions.destinations import queue_dest, stream_sink_destination, topic_dest
from msgflow.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from msgflow.operators import key_index
from msgflow.sources.broker_stream import BrokerStreamReader
from msgflow.sources.frames import arrow_filesystem, connection_settings, frame_table, open_client, takes_selector

ENVELOPE_DDL = ", ".join(f"{c} string" for c in ENVELOPE_COLUMNS)


def _destinations(options: dict) -> list[str]:
    names = [n for n in (options.get("queue") or "").split(",") if n]
    if not names:
        raise ValueError("option 'queue' is required to read from a broker")
    return list(dict.fromkeys(queue_dest(n) for n in names))


#: Columns that a message selector can name, as JMS headers.
SELECTABLE = {"correlationId": "JMSCorrelationID", "jmsType": "JMSType", "messageId": "JMSMessageID"}


class DestinationPartition(InputPartition):
    def __init__(self, destination: str):
        self.destination = destination


class BrokerReader(DataSourceReader):
    """Reads each destination until it stays idle for ``receiver.timeout`` milliseconds."""

    def __init__(self, options: dict):
        self.settings = connection_settings(options)
        self.destinations = _destinations(options)
        self.selector = None
        self.timeout_ms = int(options.get("receiver.timeout", "3000"))
        self.on_non_text = options.get("onNonText") or options.get("onnontext") or "fail"
        if str(options.get("acknowledge", "false")).lower() == "true":
            raise ValueError("a broker read never acknowledges; land messages with ingest() instead")
        if self.on_non_text not in ("fail", "skip"):
            raise ValueError("onNonText must be 'fail' or 'skip'")

    def pushFilters(self, filters):
        """Open only the destinations that a filter on ``queue`` leaves, and let the broker compare headers.

        Headers are compared by the broker if the client factory takes a ``selector``.
        Spark applies all filters once more.
        """
        terms = []
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            values = [condition.value] if isinstance(condition, EqualTo) else getattr(condition, "value", ())
            if column == "queue":
                self.destinations = [d for d in self.destinations if d in values]
            elif column in SELECTABLE and isinstance(condition, EqualTo) and takes_selector(self.settings):
                terms.append(f"{SELECTABLE[column]} = '" + str(condition.value).replace("'", "''") + "'")
            yield condition
        self.selector = " AND ".join(terms) or None

    def partitions(self):
        return [DestinationPartition(d) for d in self.destinations]

    def read(self, partition):
        if partition is None:  # Spark asks so when there is no partition
            return
        client = open_client(self.settings, partition.destination, self.selector)
        try:
            while True:
                frame = client.receive(self.timeout_ms)
                if frame is None:
                    break
                if frame.get("kind", "text") != "text":
                    if self.on_non_text == "skip":
                        continue
                    raise ValueError(f"cannot read a non-text message of kind {frame.get('kind')!r}")
                yield (
                    frame.get("body"), frame.get("correlationId"), frame.get("jmsType"),
                    frame.get("messageId"), frame.get("destination", partition.destination),
                )
        finally:
            client.close()


class BrokerWriter(DataSourceArrowWriter):
    """Sends each row as one text message; one client per task, closed in every case.

    A table whose only column is a string ``text`` has its bodies ready; the rows
    of any other are rendered as ``row_to_text`` does, a batch at a time.
    """

    def __init__(self, options: dict, schema: StructType, destination: str | None = None):
        self.schema = schema
        self.ready = schema.fieldNames() == ["text"] and isinstance(schema[0].dataType, StringType)
        self.settings = connection_settings(options)
        topic, queue = options.get("topic"), options.get("queue")
        if not topic and not queue and not destination:
            raise ValueError("option 'queue' or 'topic' is required to publish")
        self.destination = destination or (topic_dest(topic) if topic else queue_dest(queue))

    def write(self, iterator):
        client = open_client(self.settings, self.destination)
        sent = 0
        try:
            for batch in iterator:
                for text in (batch.column(0) if self.ready else batch_texts(batch, self.schema)).to_pylist():
                    client.send(self.destination, text)
                    sent += 1
        finally:
            client.close()
        return SentMessage(sent)


class SentMessage(WriterCommitMessage):
    def __init__(self, sent: int):
        self.sent = sent


class BrokerStreamWriter(DataSourceStreamArrowWriter):
    """Sends each micro-batch's rows as :class:`BrokerWriter` does.

    A live broker cannot take a message back, so a micro-batch replayed after
    a failure is sent again (at least once).  Use the log and
    :func:`msgflow.streaming.publish.write_stream` for replay-safe publishing.
    ``topic`` wins over ``queue``; with neither, messages go to the default topic.
    """

    def __init__(self, options: dict, schema: StructType):
        destination = stream_sink_destination(options.get("topic"), options.get("queue"))
        self.sender = BrokerWriter(options, schema, destination)

    def write(self, iterator):
        return self.sender.write(iterator)

    def commit(self, messages, batchId):
        return None

    def abort(self, messages, batchId):
        return None


class BrokerDataSource(DataSource):
    """``spark.read.format("jms")`` / ``df.write.format("jms")`` against a live broker."""

    @classmethod
    def name(cls):
        return "jms"

    def schema(self):
        return ENVELOPE_DDL

    def reader(self, schema):
        if schema is not None and schema != ENVELOPE_SCHEMA:
            raise ValueError("the message envelope has a fixed schema; a user-supplied schema is not accepted")
        return BrokerReader(dict(self.options))

    def streamReader(self, schema):
        if schema != ENVELOPE_SCHEMA:
            raise ValueError("the message envelope has a fixed schema; a user-supplied schema is not accepted")
        return BrokerStreamReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("a broker cannot be overwritten: use append mode")
        return BrokerWriter(dict(self.options), schema)

    def streamWriter(self, schema, overwrite):
        return BrokerStreamWriter(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    """Make ``format("jms")`` available in this session, and let its reads see filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(BrokerDataSource)


def scan(spark: SparkSession, **options) -> DataFrame:
    """Read live queues (comma-separated in ``queue``) until idle, as envelopes; nothing is acknowledged."""
    register(spark)
    reader = spark.read.format("jms")
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


# --- Ingest: receive, land, then acknowledge -------------------------------

FRAME_SCHEMA = (
    "destination string, messageId string, correlationId string, jmsType string, body string, "
    "kind string, brokerTime timestamp, receivedAt timestamp, chunk bigint, seq bigint"
)
COUNT_SCHEMA = "destination string, frames bigint, chunks bigint"


def shared_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that this cluster's Hadoop settings give it, so every executor means the same place."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def _receive_and_land(settings: dict, landing: str, chunk_size: int, timeout_ms: int, max_frames: int):
    """Executor side of ingest: per destination, receive chunks, land each, then acknowledge it."""

    def run(batches):
        import pandas as pd
        import pyarrow.parquet as pq

        filesystem, base = arrow_filesystem(landing)
        for batch in batches:
            for destination in batch["destination"]:
                client = open_client(settings, destination)
                frames = chunks = 0
                try:
                    while frames < max_frames:
                        got = []
                        while len(got) < min(chunk_size, max_frames - frames):
                            frame = client.receive(timeout_ms)
                            if frame is None:
                                break
                            got.append(frame)
                        if not got:
                            break
                        table = frame_table(got, destination, chunks)
                        name = f"{uuid.uuid4().hex}-{chunks:06d}.parquet"
                        hidden = f"{base}/_{name}"
                        pq.write_table(table, hidden, filesystem=filesystem)
                        filesystem.move(hidden, f"{base}/{name}")
                        # The chunk is durable; only now may the broker forget it.
                        client.acknowledge()
                        frames += len(got)
                        chunks += 1
                finally:
                    client.close()
                yield pd.DataFrame({"destination": [destination], "frames": [frames], "chunks": [chunks]})

    return run


def ingest(spark: SparkSession, root: str, destinations: list[str], chunk_size: int = 10_000,
           timeout_ms: int = 1000, run_id: str | None = None, consumers_per_destination: int = 1,
           max_frames: int = 1_000_000, **options) -> DataFrame:
    """Receive from live destinations in parallel, land frames in the log, acknowledge after landing.

    Each destination is drained by one task in chunks of at most
    ``chunk_size`` frames; each chunk is written under a hidden name, moved
    into the run's landing folder, and only then acknowledged.  The landed
    frames are then merged into the log, partitioned by destination: a
    messageId already in the log, or received earlier in this run, is not
    landed again.  Returns per destination: frames received, messages
    landed and duplicates.

    A consumer stops when the broker is idle for ``timeout_ms`` or after
    ``max_frames`` frames, so messages reach the log even while a producer never
    pauses; the next run takes the rest.  Frames that an earlier run acknowledged
    but did not merge before it died are merged first.

    ``consumers_per_destination`` runs that many competing consumers (tasks)
    per queue, so a hot queue drains in parallel; keep it at 1 for durable
    topic subscriptions, which allow one connection per client id.
    """
    settings = connection_settings(options)
    run_id = run_id or f"ingest-{uuid.uuid4().hex}"
    merge_leftovers(spark, root)
    landing = shared_path(spark, f"{tables.table_path(root, 'landing')}/run={run_id}")
    filesystem, base = arrow_filesystem(landing)
    filesystem.create_dir(base, recursive=True)
    consumers = [(d, i) for d in destinations for i in range(max(1, consumers_per_destination))]
    dests = spark.createDataFrame(consumers, "destination string, consumer int")
    dests = dests.repartition(max(1, len(consumers)), "destination", "consumer")
    # Receiving is destructive, so it runs exactly once, as its own action.
    dests.mapInPandas(_receive_and_land(settings, landing, chunk_size, timeout_ms, max_frames), COUNT_SCHEMA).write.format(
        "noop"
    ).mode("overwrite").save()
    merged = merge_landing(spark, root, run_id)
    # Frames are counted from what was landed, so a retried task cannot lose count of them.
    landed_frames = spark.read.schema(FRAME_SCHEMA).parquet(landing)
    per_dest = landed_frames.groupBy("destination").agg(F.count("*").alias("frames"))
    asked = spark.createDataFrame([(d,) for d in destinations], "destination string")
    out = asked.join(per_dest, "destination", "left").join(merged, "destination", "left")
    frames = F.coalesce("frames", F.lit(0)).cast("bigint")
    landed = F.coalesce("landed", F.lit(0)).cast("bigint")
    return out.select("destination", frames.alias("frames"), landed.alias("landed"),
                      (frames - landed).alias("duplicates"))


def frame_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every frame that ingest runs receive, repeated deliveries included, as a stream."""
    landing = shared_path(spark, tables.table_path(root, "landing"))
    filesystem, base = arrow_filesystem(landing)
    filesystem.create_dir(base, recursive=True)
    return spark.readStream.schema(FRAME_SCHEMA).parquet(landing).drop("run")


def merge_leftovers(spark: SparkSession, root: str) -> list[str]:
    """Merge the landed frames of runs that ended between acknowledging and merging; return their ids.

    A run's marker, written after its merge, tells how many files it merged.
    """
    filesystem, base = arrow_filesystem(shared_path(spark, tables.table_path(root, "landing")))
    left = []
    for folder in filesystem.get_file_info(FileSelector(base, allow_not_found=True)):
        if not folder.base_name.startswith("run="):
            continue
        files = {f.base_name for f in filesystem.get_file_info(FileSelector(folder.path))}
        landed = sum(name.endswith(".parquet") and name[0] not in "_." for name in files)
        if landed and f"_merged-{landed}" not in files:
            left.append(folder.base_name.removeprefix("run="))
            merge_landing(spark, root, left[-1])
    return left


def merge_landing(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Append a run's landed frames to the log, once per messageId; return landed counts per destination.

    Re-merging the same run adds nothing, so a run interrupted after
    landing can simply be merged again.
    """
    path = shared_path(spark, f"{tables.table_path(root, 'landing')}/run={run_id}")
    filesystem, base = arrow_filesystem(path)
    files = [f.path for f in filesystem.get_file_info(FileSelector(base)) if f.path.endswith(".parquet") and f.base_name[0] not in "_."]
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    first = frames.groupBy("messageId").agg(
        F.min(F.struct("receivedAt", "destination", "chunk", "seq", "body", "correlationId", "jmsType", "kind",
                       "brokerTime")).alias("f")
    ).select("messageId", "f.*").checkpoint(eager=True)
    known = key_index.known_keys(first.select("messageId"), root, "messages")
    fresh = first.join(known, "messageId", "left_anti")
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    rows = fresh.select(
        F.col("body").alias("content"), "correlationId", "jmsType", "messageId",
        F.col("destination").alias("queue"), F.col("kind").alias("messageKind"),
        F.col("brokerTime").alias("enqueuedAt"), F.lit(run_id).alias("publishId"), now.alias("landedAt"),
    ).checkpoint(eager=True)
    tables.append_table(rows, root, "messages")
    key_index.refresh(spark, root, "messages")
    filesystem.open_output_stream(f"{base}/_merged-{len(files)}").close()
    return rows.groupBy(F.col("queue").alias("destination")).agg(F.count("*").alias("landed"))


def ingest_forever(spark: SparkSession, root: str, destinations: list[str], checkpoint: str,
                   interval: str = "10 seconds", **options):
    """Run :func:`ingest` on a repeating trigger; the query restarts from ``checkpoint``."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def each(_batch: DataFrame, batch_id: int) -> None:
        ingest(spark, root, destinations, run_id=f"ingest-{uuid.uuid4().hex}-{batch_id}", **options)

    return (ticks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
