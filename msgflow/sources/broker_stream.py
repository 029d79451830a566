"""The stream read of the ``jms`` data source: live queues and topics as micro-batches.

A broker forgets a message once it is acknowledged and cannot read it again, but
Spark may run a micro-batch again.  So every frame is landed first: a micro-batch is
a numbered folder of Parquet files below the option ``landing``, its number is the
offset in the stream's checkpoint, and its rows always come from these files.

* Looking for news receives one frame of each destination.  If there is one, it is
  landed as the first of the next micro-batch; if not, there is no micro-batch.
* The tasks of that micro-batch receive the rest, a chunk at a time: a chunk is
  written under a hidden name, moved into place, acknowledged, and then handed on.
  A destination ends with silence for ``readInterval`` or after ``maxFrames``.
* A micro-batch run again reads its files.  A task that died part-way leaves whole
  chunks; its next attempt hands these on and receives what is still missing.

A crash between landing a chunk and acknowledging it makes the broker deliver the
chunk once more, as after any lost acknowledgement.  Switch speculative execution
off for these streams: a second attempt of a running task would compete for frames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from msgflow.functions.destinations import TOPIC_PREFIX, queue_dest, source_destination, topic_dest
from msgflow.sources.frames import arrow_filesystem, connection_settings, frame_table, open_client

#: Frames that a task holds in memory and lands in one file.
CHUNK_FRAMES = 10_000
#: Destinations asked for news at the same time.
ASKED_AT_ONCE = 32

#: The columns of the message envelope, by their names in landed files.
_ENVELOPE = {"content": "body", "correlationId": "correlationId", "jmsType": "jmsType", "messageId": "messageId", "queue": "destination"}


def stream_destinations(options) -> list[str]:
    """The destinations of a stream read; a name may list several, separated by commas."""
    whole = source_destination(options)
    kind, names = whole.split("://", 1)
    named = topic_dest if f"{kind}://" == TOPIC_PREFIX else queue_dest
    return list(dict.fromkeys(named(name) for name in names.split(",") if name))


class Received(InputPartition):
    """What one consumer of a destination receives in one micro-batch."""

    def __init__(self, folder: str, destination: str, consumer: int):
        self.folder, self.destination, self.consumer = folder, destination, consumer


class BrokerStreamReader(DataSourceStreamReader):
    """Micro-batches of landed frames.

    Options besides the connection's: ``mqSrcType`` (``queue`` or ``topic``) with ``mqSrcName``, or
    ``queue`` or ``topic``; ``landing``, a folder of this stream alone that all executors reach;
    ``acknowledge`` (default false); ``readInterval`` in milliseconds (default 1000); ``maxFrames`` per
    consumer and micro-batch (default a million); ``consumers`` per queue (default 1, and always 1 for
    topics); ``onNonText`` (``fail`` or ``skip``).

    Without ``acknowledge`` all frames stay on the broker.  A broker then hands them out again from the
    start to every new client, so as many as have been landed are passed over.
    """

    def __init__(self, options):
        self.settings = connection_settings(options)
        self.destinations = stream_destinations(options)
        self.landing = options.get("landing")
        if not self.landing:
            raise ValueError("option 'landing' is required: a folder for received frames that all executors reach")
        self.acknowledge = str(options.get("acknowledge", "false")).lower() == "true"
        self.on_non_text = options.get("onNonText", "fail")
        if self.on_non_text not in ("fail", "skip"):
            raise ValueError("onNonText must be 'fail' or 'skip'")
        self.timeout_ms = int(options.get("readInterval", "1000"))
        self.most = int(options.get("maxFrames", "1000000"))
        self.consumers = int(options.get("consumers", "1"))
        if self.consumers > 1 and not self.acknowledge:
            raise ValueError("several consumers of a queue need acknowledge=true")
        self.last: int | None = None

    # --- On the driver: which micro-batches there are ---

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        filesystem, base = arrow_filesystem(self.landing)
        if self.last is None:
            found = filesystem.get_file_info(FileSelector(base, allow_not_found=True))
            self.last = max([0, *(int(f.base_name[6:]) for f in found if f.base_name.startswith("batch="))])
        waiting = self.last and not _exists(filesystem, f"{_folder(base, self.last)}/_planned")
        if not waiting and self._ask(filesystem, base, self.last + 1):
            self.last += 1
        return {"batch": self.last}

    def _ask(self, filesystem, base: str, batch: int) -> bool:
        """Land the next frame of every destination that has one as the first of a micro-batch."""

        def ask(destination: str) -> bool:
            with closing(open_client(self.settings, destination)) as client:
                if not self.acknowledge and not _pass_over(client, self.timeout_ms, _landed(filesystem, base, destination)):
                    return False
                frame = client.receive(self.timeout_ms)
                if frame is None:
                    return False
                _land(filesystem, _folder(base, batch), f"{quote(destination, safe='')}.first", frame_table([frame], destination))
                if self.acknowledge:
                    client.acknowledge()
            return True

        with ThreadPoolExecutor(min(ASKED_AT_ONCE, len(self.destinations))) as pool:
            return any(list(pool.map(ask, self.destinations)))

    def partitions(self, start: dict, end: dict) -> list[Received]:
        filesystem, base = arrow_filesystem(self.landing)
        parts = []
        for batch in range(start["batch"] + 1, end["batch"] + 1):
            folder = _folder(base, batch)
            for destination in self.destinations:
                if _exists(filesystem, f"{folder}/{quote(destination, safe='')}.first.parquet"):
                    consumers = 1 if destination.startswith(TOPIC_PREFIX) else self.consumers
                    parts += [Received(f"batch={batch:012d}", destination, k) for k in range(consumers)]
            if not _exists(filesystem, f"{folder}/_planned"):
                filesystem.open_output_stream(f"{folder}/_planned").close()
        return parts

    # --- On the executors: their rows ---

    def read(self, partition: Received) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(self.landing)
        folder, name = f"{base}/{partition.folder}", quote(partition.destination, safe="")
        if partition.consumer == 0:
            yield from self._rows(pq.read_table(f"{folder}/{name}.first.parquet", filesystem=filesystem))
        own = f"{name}.{partition.consumer}"
        chunk = 0
        while _exists(filesystem, f"{folder}/{own}.{chunk:06d}.parquet"):
            yield from self._rows(pq.read_table(f"{folder}/{own}.{chunk:06d}.parquet", filesystem=filesystem))
            chunk += 1
        end = f"{folder}/_{own}.end"
        if _exists(filesystem, end):
            return
        with closing(open_client(self.settings, partition.destination)) as client:
            more = self.acknowledge or _pass_over(client, self.timeout_ms, _landed(filesystem, base, partition.destination))
            received = chunk * CHUNK_FRAMES
            while more and received < self.most:
                frames = []
                while len(frames) < min(CHUNK_FRAMES, self.most - received):
                    frame = client.receive(self.timeout_ms)
                    if frame is None:
                        more = False
                        break
                    frames.append(frame)
                if not frames:
                    break
                table = frame_table(frames, partition.destination, chunk)
                _land(filesystem, folder, f"{own}.{chunk:06d}", table)
                # The chunk is durable; only now may the broker forget it.
                if self.acknowledge:
                    client.acknowledge()
                yield from self._rows(table)
                received += len(frames)
                chunk += 1
        filesystem.open_output_stream(end).close()

    def _rows(self, table: pa.Table) -> list[pa.RecordBatch]:
        """The envelopes of landed text frames."""
        text = pc.equal(table["kind"], "text")
        if self.on_non_text == "fail" and not pc.all(text, min_count=0).as_py():
            kind = table.filter(pc.invert(text))["kind"][0].as_py()
            raise ValueError(f"cannot read a non-text message of kind {kind!r}; read with onNonText=skip to leave such messages out")
        return table.filter(text).select(list(_ENVELOPE.values())).rename_columns(list(_ENVELOPE)).to_batches()


def _folder(base: str, batch: int) -> str:
    return f"{base}/batch={batch:012d}"


def _exists(filesystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != FileType.NotFound


def _land(filesystem, folder: str, name: str, table: pa.Table) -> None:
    """Write a file under a hidden name and move it into place; a file of that name must not be there yet."""
    filesystem.create_dir(folder, recursive=True)
    hidden, final = f"{folder}/_{name}-{uuid.uuid4().hex}", f"{folder}/{name}.parquet"
    pq.write_table(table, hidden, filesystem=filesystem)
    if _exists(filesystem, final):
        raise OSError(f"another task receives the same frames: {final} is there already")
    filesystem.move(hidden, final)


def _landed(filesystem, base: str, destination: str) -> int:
    """How many frames of a destination all micro-batches so far have landed."""
    name = f"{quote(destination, safe='')}."
    files = filesystem.get_file_info(FileSelector(base, allow_not_found=True, recursive=True))
    return sum(pq.read_metadata(f.path, filesystem=filesystem).num_rows for f in files if f.base_name.startswith(name))


def _pass_over(client, timeout_ms: int, frames: int) -> bool:
    """Receive frames that were landed before; tells whether all of them were still there."""
    return all(client.receive(timeout_ms) is not None for _ in range(frames))
