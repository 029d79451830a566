"""Write web pages as WARC records and put the records of each capture together again.

A capture is three records: a request, a response (or a revisit of an earlier
response with the same payload) and metadata.  Request and metadata name the
response they belong to in ``WARC-Concurrent-To``; in archives written elsewhere
the response may name them instead.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.scratch import stored

#: Every record ends with two line ends.
RECORD_END = "\r\n\r\n"

_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("stated_digest", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])
_COLUMNS = ", ".join(f"{f.name} {'binary' if pa.types.is_binary(f.type) else 'long' if pa.types.is_int64(f.type) else 'string'}" for f in _SCHEMA)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(f"{kind} "), key.cast("string")))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its end; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    size = F.octet_length(block).cast("string")
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("Content-Length: "), size, F.lit("\r\n\r\n"), block)


def write_captures(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one capture for every row of ``page_id`` (unique, long), ``url`` and ``html``.

    The payload is the HTML in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the smallest ``page_id``
    is written in full and the others as revisits of it.  ``folder`` gets gzipped
    WARC files through Spark's own writer, so a lost task leaves no half file.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    ids = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    again = ids.join(firsts, "digest").where("page_id != first_id").select("page_id", "first_id")
    rows = rows.join(again, "page_id", "left")

    url = F.regexp_replace("url", r"[\r\n]+", "")
    response, revisit = _record_id("response", F.col("page_id")), F.col("first_id").isNotNull()
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", url)]
    host, path = F.regexp_extract(url, r"^\w+://([^/?#]+)", 1), F.regexp_extract(url, r"^\w+://[^/?#]+([^#]*)", 1)
    asked = F.concat(
        F.lit("GET "), F.coalesce(F.when(path != "", path), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
        F.coalesce(host, F.lit("")), F.lit("\r\n\r\n"),
    )
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    records = F.array(
        _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", F.col("page_id"))),
                 ("WARC-Concurrent-To", response), *common, ("Content-Type", F.lit("application/http;msgtype=request"))], asked),
        _record([("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response), *common,
                 ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first_id")))),
                 ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 ("Content-Type", F.lit("application/http;msgtype=response"))],
                F.when(revisit, head).otherwise(F.concat(head, "html"))),
        _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", F.col("page_id"))),
                 ("WARC-Concurrent-To", response), *common, ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit("\r\n"))),
    )
    rows.select(F.explode(records).alias("value")).write.text(folder, compression="gzip", lineSep=RECORD_END)


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _parsed(head: bytes, block: bytes) -> dict:
    fields = _fields(head)
    payload = block
    if "application/http" in fields.get("content-type", ""):
        top, _, payload = block.partition(b"\r\n\r\n")
        if _fields(top).get("transfer-encoding", "").lower() == "chunked":
            payload = _dechunked(payload)
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
        "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"), "payload": payload, "payload_bytes": len(payload),
        "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode(),
    }


def _records(lines: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Headers and block of each record; a record cut off at the end of its file is left out."""
    head: list[bytes] = []
    for line in lines:
        if not head:
            if line.startswith(b"WARC/"):
                head.append(line)
            continue
        if line not in (b"\r", b""):
            head.append(line)
            continue
        top = b"\n".join(head).replace(b"\r\n", b"\n").replace(b"\n", b"\r\n")
        size, head = int(_fields(top).get("content-length", 0)), []
        parts, have = [], 0
        while have < size:
            part = next(lines, None)
            if part is None:
                return
            parts.append(part)
            have += len(part) + 1
        yield top, b"\n".join([*parts, b""])[:size]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all gzipped WARC files in a folder, with payloads taken out of HTTP messages.

    A gzipped file is one task's work and is read as a stream, so memory holds one
    record at a time.  ``payload_bytes`` and ``payload_digest`` are those of the bytes
    read; ``stated_digest`` is what the archive claims.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        lines = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        # A task can read several files; a record never goes on in the next.
        for _, own in groupby(lines, itemgetter(0)):
            for head, block in _records(line for _, line in own):
                rows.append(_parsed(head, block))
                held += len(block)
                if len(rows) >= 2000 or held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.gz")
    return lines.select(F.xxhash64(F.input_file_name()), F.col("value").cast("binary")).mapInArrow(parse, _COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the request and metadata concurrent to it.

    Either side may name the other in ``WARC-Concurrent-To``, and metadata may also
    name the request that the response names.  Returns ``record_id`` and the structs
    ``response``, ``request`` and ``metadata``, null where the archive has none.
    Repeated records count once, and of several requests or metadata records of a
    capture the one with the smallest id is taken.  Requests and metadata without
    their response are left out; an empty archive gives an empty table.
    """
    fields = ["record_id", "record_type", "target_uri", "date", "refers_to", "stated_digest", "payload_bytes", "payload_digest", "payload"]
    main = F.col("record_type").isin("response", "revisit")
    meeting = F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    kinds = {"response": main, "request": F.col("record_type") == "request", "metadata": F.col("record_type") == "metadata"}
    # A response that names another record also sends its id to where that record is.
    places = F.array_compact(F.array(
        F.struct(meeting.alias("place"), F.lit(None).cast("string").alias("capture"), F.struct(*fields).alias("body")),
        F.when(main & F.col("concurrent_to").isNotNull(), F.struct(
            F.col("concurrent_to").alias("place"), F.col("record_id").alias("capture"), F.lit(None).alias("body"))),
    ))
    rows = records.where(main | F.col("record_type").isin("request", "metadata")).select("record_type", F.explode(places).alias("at"))
    one = lambda body, kind: F.min_by(F.when(kind, body), F.when(kind, body["record_id"]))
    met = rows.select("record_type", "at.*").where("place is not null").groupBy("place").agg(
        F.min("capture").alias("capture"), *(one(F.col("body"), kind).alias(name) for name, kind in kinds.items())
    )
    captures = met.groupBy(F.coalesce("capture", "place").alias("record_id")).agg(
        *(one(F.col(name), F.col(name).isNotNull()).alias(name) for name in kinds)
    )
    return captures.where("response is not null")


def page_payloads(captures: DataFrame) -> DataFrame:
    """Each page's payload size, digest and record type, with revisits resolved.

    A revisit holds no payload, so its size and digest are those of the response
    it refers to, which ``refers_to`` names by page.
    """
    page = F.regexp_extract(F.decode("metadata.payload", "UTF-8"), r"pageId: (-?\d+)", 1).try_cast("long")
    rows = captures.select(
        "record_id", page.alias("page_id"), "response.record_type", F.col("response.refers_to").alias("first"),
        "response.payload_bytes", "response.payload_digest",
    )
    rows = stored(rows)
    full = rows.where("record_type = 'response'")
    again = rows.where("record_type = 'revisit'").select("page_id", "first", "record_type").join(
        full.select(F.col("record_id").alias("first"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"),
        "first", "left",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return full.withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(again.select(columns))
