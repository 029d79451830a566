"""What all parts of the ``jms`` connector share: clients, shared folders and landed frames."""

from __future__ import annotations

import importlib
import inspect
from datetime import datetime, timezone

import pyarrow as pa

#: A landed frame, one row each.
FRAMES = pa.schema([
    ("destination", pa.string()), ("messageId", pa.string()), ("correlationId", pa.string()), ("jmsType", pa.string()),
    ("body", pa.string()), ("kind", pa.string()), ("brokerTime", pa.timestamp("us", tz="UTC")),
    ("receivedAt", pa.timestamp("us", tz="UTC")), ("chunk", pa.int64()), ("seq", pa.int64()),
])


def resolve_connection(name: str | None):
    """Import the client factory named ``"package.module:callable"``."""
    if not name or ":" not in name:
        raise ValueError(
            f"unknown connection {name!r}: name a client factory as 'package.module:callable'"
        )
    module, attr = name.split(":", 1)
    return getattr(importlib.import_module(module), attr)


def connection_settings(options: dict) -> dict:
    """Validated connection options (checked on the driver, before any data moves)."""
    url = options.get("brokerUrl") or options.get("brokerurl")
    if not url:
        raise ValueError("option 'brokerUrl' is required to reach a broker")
    user = options.get("username") or ""
    password = options.get("password") or ""
    if bool(user) != bool(password):
        raise ValueError("give both username and password, or neither")
    connection = options.get("connection")
    resolve_connection(connection)
    return {
        "connection": connection,
        "brokerUrl": url,
        "username": user or None,
        "password": password or None,
        "clientId": options.get("clientId") or options.get("clientid") or None,
    }


def takes_selector(settings: dict) -> bool:
    """Whether the client factory accepts a message selector."""
    return "selector" in inspect.signature(resolve_connection(settings["connection"])).parameters


def open_client(settings: dict, destination: str, selector: str | None = None):
    """A client for one destination; with a selector, the broker hands out only the messages that match it."""
    factory = resolve_connection(settings["connection"])
    return factory(
        brokerUrl=settings["brokerUrl"], username=settings["username"], password=settings["password"],
        clientId=settings["clientId"], destination=destination, **({"selector": selector} if selector else {}),
    )


def frame_table(frames: list[dict], destination: str, chunk: int = 0) -> pa.Table:
    """Received frames as rows to land, numbered in the order in which they came."""
    now = datetime.now(timezone.utc)
    defaults = {"destination": destination, "kind": "text", "receivedAt": now}
    return pa.Table.from_pylist(
        [{**defaults, **frame, "chunk": chunk, "seq": seq} for seq, frame in enumerate(frames)], schema=FRAMES
    )


def arrow_filesystem(path: str):
    """A pyarrow filesystem and path for a Hadoop-style path (``s3a://``, ``file:/``, plain)."""
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.LocalFileSystem(), path
