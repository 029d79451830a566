"""Destination names and the options that choose them.

A destination is written ``queue://name`` or ``topic://name``.  Names are
case-sensitive and compared exactly, blanks included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUEUE_PREFIX = "queue://"
TOPIC_PREFIX = "topic://"
# Topic used by a stream publisher when neither a topic nor a queue is given.
DEFAULT_STREAM_TOPIC = "sample_topic"
# Topic used by the relay job when the caller names none.
DEFAULT_RELAY_TOPIC = "writing2thisTopic"


def queue_dest(name: str) -> str:
    """``queue://name``; a name that already carries a prefix is kept."""
    if name.startswith(QUEUE_PREFIX) or name.startswith(TOPIC_PREFIX):
        return name
    return QUEUE_PREFIX + name


def topic_dest(name: str) -> str:
    if name.startswith(QUEUE_PREFIX) or name.startswith(TOPIC_PREFIX):
        return name
    return TOPIC_PREFIX + name


def stream_sink_destination(topic: str | None = None, queue: str | None = None) -> str:
    """Where a stream publisher sends: ``topic`` wins, then ``queue``, then the default topic."""
    if topic:
        return topic_dest(topic)
    if queue:
        return queue_dest(queue)
    return topic_dest(DEFAULT_STREAM_TOPIC)


def is_queue(col: Column) -> Column:
    return col.startswith(QUEUE_PREFIX)


def is_topic(col: Column) -> Column:
    return col.startswith(TOPIC_PREFIX)


def family(col: Column) -> Column:
    """The part of a destination before ``://`` (the whole value if there is none)."""
    return F.when(col.contains("://"), F.substring_index(col, "://", 1)).otherwise(col)


def bare_name(col: Column) -> Column:
    """A destination without its ``queue://`` or ``topic://`` prefix."""
    return F.regexp_replace(col, r"^(queue|topic)://", "")


def source_destination(options: dict) -> str:
    """The destination a stream reader follows.

    Accepts ``mqSrcType`` + ``mqSrcName``, or ``queue=`` / ``topic=``; the
    spellings must agree.
    """
    src_type = options.get("mqSrcType")
    name = options.get("mqSrcName")
    queue = options.get("queue")
    topic = options.get("topic")
    if src_type is not None and src_type not in ("queue", "topic"):
        raise ValueError(f"mqSrcType must be 'queue' or 'topic', not {src_type!r}")
    if queue and topic:
        raise ValueError("give either queue or topic, not both")
    if queue:
        if src_type == "topic" or (name and name != queue):
            raise ValueError("queue option conflicts with mqSrcType/mqSrcName")
        return queue_dest(queue)
    if topic:
        if src_type == "queue" or (name and name != topic):
            raise ValueError("topic option conflicts with mqSrcType/mqSrcName")
        return topic_dest(topic)
    if src_type is None:
        raise ValueError("a stream source needs mqSrcType (queue or topic) or a queue/topic option")
    if not name:
        raise ValueError("mqSrcName names no destination")
    return queue_dest(name) if src_type == "queue" else topic_dest(name)
