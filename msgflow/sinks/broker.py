"""Publishing a table to a live queue or topic through the ``jms`` data source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from msgflow.functions.envelope import row_to_text
from msgflow.sinks.queue import check_save_mode
from msgflow.sources.broker import connection_settings, register


def publish_to_broker(df: DataFrame, columns: list[str] | None = None, mode: str = "append", **options) -> None:
    """Send each row of ``df`` as one text message (body as in ``row_to_text``).

    Options are validated on the driver before anything is sent: overwrite
    mode, a missing ``brokerUrl``, an unknown ``connection`` and half a
    credential pair are errors.  Each task opens one client, sends its rows
    and closes the client even on failure.
    """
    check_save_mode(mode)
    connection_settings(options)
    register(df.sparkSession)
    bodies = row_to_text(df, columns, body_col="text")
    writer = bodies.write.format("jms").mode("append")
    for key, value in options.items():
        writer = writer.option(key, str(value))
    writer.save()


def stream_to_broker(df: DataFrame, checkpoint: str, columns: list[str] | None = None,
                     trigger: dict | None = None, **options):
    """Send every micro-batch of a stream to a live queue or topic (at least once)."""
    connection_settings(options)
    register(df.sparkSession)
    writer = row_to_text(df, columns, body_col="text").writeStream.format("jms")
    for key, value in options.items():
        writer = writer.option(key, str(value))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
