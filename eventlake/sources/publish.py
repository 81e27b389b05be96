"""Publishing event rows as messages: to a Kafka topic or to JSON-lines files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventlake.functions.codec import encode_events, encode_payload
from eventlake.sources.topic import TOPIC


def publish_to_topic(
    events: DataFrame,
    bootstrap_servers: str,
    topic: str = TOPIC,
    options: Mapping[str, str] | None = None,
) -> None:
    """Send each event row as one unkeyed JSON message (batch input).

    Each task produces its own partition's rows; nothing passes through the
    Spark driver. Needs the Spark Kafka connector.
    """
    writer = (
        encode_events(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream_to_topic(
    events: DataFrame,
    bootstrap_servers: str,
    checkpoint: str,
    topic: str = TOPIC,
    options: Mapping[str, str] | None = None,
):
    """Send each row of an event stream as one unkeyed JSON message; returns the query.

    The checkpoint records which input was sent, so a restart does not resend it.
    """
    writer = (
        encode_events(events)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def publish_stream_to_files(events: DataFrame, folder: str, checkpoint: str, trigger=None):
    """Append each row of an event stream as one JSON line to text files; returns the query."""
    from eventlake.streaming.sinks import trigger_options

    writer = (
        events.select(encode_payload(events).alias("value"))
        .writeStream.format("text")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    kwargs = trigger_options(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()


def publish_to_files(events: DataFrame, folder: str, mode: str = "append") -> None:
    """Write each event row as one JSON line of text files in ``folder``."""
    events.select(encode_payload(events).alias("value")).write.mode(mode).text(folder)
