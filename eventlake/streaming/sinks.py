"""Append-only Parquet sinks for streaming queries, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Named triggers: "available_now" runs until the input present at the start is
# processed, then stops; None keeps Spark's default (a new micro-batch as soon as
# the previous one ends, forever).
TRIGGERS: Mapping[str, Mapping[str, object]] = {
    "available_now": {"availableNow": True},
    "once": {"once": True},
}


def trigger_options(trigger: str | Mapping[str, object] | None) -> Mapping[str, object] | None:
    """Keyword arguments for ``DataStreamWriter.trigger``; a mapping passes through
    (such as ``{"processingTime": "30 seconds"}``)."""
    if trigger is None or isinstance(trigger, Mapping):
        return trigger
    return TRIGGERS[trigger]


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | Mapping[str, object] | None = None,
    query_name: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start appending a stream to the Parquet table at ``path``.

    The sink's commit log and the checkpoint together make each micro-batch land
    exactly once: a restart on the same checkpoint repeats no rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if query_name:
        writer = writer.queryName(query_name)
    kwargs = trigger_options(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()
