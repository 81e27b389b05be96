"""Visits of the shop: the stretches of a session without a long silence, as a stream.

A visit is written once, when the watermark has passed its last event by the length of
a silence. Until then it is kept in the query's state, which a restart picks up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.windows import WATERMARK_DELAY
from eventlake.layout import Layout
from eventlake.streaming.sinks import append_stream

SILENCE = "30 minutes"
# Joins a session's events in each task before the shuffle, so that a crawler's session
# costs a few rows there and not one for each event.
_MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def session_visits(events: DataFrame, silence: str = SILENCE, watermark: str | None = None) -> DataFrame:
    """Per session and visit, when it started and ended and what was done in it.

    A silence of more than ``silence`` starts a new visit. Events without a time are
    left out; those without a session are a session of their own. On a stream, pass
    ``watermark``.
    """
    if watermark is not None:
        events = events.withWatermark("event_time", watermark)

    def count(event_type: str) -> Column:
        return F.count_if(F.col("event_type") == event_type)

    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.session_window("event_time", silence).alias("visit"), "session_id")
        .agg(
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            F.count(F.lit(1)).alias("events"),
            count("view").alias("views"),
            count("cart").alias("carts"),
            count("remove_from_cart").alias("removals"),
            count("purchase").alias("purchases"),
        )
        .drop("visit")
    )


def start_visits(
    events: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = None,
    silence: str = SILENCE,
    watermark: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each finished visit to the visits table, once."""
    conf = events.sparkSession.conf
    previous = conf.get(_MERGE_FIRST)
    conf.set(_MERGE_FIRST, "true")
    try:
        return append_stream(session_visits(events, silence, watermark), layout.visits, layout.visits_checkpoint, trigger)
    finally:
        conf.set(_MERGE_FIRST, previous)
