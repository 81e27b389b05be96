"""Streaming ingestion: topic records to the bronze and silver tables.

One decoded stream feeds two independent queries, each with its own sink and
checkpoint: bronze appends every decoded record unchanged; silver keeps a
watermarked window rollup in the state store and appends each window once, when
the watermark closes it. The bronze query has no shuffle; the silver query
shuffles only partial aggregates, one row per (window, category) per task.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.codec import decode_records
from eventlake.functions.windows import WATERMARK_DELAY, WINDOW_DURATION, tumbling_window
from eventlake.layout import Layout
from eventlake.operators.rollups import window_rollup
from eventlake.streaming.sinks import append_stream

log = logging.getLogger(__name__)


def decoded_events(records: DataFrame) -> DataFrame:
    """The event stream: one typed row per topic record, in the bronze schema."""
    return decode_records(records)


def silver_rollup(
    events: DataFrame, window: str = WINDOW_DURATION, watermark: str = WATERMARK_DELAY
) -> DataFrame:
    """Per window and category, event count and mean price, closed by the watermark."""
    return window_rollup(events, keys=("category",), window=window, watermark=watermark)


def distinct_silver_rollup(
    events: DataFrame, window: str = WINDOW_DURATION, watermark: str = WATERMARK_DELAY
) -> DataFrame:
    """The silver rollup counting each ``event_id`` once in a window and category.

    Producer retries repeat a record seconds later, with the same time and category.
    The first aggregation leaves one row per window, category and event id, the
    second rolls those up. Both judge lateness by the window, so an event counts as
    long as its window is open, as in ``silver_rollup``. The state holds the ids of
    open windows. ``events`` must carry the record's ``partition`` and ``offset``: a
    row without an event id is keyed by them, so it is never merged with another.
    """
    record = F.concat_ws(":", F.lit("record"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    key = F.when(F.col("event_id").isNotNull(), F.concat(F.lit("id:"), F.col("event_id"))).otherwise(record)
    once = (
        events.withWatermark("event_time", watermark)
        .where(F.col("event_time").isNotNull())
        .groupBy(tumbling_window("event_time", window).alias("window"), "category", key.alias("event_key"))
        .agg(F.max("price").alias("price"))
    )
    return once.groupBy("window", "category").agg(F.count(F.lit(1)).alias("event_count"), F.avg("price").alias("avg_price"))


def start_bronze(
    events: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every decoded record to bronze: nothing filtered, trimmed or deduplicated."""
    return append_stream(events, layout.bronze, layout.bronze_checkpoint, trigger, query_name)


def start_silver(
    events: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = None,
    window: str = WINDOW_DURATION,
    watermark: str = WATERMARK_DELAY,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed (window, category) group to silver, once.

    ``state_partitions`` sets how many state-store partitions a new checkpoint
    gets; by default ``spark.sql.shuffle.partitions``. It is fixed once the checkpoint exists; later
    starts reuse the stored number.
    """
    rollup = silver_rollup(events, window, watermark)
    conf = events.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions or previous))
    try:
        return append_stream(rollup, layout.silver, layout.silver_checkpoint, trigger, query_name)
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


@dataclass
class Ingestion:
    """The two running queries of one ingestion job."""

    bronze: StreamingQuery
    silver: StreamingQuery

    @property
    def queries(self) -> tuple[StreamingQuery, StreamingQuery]:
        return (self.bronze, self.silver)

    def wait_until_caught_up(self) -> None:
        """For bounded triggers: wait for both queries to finish; raise if one failed."""
        for query in self.queries:
            query.awaitTermination()
        self._raise_failure()

    def process_available(self) -> None:
        """For unbounded triggers: block until both queries processed all input seen so far."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()

    def run_until_either_stops(self, poll_seconds: float = 5.0) -> None:
        """Block until one of the two queries ends (or fails), then stop the other.

        Waits on these two queries only, not on every query of the session.
        """
        try:
            while all(query.isActive for query in self.queries):
                self.bronze.awaitTermination(poll_seconds / 2)
                self.silver.awaitTermination(poll_seconds / 2)
        finally:
            self.stop()
        self._raise_failure()

    def _raise_failure(self) -> None:
        for query in self.queries:
            error = query.exception()
            if error is not None:
                raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def start_ingestion(
    records: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = None,
    window: str = WINDOW_DURATION,
    watermark: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    traced: bool = False,
) -> Ingestion:
    """Decode the record stream once and start the bronze and silver queries on it.

    With ``traced``, bronze also stores each record's ``partition`` and ``offset``, so
    that a replay can tell which records it holds.
    """
    events = decode_records(records, keep=("partition", "offset")) if traced else decoded_events(records)
    bronze = start_bronze(events, layout, trigger)
    silver = start_silver(events, layout, trigger, window, watermark, state_partitions=state_partitions)
    return Ingestion(bronze, silver)


def ingest(
    records: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = "available_now",
    window: str = WINDOW_DURATION,
    watermark: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
    traced: bool = False,
) -> Ingestion:
    """One bounded ingestion run: process what the source holds now, then stop.

    Repeating it on the same layout picks up only new records.
    """
    job = start_ingestion(records, layout, trigger, window, watermark, state_partitions, traced)
    job.wait_until_caught_up()
    return job


def last_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark a query reached, as ISO-8601 text in UTC, or None."""
    for progress in reversed(query.recentProgress or []):
        watermark = (progress.get("eventTime") or {}).get("watermark")
        if watermark:
            return watermark
    return None
