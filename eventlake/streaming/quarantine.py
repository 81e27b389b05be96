"""Ingestion that sets aside the records that would spoil silver and gold.

One null category fails the silver rules for good, and one clock that runs ahead closes
windows that others still fill. Such records go to a quarantine table with their bytes
and the reason. Bronze still gets every record; silver sees the others only, and so does
its watermark.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.codec import decode_records
from eventlake.functions.windows import interval
from eventlake.layout import Layout
from eventlake.schemas import EVENT_FIELDS
from eventlake.streaming.ingestion import Ingestion, start_bronze, start_silver
from eventlake.streaming.sinks import append_stream

CLOCK_TOLERANCE = "1 minute"


def quarantine_reason(tolerance: str = CLOCK_TOLERANCE) -> Column:
    """Why a decoded record is set aside, the first reason that holds; null for a clean one."""
    undecoded = F.coalesce(*[F.col(name).cast("string") for name in EVENT_FIELDS]).isNull()
    return (
        F.when(undecoded, "undecoded")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("event_time") > F.col("timestamp") + interval(tolerance), "clock_ahead")
        .when(F.col("category").isNull(), "no_category")
    )


@dataclass
class QuarantinedIngestion(Ingestion):
    """The three running queries of an ingestion with quarantine."""

    quarantine: StreamingQuery

    @property
    def queries(self) -> tuple[StreamingQuery, ...]:
        return (self.bronze, self.silver, self.quarantine)


def start_quarantined_ingestion(
    records: DataFrame,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = None,
    tolerance: str = CLOCK_TOLERANCE,
    state_partitions: int | None = None,
) -> QuarantinedIngestion:
    """Start the bronze, silver and quarantine queries on one decoded stream."""
    judged = decode_records(records, keep=("partition", "offset", "timestamp", "value")).withColumn("reason", quarantine_reason(tolerance))
    aside = judged.where("reason IS NOT NULL").select("partition", "offset", "timestamp", "value", "reason")
    quarantine = append_stream(aside, layout.quarantine, layout.quarantine_checkpoint, trigger)
    bronze = start_bronze(judged.select(*EVENT_FIELDS), layout, trigger)
    clean = judged.where("reason IS NULL").select(*EVENT_FIELDS)
    return QuarantinedIngestion(bronze, start_silver(clean, layout, trigger, state_partitions=state_partitions), quarantine)
