"""Streaming jobs over an archive of topic records.

Each job takes a session and the folder that holds the topic archive
(``click_messages`` Parquet files, with the columns a Kafka source yields), reads
it as a stream from the start, runs the ingestion queries until they have caught
up, and returns what the sinks hold, read back through their commit logs. Sinks
and checkpoints go to a fresh layout under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.codec import decode_lines, decode_records
from eventlake.layout import Layout
from eventlake.operators.reconcile import bronze_silver_accounting
from eventlake.plans.gold import refresh_gold
from eventlake.schemas import EVENT, QUARANTINED, SILVER, VISIT
from eventlake.session import run_dir
from eventlake.sources.fs import is_dir
from eventlake.sources.tables import read_table
from eventlake.sources.topic import read_event_lines, read_topic_archive
from eventlake.streaming.quarantine import start_quarantined_ingestion
from eventlake.streaming.sinks import append_stream
from eventlake.streaming.visits import start_visits
from eventlake.streaming.ingestion import (
    decoded_events,
    distinct_silver_rollup,
    ingest,
    last_watermark,
    start_bronze,
    start_silver,
)

ARCHIVE = "click_messages"


def archive_stream(spark: SparkSession, folder: str, streaming: bool = True) -> DataFrame:
    """The topic archive in ``folder`` as a stream of records, or as a table of them.

    The archive is a folder of part files, or one or more files beside other tables.
    """
    table = f"{folder}/{ARCHIVE}.parquet"
    if is_dir(spark, table):
        return read_topic_archive(spark, table, streaming=streaming)
    return read_topic_archive(spark, folder, f"{ARCHIVE}*.parquet", streaming=streaming)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def run_bronze(records: DataFrame, layout: Layout, trigger: str | Mapping[str, object] | None = "available_now") -> None:
    """Bronze ingestion alone; a bounded run ends when the source is caught up."""
    _finish(start_bronze(decoded_events(records), layout, trigger))


def run_silver(records: DataFrame, layout: Layout, trigger: str | Mapping[str, object] | None = "available_now") -> StreamingQuery:
    """Silver ingestion alone; returns the finished query (for its progress)."""
    query = start_silver(decoded_events(records), layout, trigger)
    _finish(query)
    return query


def ingest_bronze_lines(
    spark: SparkSession,
    landing: str,
    layout: Layout,
    trigger: str | Mapping[str, object] | None = "available_now",
) -> None:
    """Bronze ingestion from a folder of JSON-lines files, such as an archived dump.

    The folder is watched as a file stream: each file is read once per
    checkpoint, and files added later are read by the next run.
    """
    events = decode_lines(read_event_lines(spark, landing))
    _finish(start_bronze(events, layout, trigger))


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record, decoded, appended to bronze."""
    layout = Layout(run_dir(spark, "ingest-bronze"))
    run_bronze(archive_stream(spark, tables_dir), layout)
    return read_table(spark, layout.bronze, EVENT)


def ingest_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the topic: each (window, category) the watermark closed, once."""
    layout = Layout(run_dir(spark, "ingest-silver"))
    run_silver(archive_stream(spark, tables_dir), layout)
    return read_table(spark, layout.silver, SILVER)


def ingest_silver_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the topic with producer retries counted once (by event id, within the watermark)."""
    layout = Layout(run_dir(spark, "ingest-silver-distinct"))
    events = decode_records(archive_stream(spark, tables_dir), keep=("partition", "offset"))
    rollup = distinct_silver_rollup(events)
    _finish(append_stream(rollup, layout.silver, layout.silver_checkpoint, "available_now"))
    return read_table(spark, layout.silver, SILVER)


def ingest_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver from one decoded stream; per category, what silver does not hold yet."""
    layout = Layout(run_dir(spark, "ingest-fanout"))
    ingest(archive_stream(spark, tables_dir), layout)
    return bronze_silver_accounting(read_table(spark, layout.bronze, EVENT), read_table(spark, layout.silver, SILVER))


def session_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished visits from the topic: what each session did until it was silent for 30 minutes."""
    layout = Layout(run_dir(spark, "session-visits"))
    _finish(start_visits(decoded_events(archive_stream(spark, tables_dir)), layout, "available_now"))
    return read_table(spark, layout.visits, VISIT)


def quarantined_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that would spoil silver, set aside while bronze, silver and gold are made from the topic."""
    layout = Layout(run_dir(spark, "quarantined-ingest"))
    start_quarantined_ingestion(archive_stream(spark, tables_dir), layout, "available_now").wait_until_caught_up()
    refresh_gold(spark, layout.silver, layout.gold)
    return read_table(spark, layout.quarantine, QUARANTINED)


def watermark_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest decoded event time and the watermark silver reached, after the whole topic."""
    layout = Layout(run_dir(spark, "watermark"))
    reached = last_watermark(run_silver(archive_stream(spark, tables_dir), layout))
    events = decoded_events(archive_stream(spark, tables_dir, streaming=False))
    return events.agg(F.max("event_time").alias("max_event_time")).select(
        "max_event_time", F.to_timestamp(F.lit(reached)).alias("watermark")
    )
