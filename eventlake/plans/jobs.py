"""Batch jobs over a folder of lake tables.

Each job takes a session and the folder holding the tables as Parquet
(``click_messages``, ``bronze_events``, ``silver_windows``) and returns its
result as a DataFrame. Jobs that write a table write it to a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.codec import decode_records
from eventlake.operators import reports, rollups
from eventlake.operators.cleaning import category_spellings, collapse_replayed_rollups, drop_retried_copies
from eventlake.operators.quality import QualityCheckError, at_least, not_null, row_count, validate
from eventlake.operators.reconcile import bronze_gold_reconciliation as reconcile_bronze_gold
from eventlake.operators.rollups import closed_window_rollup, window_rollup
from eventlake.plans.compaction import write_by_day
from eventlake.plans.gold import gold_gate_report, refresh_gold, refresh_gold_if_valid, write_gold
from eventlake.plans.silver import backfill_silver, silver_report
from eventlake.schemas import EVENT, GOLD, SILVER, TOPIC_RECORD
from eventlake.session import run_dir
from eventlake.sources.publish import publish_to_files
from eventlake.sources.tables import read_table

log = logging.getLogger(__name__)

CLICK_MESSAGES = "click_messages"
BRONZE = "bronze_events"
SILVER_TABLE = "silver_windows"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, CLICK_MESSAGES), TOPIC_RECORD)


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, BRONZE), EVENT)


def read_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, SILVER_TABLE), SILVER)


# Bronze to silver


def silver_backfill_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-minute window per category rebuilt from bronze, written as a silver table."""
    target = f"{run_dir(spark, 'silver-backfill')}/silver"
    backfill_silver(read_bronze(spark, tables_dir), target_path=target)
    return read_table(spark, target, SILVER)


def closed_silver_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows streaming silver would have emitted after one delivery of bronze."""
    return closed_window_rollup(read_bronze(spark, tables_dir)).select(*[f.name for f in SILVER.fields])


def keyed_window_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean price per 5-minute window, category and event type."""
    return window_rollup(read_bronze(spark, tables_dir), keys=("category", "event_type")).select(
        "window", "category", "event_type", "event_count", "avg_price"
    )


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-minute window and category: sessions, and those that viewed, carted and bought."""
    return rollups.session_funnel(read_bronze(spark, tables_dir))


def bronze_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, bronze rows split into no-time, open-window and gold events."""
    return reconcile_bronze_gold(read_bronze(spark, tables_dir))


def silver_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with replayed rollups collapsed: one row per (window, category), the fullest."""
    return collapse_replayed_rollups(read_silver(spark, tables_dir))


def silver_backfill_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-minute window per category over bronze with retried copies removed."""
    return window_rollup(drop_retried_copies(read_bronze(spark, tables_dir))).select(*[f.name for f in SILVER.fields])


def category_spellings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category spelling in bronze, its canonical name, rows and share of that name."""
    return category_spellings(read_bronze(spark, tables_dir))


def bronze_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rewritten into one folder per event day, read back."""
    return write_by_day(read_bronze(spark, tables_dir), f"{run_dir(spark, 'bronze-by-day')}/bronze")


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, buyers, purchases and revenue per day and category, with a total for each day."""
    return reports.daily_sales(read_bronze(spark, tables_dir))


def silver_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of time for which silver holds no window: ingestion outages to backfill."""
    return reports.uncovered_time(read_silver(spark, tables_dir))


# Quality


def bronze_rules():
    """Rows present, event time and category set, price not negative (NaN fails)."""
    return [
        row_count(1),
        not_null("event_time"),
        not_null("category"),
        at_least("price", 0, nan_fails=True),
    ]


def bronze_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze rules, evaluated in one pass: a row per rule."""
    return validate(read_bronze(spark, tables_dir), bronze_rules())


def silver_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four silver rules over every part file of the silver table."""
    return silver_report(spark, table_path(tables_dir, SILVER_TABLE))


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold from all silver history, report rows written, gate it; the written gold.

    A failed gate is logged and leaves the table in place; the job entry point
    turns it into a failure.
    """
    gold_path = f"{run_dir(spark, 'gold-refresh')}/gold"
    refresh_gold(spark, table_path(tables_dir, SILVER_TABLE), gold_path, raise_on_gate_failure=False)
    return read_table(spark, gold_path, GOLD)


def gold_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's report on the gold table written from silver."""
    gold_path = f"{run_dir(spark, 'gold-gate')}/gold"
    write_gold(spark, table_path(tables_dir, SILVER_TABLE), gold_path)
    return gold_gate_report(read_table(spark, gold_path, GOLD))


def validated_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold replaced only when silver passes validation; no rows when it fails."""
    gold_path = f"{run_dir(spark, 'validated-gold')}/gold"
    try:
        refresh_gold_if_valid(spark, table_path(tables_dir, SILVER_TABLE), gold_path)
    except QualityCheckError as error:
        log.error("gold not replaced: %s", error)
        return spark.createDataFrame([], GOLD)
    return read_table(spark, gold_path, GOLD)


# Inspection


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 silver rows by window start, category, count and mean price."""
    return reports.preview(read_silver(spark, tables_dir), 20, reports.silver_preview_order())


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the topic archive, bronze and silver."""
    return reports.table_row_counts(
        {
            CLICK_MESSAGES: read_messages(spark, tables_dir),
            BRONZE: read_bronze(spark, tables_dir),
            SILVER_TABLE: read_silver(spark, tables_dir),
        }
    )


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most bronze events, with their share, sessions and products."""
    return reports.top_users(read_bronze(spark, tables_dir), 10)


def null_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose category is null, as stored."""
    return reports.null_rows(read_silver(spark, tables_dir), "category")


# Codec


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record's payload decoded into the eight event fields, by partition and offset."""
    return decode_records(read_messages(spark, tables_dir), keep=("partition", "offset"))


def decode_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of null, undecodable and incomplete records in the topic archive."""
    decoded = decode_records(read_messages(spark, tables_dir), keep=("value",))
    return reports.decode_failure_report(decoded)


def retried_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, repeats of an earlier record's key and value, longest delay."""
    return reports.retried_delivery_report(read_messages(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows published as JSON-lines files; the messages read back as bytes."""
    folder = f"{run_dir(spark, 'publish')}/messages"
    publish_to_files(read_bronze(spark, tables_dir), folder)
    return spark.read.text(folder).selectExpr("encode(value, 'UTF-8') AS value")
