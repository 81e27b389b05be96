"""Silver maintenance: validation of the whole table and a batch rebuild from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.windows import WATERMARK_DELAY, WINDOW_DURATION
from eventlake.operators import quality
from eventlake.operators.rollups import closed_window_rollup, window_rollup
from eventlake.schemas import SILVER
from eventlake.sources.tables import overwrite_table, read_part_files


def silver_rules() -> list[quality.Rule]:
    """Rows present, category and window set, counts not negative (nulls ignored)."""
    return [
        quality.row_count(1),
        quality.not_null("category"),
        quality.not_null("window"),
        quality.at_least("event_count", 0),
    ]


def validate_silver(silver: DataFrame) -> DataFrame:
    """The four silver rules, evaluated in one aggregate over the table."""
    return quality.validate(silver, silver_rules())


def silver_report(spark: SparkSession, silver_path: str) -> DataFrame:
    """Validate every Parquet part file of the silver folder."""
    return validate_silver(read_part_files(spark, silver_path, SILVER))


def backfill_silver(
    bronze: DataFrame,
    target_path: str | None = None,
    closed_only: bool = False,
    window: str = WINDOW_DURATION,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Rebuild silver from bronze in batch, e.g. after a lost checkpoint.

    Every window is rolled up, open or closed; with ``closed_only`` only those a
    streaming rollup would have emitted after one delivery of bronze. With a
    target path the result is written there in the silver schema.
    """
    rollup = closed_window_rollup(bronze, window=window, delay=delay) if closed_only else window_rollup(bronze, window=window)
    rollup = rollup.select(*[f.name for f in SILVER.fields])
    if target_path:
        overwrite_table(rollup, target_path)
    return rollup
