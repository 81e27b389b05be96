"""Accounting between layers: which bronze events gold and silver do not hold, and why.

Both reports are one aggregation by category over a union of the inputs, not a
join, so no side is broadcast or shuffled whole, and a category that holds a third
of all rows is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.windows import WATERMARK_DELAY, WINDOW_DURATION, watermark_of, window_end


def bronze_gold_reconciliation(
    bronze: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per category: bronze rows, and how many of them gold would not count.

    Bronze is taken as one delivery to the streaming rollup: the watermark is the
    greatest event time less ``delay``. Rows with no event time and rows in a
    window the watermark has not closed are held back; the rest is what gold
    totals. ``bronze_rows = null_time_rows + open_window_rows + gold_events``.
    """
    watermark = bronze.select(watermark_of(F.max("event_time"), delay)).scalar()
    timed = F.col("event_time").isNotNull()
    closed = window_end("event_time", window) <= watermark
    return bronze.groupBy("category").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~timed).alias("null_time_rows"),
        F.count_if(timed & ~closed).alias("open_window_rows"),
        F.count_if(timed & closed).alias("gold_events"),
    )


def bronze_silver_accounting(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per category present in bronze: bronze rows, silver events and the difference.

    ``silver_events`` sums ``event_count`` of silver rows with the category (0 when
    there are none); ``unaccounted`` is what silver does not hold yet.
    """
    zero = F.lit(0).cast(T.LongType())
    stacked = bronze.select("category", F.lit(1).cast(T.LongType()).alias("b"), zero.alias("s")).unionByName(
        silver.select("category", zero.alias("b"), F.coalesce(F.col("event_count"), zero).alias("s"))
    )
    totals = stacked.groupBy("category").agg(F.sum("b").alias("bronze_rows"), F.sum("s").alias("silver_events"))
    return totals.where(F.col("bronze_rows") > 0).select(
        "category",
        "bronze_rows",
        "silver_events",
        (F.col("bronze_rows") - F.col("silver_events")).alias("unaccounted"),
    )


def late_drop_accounting(
    bronze: DataFrame, silver: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per category in bronze: where every bronze event went after a streaming run.

    ``bronze`` and ``silver`` are the two sinks of one ingestion. Events without a
    time never reach silver; events in windows the final watermark has not closed
    are still in state; silver holds ``silver_events``; the rest were dropped as
    late. The watermark is taken from bronze, which saw the same events, so
    ``bronze_rows = null_time_rows + open_window_rows + silver_events + late_dropped``.
    Spark's own dropped-row metric counts rows after partial aggregation, not
    events, so this comparison is what counts lost events.
    """
    watermark = bronze.select(watermark_of(F.max("event_time"), delay)).scalar()
    zero = F.lit(0).cast(T.LongType())
    one = F.lit(1).cast(T.LongType())
    timed = F.col("event_time").isNotNull()
    is_open = timed & (window_end("event_time", window) > watermark)
    stacked = bronze.select(
        "category",
        one.alias("b"),
        F.when(~timed, one).otherwise(zero).alias("n"),
        F.when(is_open, one).otherwise(zero).alias("o"),
        zero.alias("s"),
    ).unionByName(
        silver.select(
            "category", zero.alias("b"), zero.alias("n"), zero.alias("o"), F.coalesce(F.col("event_count"), zero).alias("s")
        )
    )
    totals = stacked.groupBy("category").agg(
        F.sum("b").alias("bronze_rows"),
        F.sum("n").alias("null_time_rows"),
        F.sum("o").alias("open_window_rows"),
        F.sum("s").alias("silver_events"),
    )
    late = F.col("bronze_rows") - F.col("null_time_rows") - F.col("open_window_rows") - F.col("silver_events")
    return totals.where(F.col("bronze_rows") > 0).select(
        "category", "bronze_rows", "null_time_rows", "open_window_rows", "silver_events", late.alias("late_dropped")
    )
