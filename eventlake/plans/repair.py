"""Correcting silver rows from bronze while ingestion goes on.

Streaming silver loses events that arrive after their window was closed; bronze has
them. The sink's own files belong to the streaming query, so a repair leaves them alone:
it appends rows to a corrections table, and readers take a correction in place of what
the sink holds for its window and category.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.layout import Layout
from eventlake.operators.rollups import closed_window_rollup
from eventlake.schemas import EVENT, SILVER
from eventlake.sources import fs
from eventlake.sources.tables import overwrite_table, read_table

CORRECTION = T.StructType(
    [*SILVER.fields[:2], T.StructField("stored_count", T.LongType()), *SILVER.fields[2:], T.StructField("repair", T.LongType())]
)


def sink_rows(spark: SparkSession, layout: Layout, name: str, schema: T.StructType) -> DataFrame:
    """The rows of the ``bronze`` or ``silver`` sink, with those of the sinks that earlier checkpoints left."""
    folders = [f"{layout.history}/{kept}/{name}" for kept in sorted(fs.list_names(spark, layout.history))]
    folders = [folder for folder in [*folders, getattr(layout, name)] if fs.exists(spark, folder)]
    return reduce(DataFrame.unionAll, [read_table(spark, folder, schema) for folder in folders])


def current_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver with the latest correction of each window and category in place of its stored rows."""
    stored = sink_rows(spark, layout, "silver", SILVER)
    if not fs.exists(spark, layout.silver_corrections):
        return stored
    values = F.max_by(F.struct("event_count", "avg_price"), "repair").alias("latest")
    corrected = read_table(spark, layout.silver_corrections, CORRECTION).groupBy("window", "category").agg(values)
    corrected = corrected.select("window", "category", "latest.*")
    same = stored["window"].eqNullSafe(corrected["window"]) & stored["category"].eqNullSafe(corrected["category"])
    return stored.join(corrected, same, "left_anti").unionByName(corrected)


def silver_corrections(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Closed windows whose count in ``silver`` is not that of ``bronze``, or that it holds more than once.

    Both sides are added up together, so null categories meet and a hot one costs a row per task.
    """
    nothing = F.lit(None)
    right = closed_window_rollup(bronze).select("window", "category", nothing.cast("long").alias("stored"), "event_count", "avg_price")
    stored = silver.select("window", "category", F.col("event_count").alias("stored"), nothing.cast("long").alias("event_count"), nothing.cast("double").alias("avg_price"))
    both = right.unionByName(stored).groupBy("window", "category").agg(
        F.coalesce(F.sum("stored"), F.lit(0).cast("long")).alias("stored_count"),
        F.max("event_count").alias("event_count"),
        F.max("avg_price").alias("avg_price"),
        F.count("stored").alias("rows"),
    )
    return both.where("event_count IS NOT NULL AND (stored_count != event_count OR rows > 1)").drop("rows")


def repair_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Write the corrections that silver needs now, and the corrected silver table; returns the corrections.

    Repairing again finds nothing, and a repair that broke off can be repeated.
    """
    found = silver_corrections(sink_rows(spark, layout, "bronze", EVENT), current_silver(spark, layout))
    number = 1
    if fs.exists(spark, layout.silver_corrections):
        number += read_table(spark, layout.silver_corrections, CORRECTION).agg(F.max("repair")).first()[0] or 0
    found.withColumn("repair", F.lit(number).cast("long")).write.mode("append").parquet(layout.silver_corrections)
    overwrite_table(current_silver(spark, layout), layout.corrected_silver)
    written = read_table(spark, layout.silver_corrections, CORRECTION)
    return written.where(F.col("repair") == number).drop("repair")
