"""Gold kept up to date from the silver files that are new since the last refresh.

Beside gold lies a table of totals per silver file and category. A refresh adds the
totals of files that it lacks, and gold is the sum over the files that silver has now.
Files that a correction rewrote have new names, so their old totals fall out by themselves.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.gold import GoldRefresh, committed_silver, finish_refresh
from eventlake.schemas import SILVER
from eventlake.sources import fs
from eventlake.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

FILE_TOTALS = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("category", T.StringType()), T.StructField("total_events", T.LongType()), T.StructField("rows", T.LongType())]
)


def _file_totals(silver: DataFrame) -> DataFrame:
    """Events and rows per file and category."""
    return silver.groupBy(F.input_file_name().alias("file"), "category").agg(
        F.sum("event_count").alias("total_events"), F.count(F.lit(1)).alias("rows")
    )


def refresh_gold_incrementally(
    spark: SparkSession, silver_path: str, gold_path: str, totals_path: str, raise_on_gate_failure: bool = True
) -> GoldRefresh:
    """Write gold from the stored totals and those of new silver files, then gate it.

    The result is always that of a full refresh. The totals of one refresh are one file,
    which is there whole or not at all; if the refresh breaks off after it, the next one
    starts from there.
    """
    files = committed_silver(spark, silver_path).inputFiles()
    present = spark.createDataFrame([(file,) for file in files], "file string")
    known = spark.createDataFrame([], FILE_TOTALS)
    if fs.exists(spark, totals_path):
        known = read_table(spark, totals_path, FILE_TOTALS)
    new = [row["file"] for row in present.join(known, "file", "left_anti").collect()]
    log.info("%d of %d silver files are new", len(new), len(files))
    if new:
        seen = spark.createDataFrame([(file, None, None, 0) for file in new], FILE_TOTALS)  # also where a file has no rows
        totals = _file_totals(spark.read.schema(SILVER).parquet(*new))
        totals.unionByName(seen).coalesce(1).write.mode("append").parquet(totals_path)
        known = read_table(spark, totals_path, FILE_TOTALS)
    # Two refreshes at once may both store a file's totals.
    current = known.where("rows > 0").distinct().join(present, "file", "left_semi")
    overwrite_table(current.groupBy("category").agg(F.sum("total_events").alias("total_events")), gold_path)
    return finish_refresh(spark, gold_path, raise_on_gate_failure)
