"""Bronze rewritten into one folder per event day, with few large files.

A streaming sink leaves a file for each task and micro-batch. The rewritten table can be
read a day at a time. Spark gathers the rows of a day in one task and splits the days
that are larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a busy day
becomes several files and not one huge task.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.windows import utc_date
from eventlake.schemas import EVENT
from eventlake.sources import fs
from eventlake.sources.tables import read_table

log = logging.getLogger(__name__)

BRONZE_BY_DAY = T.StructType([*EVENT.fields, T.StructField("event_date", T.DateType())])


def write_by_day(events: DataFrame, target: str) -> DataFrame:
    """Write ``events`` by day to ``target``, in place of an older table there; returns the new table.

    Events without a time get a folder of their own. The new table is written beside
    the old one and takes its place only if it holds as many rows as ``events``. The old
    one stays as ``<target>.before-<id>``; nothing is deleted.
    """
    spark, stamp = events.sparkSession, uuid.uuid4().hex[:8]
    written = f"{target}.new-{stamp}"
    dated = events.select(*EVENT.names, utc_date("event_time").alias("event_date"))
    dated.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(written)
    found, wanted = read_table(spark, written, BRONZE_BY_DAY).count(), events.count()
    if found != wanted:
        raise RuntimeError(f"{written} holds {found} rows, not {wanted}; {target} stays as it is")
    if fs.exists(spark, target):
        fs.rename(spark, target, f"{target}.before-{stamp}")
    fs.rename(spark, written, target)
    log.info("%s now holds %d rows by day", target, found)
    return read_table(spark, target, BRONZE_BY_DAY)
