"""Reading and writing the lake's Parquet tables.

Tables are folders addressed by path. A folder written by a streaming sink holds a
commit log (``_spark_metadata``); reading the folder goes through that log, so
files of an unfinished batch stay unseen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.sources import fs


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A layer as a DataFrame; on a streaming sink folder, its committed files only.

    With a schema, no file footer is read to infer one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_part_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every Parquet part file in a folder, ignoring any commit log.

    Keeps a sink readable after it was moved, when its log names files at the old
    place. It also sees files no batch committed, so use it only for that. A
    folder without part files gives an empty table.
    """
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    if not fs.is_dir(spark, path):
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/*.parquet")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def overwrite_table(table: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``table``'s rows; repeating it gives the same table."""
    table.write.mode("overwrite").parquet(path)
