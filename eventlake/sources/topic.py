"""Sources of topic records and event lines, batch or streaming.

A Kafka topic and an archive of its records (Parquet files with the same
columns) give the same record columns, so ingestion cannot tell them apart; the
archive lets a topic be replayed without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.schemas import TOPIC_RECORD

TOPIC = "clickstream-events"


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Records of a Kafka topic, from its earliest offsets by default.

    Needs the Spark Kafka connector on the class path. Pass source options such
    as ``maxOffsetsPerTrigger`` or ``minPartitions`` through ``options`` to bound
    micro-batches and spread a hot partition over several tasks.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_archive(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    streaming: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Topic records stored as Parquet files in ``folder``.

    As a stream, files present at the start form the first delivery and files
    added later are picked up by later runs; each file is read once per
    checkpoint. ``file_pattern`` (such as ``"click_messages*.parquet"``) limits the
    files read. ``options`` pass file-source settings such as ``maxFilesPerTrigger``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(TOPIC_RECORD)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(folder)


def read_event_lines(
    spark: SparkSession,
    folder: str,
    streaming: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lines of the JSON-lines files in ``folder`` as one ``value`` string column.

    Every line is a row, an empty line included, so decoding keeps a row for it.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(T.StructType([T.StructField("value", T.StringType())]))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.text(folder)
