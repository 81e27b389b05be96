from datetime import datetime

from pyspark.sql import Row

from eventlake.plans.gold import refresh_gold, refresh_gold_if_valid, write_gold
from eventlake.operators.quality import QualityCheckError
from eventlake.schemas import GOLD, SILVER
from eventlake.sources import fs
from eventlake.sources.tables import overwrite_table, read_part_files, read_table
from eventlake.streaming.sinks import append_stream
from helpers import assert_same_rows
import pytest


def silver_rows(categories):
    start = datetime(2026, 1, 1, 10)
    window = Row(start=start, end=start.replace(minute=5))
    return [(window, c, n, 1.0) for n, c in enumerate(categories, start=1)]


def stream_into_sink(spark, rows, root):
    source = f"{root}/source"
    spark.createDataFrame(rows, SILVER).write.parquet(source)
    query = append_stream(spark.readStream.schema(SILVER).parquet(source), f"{root}/sink", f"{root}/cp", "available_now")
    query.awaitTermination()
    return f"{root}/sink"


def test_committed_read_hides_a_planted_file_part_file_read_sees_it(spark, scratch):
    rows = silver_rows(["books", "home"])
    sink = stream_into_sink(spark, rows, scratch)
    spark.createDataFrame(silver_rows(["planted"]), SILVER).write.mode("append").parquet(sink)
    assert_same_rows(read_table(spark, sink, SILVER).collect(), spark.createDataFrame(rows, SILVER).collect())
    assert {r["category"] for r in read_part_files(spark, sink, SILVER).collect()} == {"books", "home", "planted"}


def test_moved_sink_reads_through_part_files(spark, scratch):
    rows = silver_rows(["books", "home", None])
    sink = stream_into_sink(spark, rows, scratch)
    moved = f"{scratch}/elsewhere/sink"
    fs.rename(spark, sink, moved)
    assert_same_rows(read_part_files(spark, moved, SILVER).collect(), spark.createDataFrame(rows, SILVER).collect())


def test_folder_without_part_files_reads_empty(spark, scratch):
    spark.createDataFrame([], SILVER).write.parquet(f"{scratch}/empty")
    assert read_part_files(spark, f"{scratch}/empty", SILVER).count() == 0
    assert read_part_files(spark, f"{scratch}/missing", SILVER).count() == 0


def test_overwrite_keeps_only_the_new_rows(spark, scratch):
    path = f"{scratch}/gold"
    overwrite_table(spark.createDataFrame([("a", 1), ("b", 2)], GOLD), path)
    overwrite_table(spark.createDataFrame([("c", 3)], GOLD), path)
    assert [tuple(r) for r in read_table(spark, path, GOLD).collect()] == [("c", 3)]


def test_gold_refresh_is_repeatable_and_gate_failure_leaves_gold(spark, scratch):
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    spark.createDataFrame(silver_rows(["books", "books", None]), SILVER).write.parquet(silver)
    first = refresh_gold(spark, silver, gold, raise_on_gate_failure=False)
    assert first.rows_written == 2 and not first.passed
    second = refresh_gold(spark, silver, gold, raise_on_gate_failure=False)
    assert second.rows_written == 2
    assert sorted((r["category"] or "", r["total_events"]) for r in read_table(spark, gold, GOLD).collect()) == [
        ("", 3),
        ("books", 3),
    ]
    with pytest.raises(QualityCheckError):
        refresh_gold(spark, silver, gold)


def test_validated_refresh_leaves_gold_unchanged_on_failure(spark, scratch):
    good, bad, gold = f"{scratch}/good", f"{scratch}/bad", f"{scratch}/gold"
    spark.createDataFrame(silver_rows(["books", "home"]), SILVER).write.parquet(good)
    spark.createDataFrame(silver_rows(["books", None]), SILVER).write.parquet(bad)
    assert refresh_gold_if_valid(spark, good, gold) == 2
    with pytest.raises(QualityCheckError) as error:
        refresh_gold_if_valid(spark, bad, gold)
    assert error.value.failed == ["category_not_null"]
    assert sorted(r["category"] for r in read_table(spark, gold, GOLD).collect()) == ["books", "home"]


def test_write_gold_counts_rows(spark, scratch):
    silver = f"{scratch}/silver"
    spark.createDataFrame(silver_rows(["a", "b", "c"]), SILVER).write.parquet(silver)
    assert write_gold(spark, silver, f"{scratch}/gold") == 3


def test_gold_stays_when_the_silver_sink_was_moved(spark, scratch):
    rows, sink, moved, gold = f"{scratch}/rows", f"{scratch}/sink", f"{scratch}/moved", f"{scratch}/gold"
    spark.createDataFrame(silver_rows(["books"]), SILVER).write.parquet(rows)
    append_stream(spark.readStream.schema(SILVER).parquet(rows), sink, f"{scratch}/checkpoint", "available_now").awaitTermination()
    assert refresh_gold_if_valid(spark, sink, gold) == 1
    fs.rename(spark, sink, moved)
    for refresh in (refresh_gold_if_valid, refresh_gold):
        with pytest.raises(RuntimeError, match="moved"):
            refresh(spark, moved, gold)
    assert [r["category"] for r in read_table(spark, gold, GOLD).collect()] == ["books"]
