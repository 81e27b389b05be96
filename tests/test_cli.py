"""The command-line jobs signal failures through their exit status."""

from eventlake.cli import run
from eventlake.schemas import SILVER
from datetime import datetime
from pyspark.sql import Row


def silver(spark, path, categories):
    start = datetime(2026, 1, 1, 10)
    window = Row(start=start, end=start.replace(minute=5))
    spark.createDataFrame([(window, c, 1, 1.0) for c in categories], SILVER).write.parquet(path)


def test_validate_silver_exit_status(spark, scratch, capsys):
    silver(spark, f"{scratch}/good", ["books"])
    silver(spark, f"{scratch}/bad", [None])
    assert run(["validate-silver", "--silver", f"{scratch}/good"]) == 0
    assert run(["validate-silver", "--silver", f"{scratch}/bad"]) == 1
    assert "category_not_null: observed 1, FAILED" in capsys.readouterr().out


def test_gold_refresh_exit_status_and_rows_written(spark, scratch, capsys):
    silver(spark, f"{scratch}/silver", ["books", "home"])
    assert run(["gold-refresh", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold"]) == 0
    assert "gold refreshed: 2 rows written" in capsys.readouterr().out
    silver(spark, f"{scratch}/nulls", [None])
    assert run(["gold-refresh", "--silver", f"{scratch}/nulls", "--gold", f"{scratch}/gold2"]) == 1
    assert run(["validated-gold", "--silver", f"{scratch}/nulls", "--gold", f"{scratch}/gold3"]) == 1


def test_ingest_archive_until_caught_up(spark, scratch):
    from conftest import data_dir

    assert run(["ingest", "--root", scratch, "--archive", data_dir("sf0.001"), "--pattern", "click_messages*.parquet", "--available-now"]) == 0
    assert spark.read.parquet(f"{scratch}/data/bronze/events").count() == 1060


def test_bronze_suite_gate_preview_and_publish(spark, scratch, capsys):
    from conftest import data_dir

    tables = data_dir("sf0.001")
    assert run(["bronze-suite", "--bronze", f"{tables}/bronze_events.parquet"]) == 1
    assert "event_time_not_null" in capsys.readouterr().out
    silver(spark, f"{scratch}/silver", ["books"])
    assert run(["gold-refresh", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold"]) == 0
    assert run(["gold-gate", "--gold", f"{scratch}/gold"]) == 0
    assert run(["preview", "--silver", f"{scratch}/silver", "--rows", "5"]) == 0
    assert "Columns: ['window', 'category', 'event_count', 'avg_price']" in capsys.readouterr().out
    assert run(["publish", "--events", f"{tables}/bronze_events.parquet", "--folder", f"{scratch}/lines"]) == 0
    assert spark.read.text(f"{scratch}/lines").count() == 606
    assert run(["ingest-files", "--root", f"{scratch}/lake", "--landing", f"{scratch}/lines"]) == 0
    assert spark.read.parquet(f"{scratch}/lake/data/bronze/events").count() == 606


def test_replay_command_refuses_an_intact_checkpoint(spark, scratch):
    import pytest
    from conftest import data_dir

    tables = data_dir("sf0.001")
    args = ["--root", scratch, "--archive", tables, "--pattern", "click_messages*.parquet"]
    assert run(["ingest", *args, "--available-now"]) == 0
    with pytest.raises(RuntimeError, match="intact"):
        run(["replay", *args])


def test_ingest_passes_source_options(spark, scratch):
    from conftest import data_dir

    args = ["ingest", "--root", scratch, "--archive", data_dir("sf0.001"), "--pattern", "click_messages*.parquet"]
    assert run([*args, "--available-now", "--option", "maxFilesPerTrigger=1"]) == 0
    assert spark.read.parquet(f"{scratch}/data/bronze/events").count() == 1060


def test_a_moved_lake_is_put_in_order_repaired_and_resumed(spark, scratch, capsys):
    from conftest import data_dir
    from eventlake.sources import fs

    archive = ["--archive", data_dir("sf0.001"), "--pattern", "click_messages*.parquet"]
    assert run(["ingest", "--root", f"{scratch}/old", *archive, "--available-now", "--traced"]) == 0
    fs.rename(spark, f"{scratch}/old", f"{scratch}/new")
    assert run(["relocate", "--root", f"{scratch}/new", "--moved-from", f"{scratch}/old"]) == 0
    assert run(["repair-silver", "--root", f"{scratch}/new"]) == 0
    assert "silver repaired: 0 rows corrected" in capsys.readouterr().out
    fs.delete_own(spark, f"{scratch}/new/checkpoints")
    assert run(["resume", "--root", f"{scratch}/new", *archive]) == 0
    assert spark.read.parquet(f"{scratch}/new/data/bronze/events").count() == 0  # history holds every record
