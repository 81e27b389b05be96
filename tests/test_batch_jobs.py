import pytest

from conftest import data_dir
from eventlake.plans import jobs
from eventlake.plans.result_sql import STATEMENTS, statement
from helpers import assert_same_rows, norm
from oracle import run

FOLDERS = ["sf0.01", "odd"]
ORDERED = {"silver_preview", "top_users"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_result_statement(spark, name, folder):
    tables = data_dir(folder)
    result = getattr(jobs, name)(spark, tables)
    actual = result.collect()
    expected = run(statement(name), tables)
    if name in ORDERED:
        assert [norm(r) for r in actual] == [norm(r) for r in expected]
    else:
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_law_holds(spark, folder):
    rows = jobs.bronze_gold_reconciliation(spark, data_dir(folder)).collect()
    for r in rows:
        assert r["bronze_rows"] == r["null_time_rows"] + r["open_window_rows"] + r["gold_events"]
    total = jobs.read_bronze(spark, data_dir(folder)).count()
    assert sum(r["bronze_rows"] for r in rows) == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_closed_rollup_is_the_backfill_cut_at_the_watermark(spark, folder):
    from pyspark.sql import functions as F

    tables = data_dir(folder)
    bronze = jobs.read_bronze(spark, tables)
    mark = bronze.select(F.date_trunc("millisecond", F.max("event_time")) - F.expr("INTERVAL 10 MINUTES")).first()[0]
    backfill = jobs.silver_backfill_from_bronze(spark, tables).where(F.col("window.end") <= F.lit(mark))
    assert_same_rows(jobs.closed_silver_from_bronze(spark, tables).collect(), backfill.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyed_rollup_sums_to_category_rollup(spark, folder):
    from pyspark.sql import functions as F

    tables = data_dir(folder)
    keyed = jobs.keyed_window_rollup(spark, tables).groupBy("window", "category").agg(
        F.sum("event_count").alias("event_count")
    )
    plain = jobs.silver_backfill_from_bronze(spark, tables).select("window", "category", "event_count")
    assert_same_rows(keyed.collect(), plain.collect())


def test_decode_failure_report_counts(spark):
    import pyarrow.parquet as pq

    from bruteforce import FIELDS, decode

    tables = data_dir("odd")
    values = pq.read_table(f"{tables}/click_messages.parquet", columns=["value"]).column("value").to_pylist()
    decoded = [decode(v) for v in values]
    ok = [d for d in decoded if any(d[f] is not None for f in FIELDS)]
    expected = (
        len(values),
        sum(v is None for v in values),
        len(values) - len(ok),
        sum(d["event_time"] is None for d in ok),
        sum(d["category"] is None for d in ok),
        sum(d["price"] is None for d in ok),
        len({d["event_id"] for d in decoded if d["event_id"] is not None}),
    )
    assert tuple(jobs.decode_failure_report(spark, tables).first()) == expected


def test_backfill_is_written_to_its_own_table(spark):
    df = jobs.silver_backfill_from_bronze(spark, data_dir("sf0.001"))
    files = df.inputFiles()
    assert files and all("silver-backfill-" in f and "bronze_events" not in f for f in files)
    assert df.schema.simpleString() == "struct<window:struct<start:timestamp,end:timestamp>,category:string,event_count:bigint,avg_price:double>"
