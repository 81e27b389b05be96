"""The physical plans keep work in the JVM, prune columns and push filters to the scan."""

import pytest

from conftest import data_dir
from eventlake.plans import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["closed_silver_from_bronze", "bronze_gold_reconciliation", "json_decode", "decode_failure_report", "bronze_quality_suite"],
)
def test_no_python_in_the_plan(spark, name):
    plan = executed(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_null_rows_filter_reaches_the_scan(spark):
    plan = jobs.null_category_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(category)]" in plan


def test_gold_reads_only_key_and_count(spark):
    from eventlake.operators.rollups import category_totals

    plan = executed(category_totals(jobs.read_silver(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<category:string,event_count:bigint>" in plan


def test_rollup_combines_before_the_shuffle(spark):
    df = jobs.closed_silver_from_bronze(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(1), partial_avg(price" in final
    assert "ReadSchema: struct<event_time:timestamp,category:string,price:double>" in final
    assert "ReadSchema: struct<event_time:timestamp>" in final


def test_accounting_has_no_join(spark):
    from eventlake.operators.reconcile import bronze_silver_accounting

    tables = data_dir("sf0.001")
    df = bronze_silver_accounting(jobs.read_bronze(spark, tables), jobs.read_silver(spark, tables))
    assert "Join" not in executed(df)


def test_retried_deliveries_scan_once_without_a_join(spark):
    plan = executed(jobs.retried_deliveries(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "SortAggregate" not in plan


def test_top_users_count_distinct_values_of_the_heaviest_only(spark):
    plan = executed(jobs.top_users(spark, data_dir("sf0.001")))
    assert plan.index("Expand") < plan.index("BroadcastHashJoin")  # the join is below, so it runs first


def test_deduplicated_silver_aggregates_by_hash(spark):
    assert "SortAggregate" not in executed(jobs.silver_deduplicated(spark, data_dir("sf0.001")))


def test_watermark_position_writes_no_bronze(spark, monkeypatch):
    from eventlake.streaming import ingestion, jobs as stream_jobs

    def refuse(*args, **kwargs):
        raise AssertionError("bronze was started")

    monkeypatch.setattr(ingestion, "start_bronze", refuse)
    monkeypatch.setattr(stream_jobs, "start_bronze", refuse)
    assert stream_jobs.watermark_position(spark, data_dir("sf0.001")).first()["watermark"] is not None
