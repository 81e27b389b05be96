from datetime import datetime

import pytest
from pyspark.sql import Row

from eventlake.operators import quality
from eventlake.plans.gold import enforce_gold_gate, gold_gate_report
from eventlake.plans.jobs import bronze_rules
from eventlake.plans.silver import validate_silver
from eventlake.schemas import EVENT, GOLD, SILVER
from eventlake.operators.rollups import category_totals


def w(hour, minute):
    start = datetime(2026, 1, 1, hour, minute)
    return Row(start=start, end=start.replace(minute=minute + 5))


# The final silver rows of the streaming scenario, without its null-category row.
BASE = [
    (w(10, 0), "books", 4, 25.0),
    (w(10, 0), "home", 1, None),
    (w(10, 5), "books", 1, 30.0),
    (w(10, 10), "home", 1, 40.0),
    (w(10, 15), "home", 1, 50.0),
]


def outcome(spark, rows):
    silver = spark.createDataFrame(rows, SILVER)
    report = {r["rule"]: (r["observed"], r["success"]) for r in validate_silver(silver).collect()}
    gate = gold_gate_report(category_totals(silver)).collect()
    try:
        enforce_gold_gate(gate)
        gate_error = None
    except quality.QualityCheckError as error:
        gate_error = str(error)
    return report, gate_error


def failed(report):
    return {rule: observed for rule, (observed, ok) in report.items() if not ok}


def test_clean_silver_passes_both(spark):
    report, gate_error = outcome(spark, BASE)
    assert failed(report) == {} and gate_error is None
    assert report["row_count_at_least_1"] == (5, True)


def test_empty_silver_fails_only_row_count_and_gate_says_empty(spark):
    report, gate_error = outcome(spark, [])
    assert failed(report) == {"row_count_at_least_1": 0}
    assert "empty" in gate_error


def test_null_categories_fail_not_null_and_the_gate(spark):
    report, gate_error = outcome(spark, BASE + [(w(10, 20), None, 1, 1.0), (w(10, 25), None, 2, 2.0)])
    assert failed(report) == {"category_not_null": 2}
    assert "1 gold rows with a null category" in gate_error


def test_null_window_fails_window_rule_only(spark):
    report, gate_error = outcome(spark, BASE + [(None, "books", 1, 1.0)])
    assert failed(report) == {"window_not_null": 1} and gate_error is None


@pytest.mark.parametrize("count, bad", [(-1, {"event_count_at_least_0": 1}), (0, {}), (None, {})])
def test_event_count_range_ignores_nulls(spark, count, bad):
    rows = [BASE[0][:2] + (count,) + BASE[0][3:]] + BASE[1:]
    report, gate_error = outcome(spark, rows)
    assert failed(report) == bad and gate_error is None


def test_bronze_rules_count_nan_price_and_ignore_null_price(spark):
    t = datetime(2026, 1, 1, 10)
    rows = [
        ("a", t, "view", "u", "s", "P1000", "home", 1.0),
        ("b", t, "view", "u", "s", "P1000", "", float("nan")),
        ("c", None, "view", "u", "s", "P1000", None, None),
        ("d", t, "view", "u", "s", "P1000", "home", -0.5),
        (None, None, None, None, None, None, None, None),
    ]
    report = quality.validate(spark.createDataFrame(rows, EVENT), bronze_rules()).collect()
    assert [(r["rule"], r["observed"], r["success"]) for r in report] == [
        ("row_count_at_least_1", 5, True),
        ("event_time_not_null", 2, False),
        ("category_not_null", 2, False),
        ("price_at_least_0", 2, False),
    ]


def test_enforce_names_failed_rules(spark):
    report = validate_silver(spark.createDataFrame([(None, None, -1, None)], SILVER))
    with pytest.raises(quality.QualityCheckError) as error:
        quality.enforce(report, "silver")
    assert error.value.failed == ["category_not_null", "window_not_null", "event_count_at_least_0"]


def test_gate_reports_empty_before_nulls(spark):
    empty = gold_gate_report(spark.createDataFrame([], GOLD)).collect()
    with pytest.raises(quality.QualityCheckError, match="empty"):
        enforce_gold_gate(empty)


def test_suite_is_one_aggregate_over_one_scan(spark, tmp_path):
    path = str(tmp_path / "silver")
    spark.createDataFrame(BASE, SILVER).write.parquet(path)
    plan = validate_silver(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_in_range_counts_values_outside_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (5,), (11,), (None,), (-2,)], "v int")
    row = quality.validate(df, [quality.in_range("v", 0, 10)]).first()
    assert (row["rule"], row["observed"], row["success"]) == ("v_in_range", 2, False)
