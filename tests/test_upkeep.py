"""Bronze by day, gaps in silver, and gold from new files only."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlake.operators.reports import uncovered_time
from eventlake.operators.rollups import category_totals
from eventlake.plans.compaction import write_by_day
from eventlake.plans.incremental import refresh_gold_incrementally
from eventlake.schemas import EVENT, GOLD, SILVER
from eventlake.sources import fs
from eventlake.sources.tables import read_table
from helpers import assert_same_rows

BASE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def minutes(*pairs):
    return [((BASE + timedelta(minutes=a), BASE + timedelta(minutes=b)), "c", 1, None) for a, b in pairs]


@pytest.mark.parametrize(
    "windows, gaps",
    [
        ([], []),
        ([(0, 5), (0, 5)], []),
        ([(0, 5), (5, 10), (20, 25), (22, 40), (23, 24), (50, 55)], [(10, 20), (40, 50)]),
        # A long window reaches over whole days that hold windows of their own.
        ([(0, 4000), (1500, 1505), (3000, 3005), (4400, 4405)], [(4000, 4400)]),
        ([(0, 5), (9, 9), (12, 11), (4320, 4325)], [(5, 4320)]),
    ],
)
def test_uncovered_time(spark, windows, gaps):
    silver = spark.createDataFrame([*minutes(*windows), (None, "c", 1, None)], SILVER)
    assert_same_rows(uncovered_time(silver).collect(), [row[0] for row in minutes(*gaps)])


def test_bronze_by_day_has_few_files_and_keeps_the_older_table(spark, scratch):
    times = [BASE + timedelta(hours=h) for h in range(72)] + [None] * 3
    events = spark.createDataFrame([("e", t, "", None, "s", "p", " a", float("nan")) for t in times] * 4, EVENT).repartition(30)
    for _ in range(2):
        found = write_by_day(events, f"{scratch}/by-day")
        assert_same_rows(found.drop("event_date").collect(), events.collect())
    days = {r["event_date"]: r["n"] for r in found.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    assert days == {date(2026, 1, 1): 96, date(2026, 1, 2): 96, date(2026, 1, 3): 96, None: 12}
    assert len(found.inputFiles()) == 4
    assert sum(name.startswith("by-day.before-") for name in fs.list_names(spark, scratch)) == 1


def test_incremental_gold_is_always_that_of_all_silver(spark, scratch):
    silver, gold, totals = (f"{scratch}/{name}" for name in ("silver", "gold", "totals"))

    def refreshed():
        refresh_gold_incrementally(spark, silver, gold, totals, raise_on_gate_failure=False)
        assert_same_rows(read_table(spark, gold, GOLD).collect(), category_totals(read_table(spark, silver, SILVER)).collect())
        return len(fs.list_names(spark, totals))

    window = (BASE, BASE + timedelta(minutes=5))
    for rows in ([("a", 3), (None, 1), ("b", None)], [("a", -1), ("a", 3)], [("c", 0)]):
        spark.createDataFrame([(window, category, n, None) for category, n in rows], SILVER).write.mode("append").parquet(silver)
        stored = refreshed()
    assert refreshed() == stored  # nothing new was read
    corrected = spark.createDataFrame(read_table(spark, silver, SILVER).where("category = 'a'").collect(), SILVER)
    corrected.write.mode("overwrite").parquet(silver)
    refreshed()
