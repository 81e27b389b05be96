"""Property tests: encode/decode is an exact round trip, and the batch rollups match
the plain-Python statement of their rules, on generated events."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bruteforce import WINDOW, rollup, watermark
from eventlake.functions.codec import decode_records, encode_events
from eventlake.operators.rollups import closed_window_rollup, window_rollup
from eventlake.schemas import EVENT
from helpers import assert_same_rows

UTC = timezone.utc
BASE = datetime(2026, 1, 1, tzinfo=UTC)

# Generated text: any character Spark strings can hold (no lone surrogates),
# quotes, back slashes, control characters and line separators included.
text = st.one_of(st.none(), st.text(st.characters(exclude_categories=("Cs",)), max_size=12))
price = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.integers(-10_000, 10_000).map(lambda cents: cents / 100),
)
moment = st.one_of(
    st.none(),
    st.integers(0, 4_000_000_000_000_000).map(lambda us: datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=us)),
)
event = st.tuples(text, moment, text, text, text, text, text, price)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(event, min_size=1, max_size=60))
def test_encode_then_decode_gives_back_every_row(spark, rows):
    events = spark.createDataFrame(rows, EVENT)
    back = decode_records(encode_events(events))
    assert_same_rows(back.collect(), events.collect(), exact=True)


small_price = st.one_of(st.none(), st.integers(-500, 50_000).map(lambda cents: cents / 100), st.just(math.nan))
near_time = st.one_of(
    st.none(),
    # Whole and fractional seconds around a few windows, boundaries included.
    st.integers(0, 3600).map(lambda s: BASE + timedelta(seconds=s)),
    st.integers(0, 3600 * 1_000_000).map(lambda us: BASE + timedelta(microseconds=us)),
)
category = st.sampled_from([None, "books", "home", "Home", "home ", ""])
timed_event = st.tuples(near_time, category, small_price)


def as_events(spark, rows):
    full = [(f"e{i}", t, "view", "u", "s", "P1000", c, p) for i, (t, c, p) in enumerate(rows)]
    return spark.createDataFrame(full, EVENT), [
        {"event_time": t, "category": c, "price": p} for t, c, p in rows
    ]


def expected_rows(groups):
    return [((s, s + WINDOW), c, n, m) for (s, c), (n, m) in groups.items()]


@SETTINGS
@given(st.lists(timed_event, min_size=1, max_size=80))
def test_window_rollup_matches_plain_python(spark, rows):
    events, plain = as_events(spark, rows)
    assert_same_rows(window_rollup(events).collect(), expected_rows(rollup(plain)))


@SETTINGS
@given(st.lists(timed_event, min_size=1, max_size=80))
def test_closed_window_rollup_matches_plain_python(spark, rows):
    events, plain = as_events(spark, rows)
    mark = watermark(plain)
    expected = {} if mark is None else rollup(plain, keep=lambda s: s + WINDOW <= mark)
    assert_same_rows(closed_window_rollup(events).collect(), expected_rows(expected))


delivery_event = st.tuples(
    st.integers(0, 2),
    st.integers(0, 3 * 3600).map(lambda s: BASE + timedelta(seconds=s)),
    st.sampled_from([None, "books", "home"]),
    st.one_of(st.none(), st.integers(0, 1000).map(lambda c: c / 10)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery_event, min_size=1, max_size=40))
def test_streaming_silver_follows_the_delivery_rule(spark, rows):
    import json

    from bruteforce import streaming_silver
    from eventlake.layout import Layout
    from eventlake.schemas import SILVER, TOPIC_RECORD
    from eventlake.session import run_dir
    from eventlake.sources.tables import read_table
    from eventlake.sources.topic import read_topic_archive
    from eventlake.streaming.ingestion import ingest

    root = run_dir(spark, "property")
    landing, layout = f"{root}/landing", Layout(f"{root}/lake")
    deliveries = []
    for number in range(3):
        batch = [(t, c, p) for d, t, c, p in rows if d == number]
        deliveries.append([{"event_time": t, "category": c, "price": p} for t, c, p in batch])
        if not batch:
            continue
        # Made-up records for the generated events of this delivery.
        records = [
            (None, json.dumps({"event_time": t.isoformat(), "category": c, "price": p}).encode(), "t", 0, i, BASE, 0)
            for i, (t, c, p) in enumerate(batch)
        ]
        spark.createDataFrame(records, TOPIC_RECORD).write.mode("append").parquet(landing)
        ingest(read_topic_archive(spark, landing), layout)
    expected = streaming_silver([d for d in deliveries if d])
    actual = read_table(spark, layout.silver, SILVER).collect()
    assert_same_rows(actual, expected_rows(expected))


@SETTINGS
@given(st.lists(timed_event, min_size=1, max_size=60), st.integers(0, 5))
def test_late_drop_accounting_balances(spark, rows, dropped_groups):
    from pyspark.sql import functions as F

    from eventlake.operators.reconcile import late_drop_accounting

    events, _ = as_events(spark, rows)
    silver = closed_window_rollup(events)
    groups = silver.orderBy(F.col("window.start"), F.col("category").asc_nulls_first()).collect()
    kept = groups[dropped_groups:]
    lost = {}
    for g in groups[:dropped_groups]:
        lost[g["category"]] = lost.get(g["category"], 0) + g["event_count"]
    report = late_drop_accounting(events, spark.createDataFrame(kept, silver.schema)).collect()
    for r in report:
        assert r["bronze_rows"] == r["null_time_rows"] + r["open_window_rows"] + r["silver_events"] + r["late_dropped"]
        assert r["late_dropped"] == lost.get(r["category"], 0)
