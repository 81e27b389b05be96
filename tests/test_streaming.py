import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from bruteforce import decode, streaming_silver
from conftest import data_dir
from eventlake.layout import Layout
from eventlake.operators.rollups import category_totals
from eventlake.plans import jobs
from eventlake.schemas import EVENT, SILVER, TOPIC_RECORD
from eventlake.sources.tables import read_table
from eventlake.sources.topic import read_topic_archive
from eventlake.streaming import jobs as stream_jobs
from eventlake.streaming.ingestion import ingest, last_watermark
from helpers import assert_same_rows, norm

UTC = timezone.utc
DAY = datetime(2026, 1, 1, tzinfo=UTC)

# Made-up events for the scenario: (delivery, event_id, time, category, price).
SCENARIO = [
    (1, "e1", "10:00:00", "books", 10.0),
    (1, "e1", "10:00:00", "books", 10.0),
    (1, "e2", "10:04:59.999999", "books", 20.0),
    (1, "e3", "10:05:00", "books", 30.0),
    (1, "e4", "10:01:00", "home", None),
    (1, "e5", "10:02:00", None, 5.0),
    (1, "e6", None, "books", 99.0),
    (2, "e7", "10:14:59", "home", 40.0),
    (3, "e8", "10:03:00", "books", 60.0),
    (4, "e9", "10:15:00", "home", 50.0),
    (5, "e10", "10:04:00", "books", 1000.0),
    (6, "e11", "10:40:00", "sports", 1.0),
]


def payload(event_id, clock, category, price):
    event = {"event_id": event_id, "event_time": f"2026-01-01T{clock}+00:00" if clock else None}
    event.update({"category": category, "price": price})
    return json.dumps(event).encode()


def records(spark, delivery):
    rows = [
        (None, payload(e, t, c, p), "clickstream-events", 0, i, DAY, 0)
        for i, (d, e, t, c, p) in enumerate(SCENARIO)
        if d == delivery
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def start(hour, minute):
    return DAY.replace(hour=hour, minute=minute)


def silver_rows(spark, layout):
    return {
        (r["window"]["start"].replace(tzinfo=UTC), r["category"]): (r["event_count"], r["avg_price"])
        for r in read_table(spark, layout.silver, SILVER).collect()
    }


def test_scenario_windows_close_only_when_the_watermark_passes(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    seen = {}
    for delivery in range(1, 7):
        records(spark, delivery).write.mode("append").parquet(landing)
        ingest(read_topic_archive(spark, landing), layout)
        seen[delivery] = silver_rows(spark, layout)
    assert seen[1] == seen[2] == seen[3] == {}
    after_four = {
        (start(10, 0), "books"): (4, 25.0),
        (start(10, 0), "home"): (1, None),
        (start(10, 0), None): (1, 5.0),
    }
    assert seen[4] == seen[5] == after_four
    assert seen[6] == {
        **after_four,
        (start(10, 5), "books"): (1, 30.0),
        (start(10, 10), "home"): (1, 40.0),
        (start(10, 15), "home"): (1, 50.0),
    }
    assert read_table(spark, layout.bronze, EVENT).count() == 12
    gold = {r["category"]: r["total_events"] for r in category_totals(read_table(spark, layout.silver, SILVER)).collect()}
    assert gold == {"books": 5, "home": 3, None: 1}
    from eventlake.operators.reconcile import late_drop_accounting

    accounting = {
        r["category"]: tuple(r)[1:]
        for r in late_drop_accounting(read_table(spark, layout.bronze, EVENT), read_table(spark, layout.silver, SILVER)).collect()
    }
    # bronze rows, no time, open window, in silver, dropped as late
    assert accounting == {"books": (7, 1, 0, 5, 1), "home": (3, 0, 0, 3, 0), None: (1, 0, 0, 1, 0), "sports": (1, 0, 1, 0, 0)}
    # A further run with nothing new adds nothing to either sink.
    job = ingest(read_topic_archive(spark, landing), layout)
    assert silver_rows(spark, layout) == seen[6]
    assert read_table(spark, layout.bronze, EVENT).count() == 12
    assert last_watermark(job.silver) is None or last_watermark(job.silver).startswith("2026-01-01T10:30:00")


def test_one_delivery_of_everything_counts_the_late_event(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    for delivery in range(1, 7):
        records(spark, delivery).write.mode("append").parquet(landing)
    ingest(read_topic_archive(spark, landing), layout)
    assert silver_rows(spark, layout)[(start(10, 0), "books")] == (5, 220.0)


def brute_force_silver(tables, split=None):
    messages = pq.read_table(f"{tables}/click_messages.parquet").to_pylist()
    if split is None:
        deliveries = [messages]
    else:
        deliveries = [[m for m in messages if split(m)], [m for m in messages if not split(m)]]
    return streaming_silver([[decode(m["value"]) for m in d] for d in deliveries])


def as_silver(expected):
    from bruteforce import WINDOW

    return [((s, s + WINDOW), c, n, mean) for (s, c), (n, mean) in expected.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_silver_matches_plain_python_rollup(spark, folder):
    tables = data_dir(folder)
    actual = stream_jobs.ingest_silver(spark, tables).collect()
    assert_same_rows(actual, as_silver(brute_force_silver(tables)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_bronze_holds_each_record_decoded_once(spark, folder):
    tables = data_dir(folder)
    bronze = stream_jobs.ingest_bronze(spark, tables)
    assert bronze.columns == list(EVENT.fieldNames())
    expected = jobs.json_decode(spark, tables).drop("partition", "offset")
    assert_same_rows(bronze.collect(), expected.collect())


def test_fanout_accounts_for_every_bronze_event(spark):
    tables = data_dir("sf0.01")
    rows = stream_jobs.ingest_fanout(spark, tables).collect()
    assert all(r["unaccounted"] >= 0 and r["silver_events"] >= 0 for r in rows)
    assert all(r["bronze_rows"] == r["silver_events"] + r["unaccounted"] for r in rows)
    assert sum(r["bronze_rows"] for r in rows) == jobs.read_messages(spark, tables).count()
    silver = brute_force_silver(tables)
    held = {}
    for (_, category), (n, _) in silver.items():
        held[category] = held.get(category, 0) + n
    assert {r["category"]: r["silver_events"] for r in rows if r["silver_events"]} == held


def test_watermark_is_max_event_time_cut_to_milliseconds_less_ten_minutes(spark):
    tables = data_dir("sf0.01")
    row = stream_jobs.watermark_position(spark, tables).first()
    messages = pq.read_table(f"{tables}/click_messages.parquet", columns=["value"]).column("value").to_pylist()
    top = max(t for t in (decode(v)["event_time"] for v in messages) if t is not None)
    assert norm(row["max_event_time"]) == top
    assert norm(row["watermark"]) == top.replace(microsecond=top.microsecond // 1000 * 1000) - timedelta(minutes=10)


def test_restart_on_the_same_checkpoint_adds_nothing(spark, scratch):
    tables = data_dir("sf0.001")
    layout = Layout(scratch)
    stream = stream_jobs.archive_stream(spark, tables)
    ingest(stream, layout)
    bronze_before = read_table(spark, layout.bronze, EVENT).count()
    silver_before = read_table(spark, layout.silver, SILVER).collect()
    ingest(stream_jobs.archive_stream(spark, tables), layout)
    assert read_table(spark, layout.bronze, EVENT).count() == bronze_before
    assert_same_rows(read_table(spark, layout.silver, SILVER).collect(), silver_before)


def test_state_partitions_are_set_for_a_new_checkpoint(spark, scratch):
    from eventlake.streaming.ingestion import decoded_events, start_silver

    layout = Layout(scratch)
    query = start_silver(decoded_events(stream_jobs.archive_stream(spark, data_dir("sf0.001"))), layout, "available_now", state_partitions=3)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_publish_to_files_round_trips(spark, scratch):
    from eventlake.functions.codec import decode_lines
    from eventlake.sources.publish import publish_stream_to_files

    tables = data_dir("odd")
    events = spark.readStream.schema(EVENT).option("pathGlobFilter", "bronze_events*.parquet").parquet(tables)
    query = publish_stream_to_files(events, f"{scratch}/out", f"{scratch}/cp", "available_now")
    query.awaitTermination()
    back = decode_lines(spark.read.text(f"{scratch}/out"))
    assert_same_rows(back.collect(), jobs.read_bronze(spark, tables).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_silver_counts_each_event_id_once(spark, folder):
    from bruteforce import rollup, watermark, WINDOW

    tables = data_dir(folder)
    messages = pq.read_table(f"{tables}/click_messages.parquet", columns=["value"]).column("value").to_pylist()
    events = [decode(v) for v in messages]
    mark = watermark(events)
    seen, kept = set(), []
    for e in events:
        if e["event_time"] is None:
            continue
        if e["event_id"] is not None:
            if e["event_id"] in seen:
                continue
            seen.add(e["event_id"])
        kept.append(e)
    expected = rollup(kept, keep=lambda s: s + WINDOW <= mark)
    actual = stream_jobs.ingest_silver_distinct(spark, tables).collect()
    assert_same_rows(actual, [((s, s + WINDOW), c, n, m) for (s, c), (n, m) in expected.items()])


def test_distinct_silver_keeps_late_events_of_open_windows(spark, scratch):
    from eventlake.functions.codec import decode_records
    from eventlake.streaming.ingestion import distinct_silver_rollup
    from eventlake.streaming.sinks import append_stream

    # Made-up events: "late" comes when the watermark is at 10:04, in a window that ends at 10:05.
    deliveries = [
        [("first", "10:01:00"), ("first", "10:01:00"), ("ahead", "10:14:00")],
        [("late", "10:03:00"), ("end", "10:40:00")],
        [("last", "11:40:00")],
    ]
    landing, sink, offset = f"{scratch}/landing", f"{scratch}/silver", 0
    for events in deliveries:
        rows = []
        for name, time in events:
            rows.append((None, payload(name, time, "books", 1.0), "clickstream-events", 0, offset, DAY, 0))
            offset += 1
        spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(landing)
        decoded = decode_records(read_topic_archive(spark, landing), keep=("partition", "offset"))
        query = append_stream(distinct_silver_rollup(decoded), sink, f"{scratch}/checkpoint", "available_now")
        query.awaitTermination()
        assert query.exception() is None
    found = {r["window"]["start"].strftime("%H:%M"): r["event_count"] for r in read_table(spark, sink, SILVER).collect()}
    assert found == {"10:00": 2, "10:10": 1, "10:40": 1}


def test_streaming_silver_equals_batch_rollup_of_closed_windows(spark):
    from eventlake.functions.codec import decode_records
    from eventlake.operators.rollups import closed_window_rollup

    tables = data_dir("odd")
    batch = closed_window_rollup(decode_records(jobs.read_messages(spark, tables)))
    assert_same_rows(stream_jobs.ingest_silver(spark, tables).collect(), batch.collect())


def test_a_burst_shorter_than_window_and_delay_closes_nothing(spark, scratch):
    from eventlake.operators.quality import QualityCheckError
    from eventlake.plans.gold import refresh_gold

    # Made-up burst: twenty events within three minutes, as a short manual test sends.
    rows = [
        (None, payload(f"b{i}", f"10:0{i % 3}:{i:02d}", "books", 1.0), "clickstream-events", 0, i, DAY, 0)
        for i in range(20)
    ]
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(landing)
    ingest(read_topic_archive(spark, landing), layout)
    assert read_table(spark, layout.bronze, EVENT).count() == 20
    assert read_table(spark, layout.silver, SILVER).count() == 0
    with pytest.raises(QualityCheckError, match="empty"):
        refresh_gold(spark, layout.silver, f"{scratch}/gold")


def test_topic_to_gated_gold_end_to_end_and_repeatable(spark, scratch):
    from eventlake.operators.quality import QualityCheckError
    from eventlake.operators.reconcile import bronze_silver_accounting
    from eventlake.plans.gold import refresh_gold
    from eventlake.schemas import GOLD

    tables = data_dir("sf0.001")
    layout = Layout(scratch)
    ingest(stream_jobs.archive_stream(spark, tables), layout)
    results = []
    for _ in range(2):
        result = refresh_gold(spark, layout.silver, layout.gold, raise_on_gate_failure=False)
        results.append(sorted(map(tuple, read_table(spark, layout.gold, GOLD).collect()), key=repr))
        # Decoded events without a category form a group of their own, so the gate fails.
        assert not result.passed and isinstance(result.gate_error, QualityCheckError)
    assert results[0] == results[1]
    accounting = bronze_silver_accounting(read_table(spark, layout.bronze, EVENT), read_table(spark, layout.silver, SILVER))
    held = {r["category"]: r["silver_events"] for r in accounting.collect() if r["silver_events"]}
    assert dict(results[0]) == held


def test_state_partitions_default_to_shuffle_partitions(spark, scratch):
    from eventlake.streaming.ingestion import decoded_events, start_silver

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        query = start_silver(decoded_events(stream_jobs.archive_stream(spark, data_dir("sf0.001"))), Layout(scratch), "available_now")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 64


def test_watermark_is_the_same_however_the_topic_is_split(spark, scratch):
    from pyspark.sql import functions as F

    tables = data_dir("sf0.001")
    messages = jobs.read_messages(spark, tables)
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    job = None
    for part in [(F.col("offset") % 3) == 0, (F.col("offset") % 3) == 1, (F.col("offset") % 3) == 2]:
        messages.where(part).write.mode("append").parquet(landing)
        job = ingest(read_topic_archive(spark, landing), layout)
    split_mark = last_watermark(job.silver)
    whole = stream_jobs.watermark_position(spark, tables).first()
    assert split_mark is not None
    assert datetime.fromisoformat(split_mark.replace("Z", "+00:00")) == norm(whole["watermark"])


def test_fanout_job_ends_when_either_query_stops(spark, scratch):
    from eventlake.streaming.ingestion import start_ingestion

    job = start_ingestion(stream_jobs.archive_stream(spark, data_dir("sf0.001")), Layout(scratch), trigger=None)
    job.process_available()
    assert job.bronze.isActive and job.silver.isActive
    job.bronze.stop()
    job.run_until_either_stops(poll_seconds=1)
    assert not job.silver.isActive
    assert read_table(spark, Layout(scratch).bronze, EVENT).count() == 1060


def test_topic_archive_in_a_folder_of_part_files_streams_every_record(spark, scratch):
    tables = data_dir("sf0.001")
    spark.read.parquet(f"{tables}/click_messages.parquet").repartition(3).write.parquet(f"{scratch}/click_messages.parquet")
    expected = stream_jobs.ingest_bronze(spark, tables).collect()
    assert expected
    assert_same_rows(stream_jobs.ingest_bronze(spark, scratch).collect(), expected)
    assert_same_rows(stream_jobs.ingest_silver(spark, scratch).collect(), stream_jobs.ingest_silver(spark, tables).collect())
