"""Visits, quarantine, and lakes that were moved, repaired or resumed: each through real streaming queries."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from bruteforce import WINDOW, decode, finished_visits, quarantine_reason, rollup, watermark
from conftest import data_dir
from eventlake.layout import Layout
from eventlake.plans.gold import refresh_gold
from eventlake.plans.repair import current_silver, repair_silver, sink_rows
from eventlake.schemas import EVENT, GOLD, SILVER, TOPIC_RECORD, VISIT
from eventlake.sources import fs
from eventlake.sources.tables import read_table
from eventlake.sources.topic import read_topic_archive
from eventlake.streaming import jobs
from eventlake.streaming.ingestion import decoded_events, ingest
from eventlake.streaming.quarantine import start_quarantined_ingestion
from eventlake.streaming.relocation import is_moved, relocate_lake
from eventlake.streaming.replay import resume_with_history
from eventlake.streaming.visits import start_visits
from helpers import assert_same_rows

UTC = timezone.utc
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


class Topic:
    """Deliveries of made-up records: each event is (minute, category or session, event type)."""

    def __init__(self, spark, folder, key="category"):
        self.spark, self.folder, self.key, self.sent = spark, folder, key, []

    def deliver(self, *events, folder=None):
        rows = []
        for minute, name, kind in events:
            time = None if minute is None else (NOON + timedelta(minutes=minute)).isoformat()
            value = json.dumps({"event_time": time, self.key: name, "event_type": kind, "price": 1.0}).encode()
            rows.append((None, value, "t", 0, len(self.sent), NOON, 0))
            self.sent.append(decode(value))
        self.spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(folder or self.folder)
        return self

    def read(self, folder=None):
        return read_topic_archive(self.spark, folder or self.folder)


def silver_of(events):
    mark = watermark(events)
    return [((s, s + WINDOW), c, n, mean) for (s, c), (n, mean) in rollup(events, lambda s: s + WINDOW <= mark).items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_and_quarantine_match_plain_python(spark, folder):
    messages = pq.read_table(f"{data_dir(folder)}/click_messages.parquet").to_pylist()
    events = [decode(m["value"]) for m in messages]
    assert_same_rows(jobs.session_visits(spark, data_dir(folder)).collect(), finished_visits(events))
    reasons = [quarantine_reason(event, m["timestamp"].astimezone(UTC)) for event, m in zip(events, messages)]
    aside = [(m["partition"], m["offset"], m["timestamp"], m["value"], reason) for m, reason in zip(messages, reasons) if reason]
    assert_same_rows(jobs.quarantined_ingest(spark, data_dir(folder)).collect(), aside)


def test_a_visit_stays_open_over_a_restart_and_bears_half_an_hour_of_silence(spark, scratch):
    topic, layout = Topic(spark, f"{scratch}/topic", "session_id"), Layout(f"{scratch}/lake")
    for events in ([(0, "a", "view"), (30, "a", "cart"), (0, None, "view")], [(60, "a", "purchase"), (90.01, "a", "view"), (100, "b", "view")], [(140, "b", "view")]):
        topic.deliver(*events)
        start_visits(decoded_events(topic.read()), layout, "available_now").awaitTermination()
    found = read_table(spark, layout.visits, VISIT).collect()
    assert_same_rows(found, finished_visits(topic.sent))
    assert {(r["session_id"], r["events"]) for r in found} == {("a", 3), ("a", 1), (None, 1), ("b", 1)}


def test_events_set_aside_reach_bronze_but_not_silver_or_its_watermark(spark, scratch):
    topic, layout = Topic(spark, f"{scratch}/topic"), Layout(f"{scratch}/lake")
    topic.deliver((-60, "books", "view"), (-30, None, "view"), (600, "home", "view"), (None, "home", "view"), (-59, "books", "view"), (-45, "home", "view"))
    for _ in range(2):  # a further run without new records adds nothing
        start_quarantined_ingestion(topic.read(), layout, "available_now").wait_until_caught_up()
    clean = [e for e in topic.sent if quarantine_reason(e, NOON) is None]
    assert_same_rows(read_table(spark, layout.bronze, EVENT).select("category", "event_time").collect(), [(e["category"], e["event_time"]) for e in topic.sent])
    assert_same_rows(read_table(spark, layout.silver, SILVER).collect(), silver_of(clean))
    assert refresh_gold(spark, layout.silver, layout.gold).passed


def test_a_moved_lake_goes_on_with_all_its_rows(spark, scratch):
    topic, old, new = Topic(spark, f"{scratch}/topic"), Layout(f"{scratch}/lake"), Layout(f"{scratch}/far/away")
    topic.deliver((0, "books", "view"), (1, "books", "view"), (20, "home", "view"))
    ingest(topic.read(), old)
    refresh_gold(spark, old.silver, old.gold)
    fs.rename(spark, old.root, new.root)
    assert is_moved(spark, new.silver)
    with pytest.raises(RuntimeError, match="relocate"):
        refresh_gold(spark, new.silver, new.gold)
    assert read_table(spark, new.gold, GOLD).count() == 1
    for _ in range(2):
        relocate_lake(spark, new, moved_from=old.root)
    topic.deliver((21, "home", "view"), (50, "books", "view"))
    ingest(topic.read(), new)
    assert not is_moved(spark, new.silver)
    assert read_table(spark, new.bronze, EVENT).count() == 5
    assert_same_rows(read_table(spark, new.silver, SILVER).collect(), silver_of(topic.sent))
    refresh_gold(spark, new.silver, new.gold)
    assert_same_rows(read_table(spark, new.gold, GOLD).collect(), [("books", 2), ("home", 2)])


def test_a_repair_brings_back_late_events_and_then_finds_nothing(spark, scratch):
    topic, layout = Topic(spark, f"{scratch}/topic"), Layout(f"{scratch}/lake")
    first = [(0, "books", "view"), (0, None, "view"), (6, "home", "view"), (40, "home", "view")]
    late = [(1, "books", "view"), (2, None, "view"), (3, "toys", "view"), (39, "home", "view")]
    for events in (first, late):
        topic.deliver(*events)
        ingest(topic.read(), layout)
    found = repair_silver(spark, layout).collect()
    assert sorted((r["category"] or "", r["stored_count"], r["event_count"]) for r in found) == [("", 1, 2), ("books", 1, 2), ("toys", 0, 1)]
    assert_same_rows(current_silver(spark, layout).collect(), silver_of(topic.sent))
    assert_same_rows(read_table(spark, layout.corrected_silver, SILVER).collect(), silver_of(topic.sent))
    assert repair_silver(spark, layout).isEmpty()
    topic.deliver((4, "toys", "view"), (80, "home", "view"))
    ingest(topic.read(), layout)  # goes on after the repair
    assert repair_silver(spark, layout).count() == 1
    assert_same_rows(current_silver(spark, layout).collect(), silver_of(topic.sent))


def test_lost_checkpoints_and_an_expired_topic_lose_and_double_nothing(spark, scratch):
    topic, layout = Topic(spark, f"{scratch}/before"), Layout(f"{scratch}/lake")
    gone, held = [(0, "books", "view"), (1, None, "view")], [(16, "home", "view"), (17, "home", "view")]
    topic.deliver(*gone, *held)
    ingest(topic.read(), layout, traced=True)
    fs.delete_own(spark, layout.checkpoints)
    rest = Topic(spark, f"{scratch}/after")
    rest.sent = topic.sent[:2]
    rest.deliver(*held, (2, "books", "view"), (18, "home", "view"), (60, "toys", "view"))
    resume_with_history(spark, rest.read(), layout)
    assert sink_rows(spark, layout, "bronze", EVENT).count() == len(rest.sent) == 7
    assert_same_rows(current_silver(spark, layout).collect(), silver_of(rest.sent))
    rest.deliver((61, "toys", "view"), (90, "toys", "view"))
    ingest(rest.read(), layout, traced=True)  # goes on with the new checkpoints
    assert sink_rows(spark, layout, "bronze", EVENT).count() == 9
    assert_same_rows(current_silver(spark, layout).collect(), silver_of(rest.sent))
