"""Source and sink options, checked without a broker: the calls are recorded by a stand-in reader."""

import pytest

from eventlake.sources import publish
from eventlake.sources.topic import read_topic


class Recorder:
    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def record(*args):
            self.calls.append((name, args))
            return self

        return record


class FakeSession:
    def __init__(self):
        self.readStream = Recorder()
        self.read = Recorder()


def test_topic_stream_reads_from_earliest_with_given_options():
    spark = FakeSession()
    read_topic(spark, "broker:9092", options={"maxOffsetsPerTrigger": "100000", "minPartitions": "64"})
    calls = spark.readStream.calls
    assert ("format", ("kafka",)) in calls
    assert ("option", ("kafka.bootstrap.servers", "broker:9092")) in calls
    assert ("option", ("subscribe", "clickstream-events")) in calls
    assert ("option", ("startingOffsets", "earliest")) in calls
    assert ("option", ("maxOffsetsPerTrigger", "100000")) in calls
    assert calls[-1] == ("load", ())


def test_topic_batch_read_uses_the_batch_reader():
    spark = FakeSession()
    read_topic(spark, "broker:9092", streaming=False)
    assert spark.readStream.calls == [] and spark.read.calls[-1] == ("load", ())


def test_archive_and_topic_share_record_columns(spark):
    from conftest import data_dir
    from eventlake.schemas import TOPIC_RECORD
    from eventlake.sources.topic import read_topic_archive

    archive = read_topic_archive(spark, data_dir("sf0.001"), "click_messages*.parquet", streaming=False)
    assert archive.schema == TOPIC_RECORD
    assert archive.count() == 1060


class FakeMessages:
    """Encoded messages whose writers record what they are asked to do."""

    def __init__(self):
        self.write, self.writeStream = Recorder(), Recorder()


@pytest.fixture
def messages(monkeypatch):
    encoded = FakeMessages()
    monkeypatch.setattr(publish, "encode_events", lambda events: encoded)
    return encoded


def test_batch_publishing_sends_encoded_events_to_the_topic(messages):
    publish.publish_to_topic(None, "broker:9092", options={"kafka.acks": "all"})
    assert messages.writeStream.calls == []
    assert messages.write.calls == [
        ("format", ("kafka",)),
        ("option", ("kafka.bootstrap.servers", "broker:9092")),
        ("option", ("topic", "clickstream-events")),
        ("option", ("kafka.acks", "all")),
        ("save", ()),
    ]


def test_stream_publishing_keeps_a_checkpoint(messages):
    publish.publish_stream_to_topic(None, "broker:9092", "/lake/checkpoints/publish", topic="other")
    assert messages.write.calls == []
    assert messages.writeStream.calls == [
        ("format", ("kafka",)),
        ("option", ("kafka.bootstrap.servers", "broker:9092")),
        ("option", ("topic", "other")),
        ("option", ("checkpointLocation", "/lake/checkpoints/publish")),
        ("start", ()),
    ]
