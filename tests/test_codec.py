import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bruteforce import FIELDS, decode
from conftest import data_dir
from eventlake.functions.codec import decode_lines, decode_records, encode_events
from eventlake.plans import jobs
from eventlake.schemas import EVENT
from helpers import assert_same_rows, norm

UTC = timezone.utc

# Payloads made up for the test: well-formed, mistyped and broken events.
PAYLOADS = [
    (b'{"event_id":"a","event_time":"2026-01-01T10:00:00.123456+00:00","category":"home","price":1.5}',
     ("a", datetime(2026, 1, 1, 10, 0, 0, 123456, UTC), "home", 1.5)),
    (b'{"event_id":"b","event_time":"2026-01-01T10:00:00+00:00","price":2}', ("b", datetime(2026, 1, 1, 10, tzinfo=UTC), None, 2.0)),
    (b'{"event_id":"c","event_time":"2026-01-01T15:30:00+05:30","extra":1}', ("c", datetime(2026, 1, 1, 10, tzinfo=UTC), None, None)),
    (b'{"event_id":"c2","event_time":"2026-01-01T02:00:00.5-08:00"}', ("c2", datetime(2026, 1, 1, 10, 0, 0, 500000, UTC), None, None)),
    (b'{"event_id":"c3","event_time":"2026-01-01T10:00:00.172Z"}', ("c3", datetime(2026, 1, 1, 10, 0, 0, 172000, UTC), None, None)),
    (b'{"event_id":"d","event_time":"nope","category":"home","price":3.0}', ("d", None, "home", 3.0)),
    (b'{"event_id":"d2","event_time":"n/a","event_type":"view"}', ("d2", None, None, None)),
    (b'{"event_id":"d3","event_time":null,"category":"HOME "}', ("d3", None, "HOME ", None)),
    (b'{"event_id":"e","price":"abc","category":"home"}', ("e", None, "home", None)),
    (b'{"event_id":"f","price":"12.5"}', ("f", None, None, None)),
    (b'{"event_id":"f2","event_time":1767261600}', ("f2", datetime(2026, 1, 1, 10, tzinfo=UTC), None, None)),
    (b'{"event_id":"g","price":NaN}', ("g", None, None, float("nan"))),
    (b'{"event_id":"g2","price":-3}', ("g2", None, None, -3.0)),
    ('{"event_id":"g3","category":"home "}'.encode(), ("g3", None, "home ", None)),
    (b'{"EVENT_ID":"h","CATEGORY":"home"}', (None, None, None, None)),
    (b'{"event_id":"i",', (None, None, None, None)),
    (b'[{"event_id":"j"}]', (None, None, None, None)),
    (b"<html><body>502 Bad Gateway</body></html>", (None, None, None, None)),
    (b"not json", (None, None, None, None)),
    (b"", (None, None, None, None)),
    (b"null", (None, None, None, None)),
    (b"true", (None, None, None, None)),
    (b"{}", (None, None, None, None)),
    (b'\xff\xfeevent_id": "x"}', (None, None, None, None)),
    (None, (None, None, None, None)),
]


# Payloads made up for the test: values of the wrong JSON type and borderline times.
EDGE_PAYLOADS = [
    b'{"event_id":7,"category":"home"}',
    b'{"event_id":"a","category":{"x":1}}',
    b'{"event_id":"a","category":["x"]}',
    b'{"event_id":"a","category":true,"event_type":false}',
    b'{"event_id":"a","category":NaN}',
    b'{"event_id":"a","category":"123","event_type":"true","user_id":"NaN","session_id":"{x}","product_id":"[1]"}',
    b'{"event_id":"a","price":"NaN"}',
    b'{"event_id":"a","price":"Infinity"}',
    b'{"event_id":"a","price":Infinity}',
    b'{"event_id":"a","price":-Infinity}',
    b'{"event_id":"a","price":true}',
    b'{"event_id":"a","price":12}',
    b'{"event_id":"a","price":1e400}',
    b'{"event_id":"a","event_time":"2026-01-01T10:00:00"}',
    b'{"event_id":"a","event_time":"2026-01-01"}',
    b'{"event_id":"a","event_time":"2026-01-01 10:00:00+00:00"}',
    b'{"event_id":"a","event_time":1767261600.5}',
    b'{"event_id":"a","event_time":-1.5}',
    b'{"event_id":"a","event_time":1767261600000}',
    b'{"event_id":"a","event_time":"1767261600"}',
    b'{"event_id":"a","event_time":1e30}',
    b'{"event_id":"a","event_time":true}',
    b'{"event_id":"a","event_time":{"t":1}}',
    b'{"event_id":"a","event_time":"2026-01-01T10:00:00+0530"}',
    b'{"event_id":"a","event_time":"2026-01-01T10:00:00+05"}',
    b'{"event_id":"a","event_time":"2026-01-01T10:00:00.1234567Z"}',
    b'{"event_id":"a"} trailing',
    b'{"event_id":"a"} junk}',
    b'{"event_id":"a"}{"event_id":"b"}',
    b'{"event_id":"a"},{"event_id":"b"}',
    b'{"event_id":"a"}] x',
    b'{"event_id":"a"}] x}',
    b'{"event_id":"a","category":1234567890123456789012345678901234567890}',
    b'{"event_id":"a"}\n  ',
    b'  {"event_id":"a"}',
    b'{"event_id":"a","event_id":"b"}',
    b'{"event_id":"a","extra":{"event_id":"nested"},"category":null}',
    b'7',
    b'"text"',
]


def decoded_rows(spark, payloads):
    records = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset bigint, value binary")
    return sorted(decode_records(records, keep=("offset",)).collect(), key=lambda r: r["offset"])


def test_decoding_keeps_every_record_and_nulls_only_bad_fields(spark):
    rows = decoded_rows(spark, [p for p, _ in PAYLOADS])
    assert len(rows) == len(PAYLOADS)
    for row, (payload, expected) in zip(rows, PAYLOADS):
        got = (row["event_id"], row["event_time"], row["category"], row["price"])
        got = (got[0], got[1].replace(tzinfo=UTC) if got[1] else None, got[2], got[3])
        if expected[3] != expected[3]:
            assert got[:3] == expected[:3] and got[3] != got[3], payload
        else:
            assert got == expected, payload


def test_decoding_matches_plain_python_rules_on_built_payloads(spark):
    rows = decoded_rows(spark, [p for p, _ in PAYLOADS])
    expected = [tuple(decode(p)[f] for f in FIELDS) for p, _ in PAYLOADS]
    assert_same_rows([tuple(r)[1:] for r in rows], expected)


def test_decoding_nulls_values_of_the_wrong_json_type_alone(spark):
    rows = decoded_rows(spark, EDGE_PAYLOADS)
    expected = [tuple(decode(p)[f] for f in FIELDS) for p in EDGE_PAYLOADS]
    for row, want, payload in zip(rows, expected, EDGE_PAYLOADS):
        assert norm(tuple(row)[1:], exact=True) == norm(want, exact=True), payload
    by_payload = dict(zip(EDGE_PAYLOADS, rows))
    assert by_payload[b'{"event_id":7,"category":"home"}']["event_id"] == "7"
    assert by_payload[b'{"event_id":"a","category":true,"event_type":false}']["category"] == "true"
    assert math.isnan(by_payload[b'{"event_id":"a","price":"NaN"}']["price"])
    assert by_payload[b'{"event_id":"a","price":Infinity}']["price"] == float("inf")
    assert by_payload[b'{"event_id":"a","event_time":"2026-01-01T10:00:00"}']["event_time"] == datetime(2026, 1, 1, 10)
    assert by_payload[b'{"event_id":"a","event_time":1767261600.5}']["event_time"] is None
    assert by_payload[b'{"event_id":"a","event_time":1767261600000}']["event_time"] is None
    assert by_payload[b'{"event_id":"a"} trailing']["event_id"] == "a"


def test_invalid_utf8_inside_a_string_becomes_replacement_character(spark):
    # A payload corrupted on purpose for the test: a cut-off two-byte sequence.
    rows = decoded_rows(spark, [b'{"event_id":"k","category":"ho\xc3me"}'])
    assert rows[0]["category"] == "ho�me"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_decode_matches_plain_python_rules_on_topic_archive(spark, folder):
    tables = data_dir(folder)
    messages = pq.read_table(f"{tables}/click_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = [(m["partition"], m["offset"], *[decode(m["value"])[f] for f in FIELDS]) for m in messages]
    actual = jobs.json_decode(spark, tables).collect()
    assert len(actual) == len(messages)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_then_decode_gives_back_bronze(spark, folder):
    tables = data_dir(folder)
    bronze = jobs.read_bronze(spark, tables)
    messages = jobs.publish_events(spark, tables)
    assert messages.schema.simpleString() == "struct<value:binary>"
    decoded = decode_records(messages)
    assert_same_rows(decoded.collect(), bronze.collect(), exact=True)


def test_published_payload_has_all_keys_microseconds_and_bare_nan(spark):
    events = spark.createDataFrame(
        [("e", datetime(2026, 1, 1, 10, 0, 0, 5, UTC), None, None, None, None, "x \"q\"", float("nan"))], EVENT
    )
    text = encode_events(events).select(F.decode("value", "UTF-8")).first()[0]
    assert '"event_time":"2026-01-01T10:00:00.000005+00:00"' in text
    assert '"event_type":null' in text and '"price":NaN}' in text
    assert text.count(":") >= 8
    back = decode_lines(spark.createDataFrame([(text,)], "value string")).first()
    assert back["category"] == "x \"q\"" and back["price"] != back["price"]
