"""JSON payload codec: topic records to typed events, and events back to payloads.

Decoding is one typed ``from_json``. It never fails or drops a record: the payload
bytes are read as UTF-8 (invalid sequences replaced by U+FFFD), and anything that
does not start with a complete JSON object (cut off, plain text, an array, a scalar,
empty or null) decodes to eight nulls. Text after the object is ignored, as are
unknown fields; names match exactly. A value that cannot take its field's type is
null on its own:

* text fields keep strings as sent, and take any other value but null as its JSON text;
* ``price`` takes numbers, a bare ``NaN`` or infinity, and the strings that name those;
* ``event_time`` takes ISO-8601 text, in the session's time zone where it has no
  offset, and whole numbers of epoch seconds. A time outside the years 1 to 9999,
  such as epoch milliseconds give, is null: it would close every window of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schemas import EVENT, EVENT_FIELDS

# The years 1 to 9999 as epoch seconds.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799

# Encoding keeps microseconds and an explicit offset, and writes every key,
# null fields included, so that decoding gives back the same row.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def payload_text(value: Column | str = "value") -> Column:
    """The message body as text: UTF-8, with invalid bytes replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast(T.StringType()))


def decode_text(frame: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight event fields decoded from the JSON text column ``text``.

    ``keep`` names columns of ``frame`` to carry in front of the event fields.
    Works on batch and streaming input alike.
    """
    parsed = frame.select(*keep, F.from_json(text, EVENT).alias("_event"))
    time = F.col("_event.event_time")
    in_range = time.between(F.timestamp_seconds(F.lit(_FIRST_SECOND)), F.timestamp_seconds(F.lit(_LAST_SECOND)))
    fields = {name: F.col(f"_event.{name}") for name in EVENT_FIELDS} | {"event_time": F.when(in_range, time)}
    return parsed.select(*keep, *[value.alias(name) for name, value in fields.items()])


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed event row per topic record, decoded from its ``value`` bytes."""
    with_text = records.select(*keep, payload_text(records["value"]).alias("_payload"))
    return decode_text(with_text, "_payload", keep)


def decode_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """One typed event row per line of text, as read from JSON-lines files."""
    return decode_text(lines, column)


def encode_payload(events: DataFrame) -> Column:
    """The JSON text of each event row: one object with the eight keys.

    ``to_json`` quotes non-finite doubles; the price is the last key, so a
    quoted ``NaN`` or infinity at the end of the object is unquoted again to
    keep the price a JSON number.
    """
    text = F.to_json(F.struct(*[events[name] for name in EVENT_FIELDS]), ENCODE_OPTIONS)
    price = events["price"]
    non_finite = F.isnan(price) | (F.abs(price) == F.lit(float("inf")))
    unquoted = F.regexp_replace(text, r'"price":"(NaN|Infinity|-Infinity)"\}$', r'"price":$1}')
    return F.when(non_finite, unquoted).otherwise(text)


def encode_events(events: DataFrame) -> DataFrame:
    """Unkeyed messages, one per event row: ``value`` holds UTF-8 JSON bytes."""
    return events.select(F.encode(encode_payload(events), "UTF-8").alias("value"))
