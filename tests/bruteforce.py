"""Plain-Python statements of the decoding and rollup rules, to test the Spark jobs against.

They run on the driver over small tables only.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

STRING_FIELDS = ("event_id", "event_type", "user_id", "session_id", "product_id", "category")
FIELDS = ("event_id", "event_time", "event_type", "user_id", "session_id", "product_id", "category", "price")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}(?::?\d{2})?)?)?$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
WINDOW = timedelta(minutes=5)
DELAY = timedelta(minutes=10)


MIN_SECONDS, MAX_SECONDS = -62135596800, 253402300799
NON_FINITE = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


class Text(str):
    """A JSON string; other values of a decoded object are plain Python ones."""


def parse_time(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return EPOCH + timedelta(seconds=value) if MIN_SECONDS <= value <= MAX_SECONDS else None
    m = ISO.match(value) if isinstance(value, Text) else None
    if not m:
        return None
    year, month, day, hour, minute, second, fraction, offset = m.groups()
    micros = int((fraction or "0")[:6].ljust(6, "0"))
    if offset in (None, "Z"):  # the session's time zone is UTC
        tz = timezone.utc
    else:
        sign = 1 if offset[0] == "+" else -1
        minutes = offset[3:].lstrip(":") or "0"
        tz = timezone(sign * timedelta(hours=int(offset[1:3]), minutes=int(minutes)))
    local = datetime(int(year), int(month or 1), int(day or 1), int(hour or 0), int(minute or 0), int(second or 0), micros, tzinfo=tz)
    return local.astimezone(timezone.utc)


def json_text(value):
    """A text field: strings as sent, any other value but null as its JSON text."""
    if value is None or isinstance(value, str):
        return value if value is None else str(value)
    if isinstance(value, float) and not math.isfinite(value):
        return f'"{json.dumps(value)}"'
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def typed(value):
    """``value`` with its strings marked, so that a key's text is told from a number."""
    return Text(value) if isinstance(value, str) else value


def decode(value: bytes | None) -> dict:
    empty = dict.fromkeys(FIELDS)
    text = (value or b"").decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    row = {name: json_text(obj.get(name)) for name in STRING_FIELDS}
    price = obj.get("price")
    number = isinstance(price, (int, float)) and not isinstance(price, bool)
    row["price"] = float(price) if number else NON_FINITE.get(price) if isinstance(price, str) else None
    row["event_time"] = parse_time(typed(obj.get("event_time")))
    return row


def window_start(t: datetime) -> datetime:
    micros = (t - EPOCH) // timedelta(microseconds=1)
    size = WINDOW // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=(micros // size) * size)


def watermark(events) -> datetime | None:
    times = [e["event_time"] for e in events if e["event_time"] is not None]
    if not times:
        return None
    top = max(times)
    return top.replace(microsecond=top.microsecond // 1000 * 1000) - DELAY


def rollup(events, keep=lambda start: True) -> dict:
    """(window start, category) -> (count, mean price) over events with a time."""
    groups = defaultdict(list)
    for e in events:
        if e["event_time"] is None:
            continue
        start = window_start(e["event_time"])
        if keep(start):
            groups[(start, e["category"])].append(e["price"])
    result = {}
    for key, prices in groups.items():
        known = [p for p in prices if p is not None]
        mean = None
        if known:
            mean = math.nan if any(math.isnan(p) for p in known) else math.fsum(known) / len(known)
        result[key] = (len(prices), mean)
    return result


def streaming_silver(deliveries) -> dict:
    """Silver after each delivery runs as one micro-batch on one checkpoint.

    An event of a later delivery is dropped when its window closed under the
    watermark reached before that delivery. Only windows closed at the end are output.
    """
    kept, mark = [], None
    for delivery in deliveries:
        for e in delivery:
            if e["event_time"] is None:
                continue
            if mark is not None and window_start(e["event_time"]) + WINDOW <= mark:
                continue
            kept.append(e)
        new_mark = watermark(delivery)
        if new_mark is not None and (mark is None or new_mark > mark):
            mark = new_mark
    if mark is None:
        return {}
    return rollup(kept, keep=lambda start: start + WINDOW <= mark)


SILENCE = timedelta(minutes=30)
KINDS = ("view", "cart", "remove_from_cart", "purchase")


def finished_visits(events) -> list[tuple]:
    """Visits over by the watermark of one delivery: a silence of more than 30 minutes parts two."""
    mark, sessions = watermark(events), defaultdict(list)
    for e in events:
        if e["event_time"] is not None:
            sessions[e["session_id"]].append((e["event_time"], e["event_type"]))
    visits = []
    for session, done in sessions.items():
        done.sort(key=lambda item: item[0])
        parts = [[done[0]]]
        for item in done[1:]:
            if item[0] - parts[-1][-1][0] > SILENCE:
                parts.append([])
            parts[-1].append(item)
        visits += [
            (session, part[0][0], part[-1][0], len(part), *[sum(kind == wanted for _, kind in part) for wanted in KINDS])
            for part in parts
            if part[-1][0] + SILENCE <= mark
        ]
    return visits


def quarantine_reason(event, sent) -> str | None:
    """Why a record sent at ``sent`` is set aside."""
    if all(event[name] is None for name in FIELDS):
        return "undecoded"
    if event["event_time"] is None:
        return "no_event_time"
    if event["event_time"] > sent + timedelta(minutes=1):
        return "clock_ahead"
    return "no_category" if event["category"] is None else None
