"""Event-time window helpers shared by the batch and streaming rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"


def tumbling_window(event_time: Column | str = "event_time", duration: str = WINDOW_DURATION) -> Column:
    """The epoch-aligned, half-open ``[start, end)`` window holding each event.

    Null times give a null window; the rollups drop those rows.
    """
    return F.window(event_time, duration)


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as ``5 minutes`` or ``1 hour``."""
    amount, unit = duration.split()
    return int(amount) * _UNIT_MICROS[unit.lower().rstrip("s")]


def window_end(event_time: Column | str = "event_time", duration: str = WINDOW_DURATION) -> Column:
    """The end of the tumbling window holding each event, null for a null time.

    Plain arithmetic equal to ``window(...).end``; unlike ``window`` it does not
    make the analyzer drop rows whose time is null, so it can sit beside counts
    of those rows in one aggregate.
    """
    size = duration_micros(duration)
    micros = F.unix_micros(F.col(event_time) if isinstance(event_time, str) else event_time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)) + F.lit(size))


def utc_date(time: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    day = _UNIT_MICROS["day"]
    micros = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def interval(duration: str) -> Column:
    """A day-time interval literal such as ``10 minutes``."""
    return F.expr(f"INTERVAL {duration}")


def watermark_of(max_event_time: Column, delay: str = WATERMARK_DELAY) -> Column:
    """The streaming watermark after seeing ``max_event_time``.

    Spark keeps the watermark in milliseconds: the greatest event time is cut to
    whole milliseconds before the delay is taken off.
    """
    return F.date_trunc("millisecond", max_event_time) - interval(delay)


def is_closed(window: Column, watermark: Column) -> Column:
    """True when the watermark has passed the window's end (equality closes it)."""
    return window.getField("end") <= watermark
