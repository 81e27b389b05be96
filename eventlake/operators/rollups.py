"""Window rollups and category totals.

All are single ``groupBy().agg()`` plans. The aggregates are algebraic (count,
sum, mean), so Spark combines them map-side before the shuffle: a hot category
or a crawler that sends a third of all events costs one partial row per task,
not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.windows import (
    WATERMARK_DELAY,
    WINDOW_DURATION,
    is_closed,
    tumbling_window,
    watermark_of,
)


def _aggregates(price: str = "price") -> list[Column]:
    # count(*) counts every event, repeats and null prices included; avg skips
    # null prices, is NaN when one is NaN and null when all are null.
    return [F.count(F.lit(1)).alias("event_count"), F.avg(price).alias("avg_price")]


def window_rollup(
    events: DataFrame,
    keys: Sequence[str] = ("category",),
    window: str = WINDOW_DURATION,
    watermark: str | None = None,
) -> DataFrame:
    """Events and mean price per tumbling window and key.

    On a stream, pass ``watermark`` (such as ``"10 minutes"``): the state of a
    window is kept until the watermark passes its end, and in append mode each
    window is written once, when it closes. On a batch, leave it out to roll up
    every window. Rows with a null event time fall in no window and are left out.
    """
    if watermark is not None:
        events = events.withWatermark("event_time", watermark)
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(tumbling_window("event_time", window).alias("window"), *keys)
        .agg(*_aggregates())
    )


def closed_window_rollup(
    events: DataFrame,
    keys: Sequence[str] = ("category",),
    window: str = WINDOW_DURATION,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """The windows a streaming rollup would have emitted after one delivery of ``events``.

    The watermark is the greatest event time less ``delay``; only windows whose end
    it has reached are kept. The watermark is one scalar subquery over the event
    time column alone, so the table is not joined with anything.
    """
    watermark = events.select(watermark_of(F.max("event_time"), delay)).scalar()
    return window_rollup(events, keys, window).where(is_closed(F.col("window"), watermark))


def category_totals(silver: DataFrame, key: str = "category") -> DataFrame:
    """Gold: total events per category over all silver rows.

    Sums ``event_count`` whatever the window; null counts are skipped, and a
    category whose counts are all null totals null.
    """
    return silver.groupBy(key).agg(F.sum("event_count").alias("total_events"))


def session_funnel(events: DataFrame, window: str = WINDOW_DURATION, key: str = "category") -> DataFrame:
    """Per tumbling window and key: sessions active there, and those that viewed, carted, bought.

    A session counts in a (window, key) when it has an event there; a null
    session id is no session, a null time no window. Two aggregations, each
    combined map-side: per (window, key, session) the event types seen, then
    per (window, key) the sessions. A crawler's few sessions are a few rows
    after the first one, however many events they send.
    """
    def saw(kind: str) -> Column:
        return F.max(F.when(F.col("event_type") == kind, 1).otherwise(0))

    per_session = (
        events.where(F.col("event_time").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(tumbling_window("event_time", window).alias("window"), key, "session_id")
        .agg(saw("view").alias("viewed"), saw("cart").alias("carted"), saw("purchase").alias("bought"))
    )
    return per_session.groupBy("window", key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("bigint").alias("viewing_sessions"),
        F.sum("carted").cast("bigint").alias("carting_sessions"),
        F.sum("bought").cast("bigint").alias("buying_sessions"),
    )
