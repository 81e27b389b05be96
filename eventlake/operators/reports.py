"""Inspection reports over the lake's tables: counts, previews and key gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.windows import utc_date
from eventlake.operators.cleaning import drop_retried_copies
from eventlake.schemas import EVENT_FIELDS


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name`` and ``row_count``.

    Each count is its own scan that reads no columns; the union only stacks the
    one-row results.
    """
    parts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def null_rows(table: DataFrame, column: str = "category") -> DataFrame:
    """The rows whose ``column`` is null, as stored. The filter reaches the Parquet scan."""
    return table.where(F.col(column).isNull())


def preview(table: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in the given order (nulls first; NaN sorts above numbers).

    With an order this is a top-k: each task keeps its own best ``n`` rows and
    only those are merged, so no task sorts the whole table.
    """
    if order_by:
        ordered = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
        return table.orderBy(*ordered).limit(n)
    return table.limit(n)


def silver_preview_order() -> list[Column]:
    """Window start, then category, count and mean price, each with nulls first."""
    return [
        F.col("window.start").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("event_count").asc_nulls_first(),
        F.col("avg_price").asc_nulls_first(),
    ]


def decode_failure_report(decoded: DataFrame, value: str = "value") -> DataFrame:
    """Counts of records that decode badly, in one pass over the decoded records.

    ``decoded`` holds the raw ``value`` next to the eight event fields. A record
    is undecoded when all eight fields are null (a null value included); the
    other counts look only at records that did decode. ``distinct_event_ids`` is
    an exact distinct count, so retried copies count once.
    """
    all_null = F.lit(True)
    for name in EVENT_FIELDS:
        all_null = all_null & F.col(name).isNull()
    decoded_ok = ~all_null
    return decoded.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(value).isNull()).alias("null_values"),
        F.count_if(all_null).alias("undecoded"),
        F.count_if(decoded_ok & F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(decoded_ok & F.col("category").isNull()).alias("no_category"),
        F.count_if(decoded_ok & F.col("price").isNull()).alias("no_price"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
    )


def top_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most events: rows, share of all rows, sessions, products.

    Shows a crawler that holds a large part of the traffic. Users are ranked by a
    plain count, which combines map-side; sessions and products are then counted
    for the ``n`` users alone, whose ids go to every task. The share divides by a
    scalar count of all rows. A null user id is its own row. Ties are broken by user id.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    order = (F.col("events").desc(), F.col("user_id").asc_nulls_first())
    heaviest = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events")).orderBy(*order).limit(n)
    theirs = events.select(F.col("user_id").alias("user"), "session_id", "product_id").join(
        F.broadcast(heaviest), F.col("user").eqNullSafe(F.col("user_id"))
    )
    counted = theirs.groupBy("user_id", "events").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("product_id").alias("products")
    )
    return counted.select("user_id", "events", (F.col("events") / total).alias("share"), "sessions", "products").orderBy(*order)


def retried_delivery_report(records: DataFrame) -> DataFrame:
    """Per topic partition: records, repeats of an earlier record, and the longest delay.

    A repeat has the key and value, byte for byte, of a record that arrived
    earlier (by send time, then partition and offset), here or in another
    partition; producers retrying a send leave them, and so do identical junk
    payloads (empty bodies, gateway error pages). Records with a null value are
    never repeats. ``max_repeat_delay_ms`` is the longest time from a
    payload's first arrival to a repeat landing in the partition.

    Payloads are grouped by a SHA-256 digest of key and value, so the shuffles
    carry 64 hex characters instead of the payload. A payload repeated a third of
    all times is one row per partition before the window looks for its first arrival.
    """
    key_digest = F.coalesce(F.sha2(F.col("key"), 256), F.lit(""))
    digest = F.when(F.col("value").isNotNull(), F.sha2(F.concat(key_digest, F.lit(":"), F.sha2(F.col("value"), 256)), 256))
    per_partition = records.groupBy(digest.alias("digest"), "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_here"), F.max("timestamp").alias("last_here")
    )
    arrivals = Window.partitionBy("digest").orderBy("first_here", "partition")
    ranked = per_partition.withColumns({"arrival": F.row_number().over(arrivals), "first": F.min("first_here").over(arrivals)})
    # The partition of the first arrival holds one record that repeats nothing.
    repeats = F.when(F.col("digest").isNull(), 0).when(F.col("arrival") == 1, F.col("n") - 1).otherwise(F.col("n"))
    delay = F.when(repeats > 0, F.unix_millis("last_here") - F.unix_millis("first"))
    return ranked.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum(repeats).alias("repeated_records"),
        F.max(delay).alias("max_repeat_delay_ms"),
    )


def uncovered_time(windows: DataFrame) -> DataFrame:
    """``gap_start`` and ``gap_end`` of each stretch that no ``[start, end)`` of ``windows`` covers, between the first and the last.

    How far earlier windows reach is found in two steps, so no task sorts all of them: inside
    each day, and over the days' greatest ends, a row a day. Windows that are null or
    empty are left out.
    """
    spans = windows.select(F.col("window.start").alias("start"), F.col("window.end").alias("end")).where("start < end")
    spans = spans.groupBy("start").agg(F.max("end").alias("end")).withColumn("day", utc_date("start"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = spans.groupBy("day").agg(F.max("end").alias("reach"))
    days = days.select("day", F.max("reach").over(before.orderBy("day")).alias("earlier"))
    same_day = F.max("end").over(before.partitionBy("day").orderBy("start"))
    reached = spans.withColumn("reach", same_day).join(days, "day")
    gaps = reached.select(F.greatest("reach", "earlier").alias("gap_start"), F.col("start").alias("gap_end"))
    return gaps.where("gap_start < gap_end")


def daily_sales(events: DataFrame) -> DataFrame:
    """Per UTC day and category, and per day over all of them: visitors, buyers, purchases and revenue.

    Retried copies count once. A first step leaves a row for each user, day and
    category, so the distinct users are counted over few rows. Prices that are
    null or NaN add nothing to the revenue.
    """
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    paid = F.when(bought & ~F.isnan("price"), F.col("price"))
    per_user = (
        drop_retried_copies(events)
        .groupBy(utc_date("event_time").alias("day"), "category", "user_id")
        .agg(F.count_if(bought).alias("purchases"), F.sum(paid).alias("revenue"))
    )
    day, category = F.col("day"), F.col("category")
    return per_user.groupingSets([[day, category], [day]], day, category).agg(
        (F.grouping("category") == 1).alias("all_categories"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
