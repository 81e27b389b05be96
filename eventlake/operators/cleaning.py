"""Clean-up views of the layers: replayed rollups collapsed, retried copies removed,
off-spelled categories traced to one canonical name.

Each is one aggregation with map-side combine, so a key that repeats a third of
all rows is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.schemas import EVENT_FIELDS

# Leading and trailing white space, the no-break space U+00A0 included.
_EDGE_SPACE = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"


def canonical_category(category: Column | str = "category") -> Column:
    """The category without edge white space (no-break space included), in lower case."""
    col = F.col(category) if isinstance(category, str) else category
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def collapse_replayed_rollups(silver: DataFrame) -> DataFrame:
    """One row per (window, category): the stored rollup with the most events.

    Replays after a lost checkpoint write a window again, as an exact copy or
    with fewer events; the fullest one is kept (ties go to the greater mean, NaN
    above numbers). ``copies`` counts the stored rows it stands for.

    Rollups with equal counts are merged first, so both steps aggregate plain numbers.
    """
    by_count = silver.groupBy("window", "category", "event_count").agg(
        F.max("avg_price").alias("avg_price"), F.count(F.lit(1)).alias("copies")
    )
    fullness = F.coalesce("event_count", F.lit(-(2**63)))  # a missing count ranks last
    return by_count.groupBy("window", "category").agg(
        F.max("event_count").alias("event_count"),
        F.max_by("avg_price", fullness).alias("avg_price"),
        F.sum("copies").alias("copies"),
    )


def drop_retried_copies(events: DataFrame) -> DataFrame:
    """Events with exact copies (retried deliveries) removed: one row per distinct row."""
    return events.dropDuplicates(list(EVENT_FIELDS))


def category_spellings(events: DataFrame) -> DataFrame:
    """Per category value as sent: its canonical name, its rows and its share of that name.

    Null stays null. ``share`` is the fraction of the canonical name's rows that
    use this spelling.
    """
    counted = events.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated counts: a handful of spellings per name.
    per_name = Window.partitionBy(canonical_category("category"))
    return counted.select(
        "category",
        canonical_category("category").alias("canonical_category"),
        "rows",
        (F.col("rows") / F.sum("rows").over(per_name)).alias("share"),
    )
