"""Groups of alike members, found by comparing those that share a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.components import join_groups
from eventlake.llm.stored import release, stored

_GUIDES = 8  # members of a large group that a member outside of it meets before all others


def _with_pivot(rows: DataFrame, measures: list[str]) -> DataFrame:
    """The rows of buckets with two members or more, each with the bucket's least member, the ``pivot``."""
    # One shuffle deals the rows and finds the pivots; most buckets have one member and end here.
    by_member = Window.partitionBy("bucket").orderBy("member")
    so_far = by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = [F.first(c).over(so_far).alias(f"pivot_{c}") for c in measures]
    found = rows.select("*", F.first("member").over(so_far).alias("pivot"), *first, F.lead("member").over(by_member).alias("following"))
    return found.where("member != pivot OR following != pivot").drop("following")


def _placed(met: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows with the group of the member, ``part``, and that of its bucket's pivot, ``main``."""
    own = parts.select(F.col("node").alias("member"), F.col("root").alias("own"))
    main = parts.select(F.col("node").alias("pivot"), F.col("root").alias("of_pivot"))
    placed = met.drop("part", "main").join(own, "member", "left").join(main, "pivot", "left")
    return placed.withColumns({"part": F.coalesce("own", "member"), "main": F.coalesce("of_pivot", "pivot")}).drop("own", "of_pivot")


def _guides(placed: DataFrame, measures: list[str]) -> DataFrame:
    """Up to ``_GUIDES`` members of each group that has many in a bucket, spread by their hash."""
    lane = F.pmod(F.xxhash64("member"), F.lit(_GUIDES)).alias("lane")
    one = F.min(F.struct("member", *measures)).alias("guide")
    return placed.groupBy("bucket", F.col("part").alias("other_part"), lane).agg(one, F.count("*").alias("n")).where("n >= 4").select(
        "bucket", "other_part", *(F.col(f"guide.{c}").alias(f"other_{c}") for c in ("member", *measures))
    )


def alike_in_buckets(
    rows: DataFrame,
    measures: list[str],
    may_be_alike: Callable[[str], Column],
    links_of: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
    small: int = 50,
    max_depth: int = 4,
) -> DataFrame:
    """A stored table with the ``node`` and ``root`` of each member that is like another, directly or through others.

    ``rows`` has ``member``, its ``measures`` and ``bucket``. ``may_be_alike(other)`` tells
    from the measures, and those named ``<other>_<measure>``, whether a pair is worth
    comparing; ``links_of`` makes a stored table of the pairs (a, b) that are alike.

    In each bucket every member is compared with one of them, the pivot. Those that
    no link joins with it then meet a few members of each large group, as they are
    mostly like some of them. What still stands outside meets all others that it is not
    joined with. A bucket with more than ``small`` members outside is dealt to other
    buckets by ``split`` instead, ``max_depth`` times at most; what is left then is
    compared as it is.
    """
    parts, before = None, []
    for depth in range(1, max_depth + 1):
        met = stored(_with_pivot(rows, measures), "shared-buckets")
        release(*before)
        to_pivot = met.where("member != pivot").where(may_be_alike("pivot")).select(F.col("pivot").alias("a"), F.col("member").alias("b"))
        parts = join_groups(parts, links_of(to_pivot))
        placed = stored(_placed(met.drop(*(f"pivot_{c}" for c in measures)), parts), "bucket-parts")
        release(met)

        def outside_with(others: DataFrame, placed: DataFrame) -> DataFrame:
            pairs = placed.where("part != main").join(others, "bucket").where("part != other_part").where(may_be_alike("other"))
            return pairs.select(F.least("member", "other_member").alias("a"), F.greatest("member", "other_member").alias("b"))

        guided = stored(outside_with(_guides(placed, measures), placed).distinct(), "guided-pairs")
        if not guided.isEmpty():
            parts = join_groups(parts, links_of(guided))
            met, placed = placed, stored(_placed(placed, parts), "bucket-parts")
            release(met)
        release(guided)

        crowded = placed.where("part != main").groupBy("bucket").agg(F.count("*").alias("n"))
        crowded = stored(crowded.where(F.col("n") > (small if depth < max_depth else 2**62)).select("bucket"), "crowded-buckets")
        others = placed.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("member", *measures, "part")))
        parts = join_groups(parts, links_of(outside_with(others, placed.join(crowded, "bucket", "left_anti"))))
        if crowded.isEmpty():
            release(placed, crowded)
            break
        again = stored(placed.join(crowded, "bucket", "left_semi").drop("pivot", "part", "main"), "split-buckets")
        release(placed, crowded)
        rows = split(again)
        before = [rows]
        release(again)
    return parts
