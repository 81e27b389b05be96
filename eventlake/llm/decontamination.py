"""Finding benchmark passages in training texts.

The windows of ten words of all benchmark items form a set that every task holds.
Each window of a training text is looked up in it by its hash and then compared
word by word. The words under any hit are counted, and documents with hits can be
removed. All of it runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and small letters parts words; other letters belong to them.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """The words of a text with A to Z lowered; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _window_hashes(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, by its first word's position."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, length))))


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``item_id``, ``window`` (its words), ``window_length`` and ``window_hash``, once each.

    An item with fewer words is one window of them all; one without words has none.
    """
    items = benchmark.select("item_id", normalised_words(benchmark["text"]).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    windows = items.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
    return windows.distinct().select("item_id", "window", F.size("window").alias("window_length"), F.xxhash64("window").alias("window_hash"))


def _covered(spans: Column) -> Column:
    """The number of positions under sorted (start, length) spans, which may overlap."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (so_far["total"] + end - F.greatest(so_far["end"], span["start"])).alias("total"))

    return F.aggregate(spans, nothing, add, lambda done: done["total"])


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words under a hit) and ``items``.

    ``items`` are the sorted ids, as text, of the items that share a window with it; the
    windows of items without an id count as hits too.
    The windows are broadcast up to ``broadcast_windows`` of them; beyond that the
    same join shuffles. Null texts have no words. Repeated rows each have their row.
    """
    windows = benchmark_windows(benchmark, length)
    sizes = {row["window_length"]: row["n"] for row in windows.groupBy("window_length").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= broadcast_windows:
        windows = F.broadcast(windows)

    worded = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(documents["text"]).alias("words"))

    def hits(size: int) -> DataFrame:
        # A null in front of the hashes gives each document one row that matches nothing.
        row = F.array(F.lit(None).cast("long")) if size == length else F.array().cast("array<long>")
        hashes = F.concat(row, F.coalesce(_window_hashes(F.col("words"), size), F.array().cast("array<long>")))
        start = F.col("place") - (1 if size == length else 0)
        placed = worded.select("*", F.posexplode(hashes).alias("place", "hash")).withColumn("start", start)
        same = (F.col("hash") == windows["window_hash"]) & (F.slice("words", F.greatest(F.col("start") + 1, F.lit(1)), size) == windows["window"])
        return placed.join(windows, same, "left").where("start < 0 OR window_hash IS NOT NULL").select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            (F.col("start") < 0).alias("is_row"),
            F.when(F.col("window_hash").isNotNull(), F.struct("start", F.lit(size).alias("length"))).alias("span"),
            F.col("item_id").cast("string").alias("item"),
        )

    found = reduce(DataFrame.unionAll, [hits(size) for size in sorted({length, *sizes})])
    per_text = found.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"),
        F.count_if("is_row").alias("copies"),
    )
    return per_text.select(
        "doc_id",
        "text_hash",
        "n_words",
        _covered(F.col("spans")).cast("long").alias("n_hit"),
        "items",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` without the rows whose text shares a window with a benchmark item."""
    found = find_passages(documents, benchmark, length).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = (F.xxhash64(documents["text"]) == found["_hash"]) & documents["doc_id"].eqNullSafe(found["_id"])
    return documents.join(found, same, "left_anti")
