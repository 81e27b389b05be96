"""Removal of passages that occur more than once in a corpus, word for word.

A passage is any window of ``length`` words whose sequence starts at another place too.
Looking up every window of a corpus would move several times its size, so windows are
looked up at a quarter of the length first, and only those repeated at one length are
extended to twice that length:

1. Of the short windows, a sample that the words alone decide: the one with the least
   hash of all that a full window holds. Copies of a full window have it in common.
2. Windows of half the length, before and after the short ones that are repeated.
3. All full windows around those that are still repeated.

Windows are compared by 64-bit hashes at each length: among 10**12 windows, one in some
10**7 is taken for repeated by chance, if its parts are repeated too. Equal texts are
looked at once, with the number of their copies. Counts are added up before they are
shuffled, and everything else is joined on hashes, so a passage that many documents
share is dealt out like any skewed key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import in_slices
from eventlake.llm.stored import stored
from eventlake.llm.word_arrays import all_words, least_of_next, split_words, window_hashes

_LAST = np.uint64(2**64 - 1)


def _hashed_words(split: list[list[bytes]]) -> np.ndarray:
    return pd.util.hash_array(all_words(split)) if any(split) else np.empty(0, np.uint64)


def _sampled(windows: np.ndarray, room: np.ndarray, count: int) -> np.ndarray:
    """Positions that hold the least of ``count`` consecutive windows, for any such row of them in one text.

    ``room`` says where such a row can start. Equal least windows are all taken.
    """
    if len(windows) < count:
        return np.empty(0, np.int64)
    least = np.where(room[: len(windows) - count + 1], least_of_next(windows, count), 0)
    edge = np.zeros(count - 1, np.uint64)
    # A window is the least of some row if no row that holds it has a greater least one.
    greatest = _LAST - least_of_next(_LAST - np.concatenate([edge, least, edge]), count)
    return np.flatnonzero((greatest == windows) & (greatest > 0))


def _short_windows(text: Column, length: int) -> Column:
    """The sampled short windows of each text: ``at``, hash, and the hashes of the windows of half the length around them."""
    half = (length + 1) // 2
    quarter = (half + 1) // 2

    @F.pandas_udf("at array<int>, short array<long>, before array<long>, after array<long>")
    def sample(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for part in in_slices(texts.tolist()):
                split = split_words(part)
                words = _hashed_words(split)
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                ends = np.cumsum(sizes)
                left = np.repeat(ends, sizes) - np.arange(len(words))  # words from here to the text's end
                windows, halves = window_hashes(words, quarter), np.zeros(len(words), np.uint64)
                if len(words) >= half:
                    found = window_hashes(words, half)
                    halves[: len(found)] = np.where(left[: len(found)] >= half, found, 0)
                at = _sampled(windows, left >= length, length - quarter + 1)
                first = np.repeat(ends - sizes, sizes)[at]
                back = at + quarter - half
                before = np.where(back >= first, halves[back], 0)
                cuts = np.searchsorted(at, ends)[:-1]
                columns = [(at - first).astype(np.int32), *(x.view(np.int64) for x in (windows[at], before, halves[at]))]
                yield pd.DataFrame({name: pd.Series(np.split(x, cuts), dtype=object) for name, x in zip(("at", "short", "before", "after"), columns)})

    return sample(F.coalesce(text, F.lit("")))


def _full_windows(text: Column, at: Column, length: int) -> Column:
    """The places and hashes of all windows of ``length`` words that hold one of the short windows ``at``."""
    reach = length - ((length + 1) // 2 + 1) // 2

    @F.pandas_udf("start array<int>, window array<long>")
    def extend(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        def windows(text: str, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hashes = window_hashes(_hashed_words(split_words([text])), length).view(np.int64)
            near = np.zeros(len(hashes) + reach + 1, np.int32)
            near[np.asarray(at)] = 1  # a start is near if a short window begins in its reach
            near = np.concatenate([[0], np.cumsum(near)])
            starts = np.flatnonzero(near[reach + 1 :][: len(hashes)] > near[: len(hashes)])
            return starts.astype(np.int32), hashes[starts]

        return pd.DataFrame([windows(*row) for row in zip(texts, places)], columns=["start", "window"], dtype=object)

    return extend(text, at)


def _repeated(windows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that occur more than once; equal texts count as often as they occur."""
    return windows.groupBy(key).agg(F.sum("copies").alias("times")).where("times > 1").select(key)


def repeated_starts(documents: DataFrame, length: int = 35) -> DataFrame:
    """Per text with repeated windows: ``text_hash``, and ``starts``, the numbers of the words where they start.

    ``documents`` has ``doc_id``, ``text`` and ``text_hash``. Texts with copies are
    left out: all their windows are repeated.
    """
    copies = documents.groupBy("text_hash").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    sampled = documents.select("text_hash", _short_windows(F.col("text"), length).alias("w"))
    short = sampled.select("text_hash", F.lit(1).alias("copies"), F.inline(F.arrays_zip("w.at", "w.short", "w.before", "w.after")))
    # The repeated hashes are written first: Spark then splits a hash that many texts share in the join.
    short = short.join(stored(_repeated(short, "short"), "short-hashes"), "short", "left_semi")
    short = stored(short.drop("short", "copies").distinct(), "short-windows")

    sides = short.join(copies, "text_hash").select("text_hash", "copies", "first_id", "at", F.explode(F.array("before", "after")).alias("half"))
    half = sides.where("half != 0")
    half = half.join(stored(_repeated(half, "half"), "half-hashes"), "half", "left_semi")
    places = half.groupBy("text_hash", "copies", "first_id").agg(F.collect_set("at").alias("at"))
    places = stored(places, "half-windows").withColumnRenamed("text_hash", "its_hash")

    same = (documents["text_hash"] == places["its_hash"]) & documents["doc_id"].eqNullSafe(places["first_id"])
    extended = documents.join(places, same).select("text_hash", "copies", _full_windows(F.col("text"), F.col("at"), length).alias("w"))
    full = extended.select("text_hash", "copies", F.inline(F.arrays_zip("w.start", "w.window")))
    single = full.where("copies = 1").join(_repeated(full, "window"), "window", "left_semi")
    return single.groupBy("text_hash").agg(F.collect_set("start").alias("starts"))


def _cut(text: Column, starts: Column, copied: Column, length: int) -> Column:
    """``n_words``, ``n_removed`` and ``kept``, the words outside the windows at ``starts``, joined by one space.

    Of a ``copied`` text of ``length`` words or more, nothing stays.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for text, at, is_copied in zip(*batch):
                words = text.encode("utf-8", "replace").split()
                n_words = len(words)
                if is_copied and n_words >= length:
                    words = []
                elif at is not None and len(at):
                    depth = np.zeros(n_words + 1, np.int64)
                    depth[at] += 1
                    depth[np.asarray(at) + length] -= 1
                    words = [word for word, inside in zip(words, np.cumsum(depth)) if not inside]
                rows.append((n_words, n_words - len(words), b" ".join(words).decode()))
                size += len(text)
                if size > 4_000_000:
                    yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(F.coalesce(text, F.lit("")), starts, copied)


def cut_repeated_passages(documents: DataFrame, length: int = 35) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` joins by one space the words that no repeated window covers. Words are what
    white space parts, compared exactly. All occurrences go, the first one too, also
    those inside one text; windows are judged on the texts as given. A null text counts
    as empty. Repeated rows count as copies of each other and each have their row; other
    columns are left out.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    starts = repeated_starts(texts, length)
    copied = texts.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1").select("text_hash", F.lit(True).alias("copied"))
    found = starts.join(copied, "text_hash", "full").withColumnRenamed("text_hash", "its_hash")
    joined = texts.join(found, texts["text_hash"] == found["its_hash"], "left")
    cut = _cut(F.col("text"), F.col("starts"), F.coalesce("copied", F.lit(False)), length)
    return joined.select("doc_id", cut.alias("_cut")).select("doc_id", "_cut.n_words", "_cut.n_removed", "_cut.kept")
