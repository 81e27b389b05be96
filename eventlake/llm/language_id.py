"""Language identification with a bitmask filter of character n-grams.

The filter is a Bloom filter cut into bits by language: each slot holds a mask
with one bit per language (in several numbers where there are more than 62), and an
n-gram sets its language's bit in a few slots.
The AND of an n-gram's slots gives all languages that hold it, in one lookup. A
text's n-grams are counted per language; each count is corrected for the hits
that the filter's filled slots give by chance, and the largest one decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import in_slices
from eventlake.llm.stored import stored

UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BITS = 62  # languages in one number of a mask
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def gram_slots(text: str, length: int, slot_bits: int) -> np.ndarray:
    """The filter slots of a text's n-grams, one row per hash function; words are set apart by one space."""
    letters = f" {_NOT_LETTERS.sub(' ', text).strip().lower()} ".ljust(length)
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    grams = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        grams = grams * np.uint64(0x100000001B3) + codes[k : len(codes) - length + 1 + k]
    grams ^= grams >> np.uint64(29)
    return ((grams * _FACTORS[:, None]) >> np.uint64(64 - slot_bits)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """The languages, and the slots' masks: a row for each 62 languages, a column for each slot."""

    languages: tuple[str, ...]
    masks: np.ndarray
    length: int
    slot_bits: int

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        """How many columns of ``masks`` hold each language."""
        return np.array([np.count_nonzero(masks[k // _BITS] >> (k % _BITS) & 1) for k in range(len(self.languages))])

    def chance(self) -> np.ndarray:
        """Per language, how often an n-gram that it lacks passes all slots."""
        return (self._counts(self.masks) / self.masks.shape[1]) ** len(_FACTORS)

    def predict(self, text: str, chance: np.ndarray) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it holds."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        slots = gram_slots(text, self.length, self.slot_bits)
        total = slots.shape[1]
        holders = np.bitwise_and.reduce(self.masks[:, slots], axis=1)
        share = (self._counts(holders) / total - chance) / np.maximum(1 - chance, 1e-9)
        best = int(np.argmax(share))  # at a tie, the first name
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def learn_filter(labelled: DataFrame, length: int = 4, slot_bits: int = 20, sample_rows: int = 20_000, min_rows: int = 3) -> LanguageFilter:
    """Fit the filter to rows of ``text`` and ``lang``.

    At most ``sample_rows`` distinct texts take part, those with the smallest hash; copies
    count once. A slot takes a language's bit when ``min_rows`` of its texts set it (fewer
    when the language has few texts), so stray n-grams in a text stay out. Per language
    and slot one number is kept: at most ``2 ** slot_bits`` masks reach the driver.
    Rows with a null text or language are left out.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(F.xxhash64("text").alias("hash"), "text", "lang")
    # The hashes alone are sorted; the texts are then read where they lie.
    last = known.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    sample = stored(known.where(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash", "lang"]), "language-sample")

    @F.pandas_udf("array<int>")
    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for part in in_slices(texts.tolist(), 1_000_000):
                yield pd.Series([np.unique(gram_slots(t, length, slot_bits)).astype(np.int32) for t in part])

    counts = {row["lang"]: row["n"] for row in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    masks = np.zeros((len(languages) // _BITS + 1, 1 << slot_bits), np.int64)
    if not languages:
        return LanguageFilter(languages, masks, length, slot_bits)
    rows = [(lang, k // _BITS, 1 << (k % _BITS), min(min_rows, 1 + counts[lang] // 10)) for k, lang in enumerate(languages)]
    places = sample.sparkSession.createDataFrame(rows, "lang string, row int, bit long, needed long")
    filled = (
        sample.select("lang", F.explode(slots("text")).alias("slot"))
        .groupBy("lang", "slot")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(places), "lang")  # a row for each language
        .where("n >= needed")
        .groupBy("row", "slot")
        .agg(F.sum("bit").alias("mask"))
        .toPandas()
    )
    masks[filled["row"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64)
    return LanguageFilter(languages, masks, length, slot_bits)


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred`` and ``score``; nothing but the text decides.

    A text that is null or has no letter gives ``und`` and 0.
    """
    # The filter has 2 ** slot_bits masks however many texts it was fitted to.
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        chance = learned.chance()
        for texts in batches:
            yield pd.DataFrame([learned.predict(t, chance) for t in texts], columns=["lang_pred", "score"])

    found = predict(F.coalesce(documents["text"], F.lit(""))).alias("_language")
    return documents.select("doc_id", found).select("doc_id", "_language.lang_pred", "_language.score")
