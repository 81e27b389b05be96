"""Spelling variants: words one inserted, deleted or replaced letter apart, traced to their common form.

Each word is a path in two tries, one of the words read forwards and one of the words
read backwards. A node's number is a fingerprint of its path, so every task numbers
alike and no table of nodes is needed. The pair (node before a place, node after it)
then stands for a pattern:

* Skipping the letter at a place gives the pattern of all words that differ there only.
* Skipping none gives the word itself, which meets the words with one letter more.

A pattern holds one word for each letter at most, and the word without it, so a group is
never larger than the alphabet. Its members learn how many others it holds and the most
frequent of them; no pairs are listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import in_slices
from eventlake.llm.stored import stored

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_PRIME, _BASE = 2**61 - 1, 0x1B873593CC9E2D51  # of the nodes' fingerprints
_OTHER = "struct<fewer: long, word: string>"  # sorts by most occurrences, then by word


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    A word is a run of the letters A to Z and U+00C0 to U+00FF, with A to Z lower-cased.
    Each task adds up its texts before the shuffle. Null texts have no words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for texts in in_slices(batch["text"].tolist()):
                # Bytes lower only A to Z.
                found.update(_LETTERS.findall("\n".join(texts).encode("utf-8", "replace").lower().decode()))
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = documents.select("text").where("text IS NOT NULL")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(word: str) -> list[int]:
    """The numbers of the trie nodes on a word's path, the root's first."""
    return list(accumulate(map(ord, word), lambda node, letter: (node * _BASE + letter + 1) % _PRIME, initial=1))


def _trie_nodes(word: Column) -> Column:
    """The forward nodes before each place of a word, and the backward nodes after it."""

    @F.pandas_udf("before array<long>, after array<long>")
    def walk(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"before": words.map(_nodes), "after": words.map(lambda word: _nodes(word[::-1])[::-1])})

    return walk(word)


def _patterns(words: DataFrame) -> DataFrame:
    """Each word's patterns: ``before``, ``after``, and ``skips``, whether a letter is left out between them.

    ``is_first`` marks the first of equal letters in a row: leaving out another of them gives the same word.
    """
    placed = words.withColumn("nodes", _trie_nodes(F.col("word"))).select("word", "n", F.posexplode("nodes.before").alias("at", "before"), F.col("nodes.after").alias("nodes"))
    letter, last = F.substring("word", F.col("at") + 1, F.lit(1)), F.substring("word", F.col("at"), F.lit(1))
    ways = F.array(
        F.struct(F.get("nodes", "at").alias("after"), F.lit(False).alias("skips"), F.lit(True).alias("is_first")),
        F.struct(F.get("nodes", F.col("at") + 1).alias("after"), F.lit(True).alias("skips"), ((F.col("at") == 0) | (letter != last)).alias("is_first")),
    )
    return placed.select("word", "n", "before", F.inline(ways)).where("after IS NOT NULL")


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near ones: ``word``, ``n_near`` and the most frequent of them as ``near``, ``near_n``.

    ``words`` has distinct ``word`` and their ``n``. At ties of ``n`` the first in code-point order is taken.
    """
    member = F.struct((-F.col("n")).alias("fewer"), "word", "skips", "is_first")
    groups = _patterns(words).groupBy("before", "after").agg(F.array_sort(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    groups = groups.select(
        F.filter("all", lambda m: m["skips"]).alias("longer"),
        F.filter("all", lambda m: m["skips"] & m["is_first"]).alias("grown"),
        F.get(F.filter("all", lambda m: ~m["skips"]), F.lit(0)).alias("whole"),
    )

    def other(m: Column) -> Column:
        return F.struct(m["fewer"].alias("fewer"), m["word"].alias("word")).cast(_OTHER)

    def seen(word: Column, count: Column, best: Column) -> Column:
        return F.struct(word.alias("word"), count.cast("long").alias("n_near"), other(best).alias("best"))

    first, second = F.get("longer", F.lit(0)), F.get("longer", F.lit(1))
    replaced = F.transform("longer", lambda m: seen(m["word"], F.size("longer") - 1, F.when(m["word"] == first["word"], second).otherwise(first)))
    deleted = F.transform("grown", lambda m: seen(m["word"], F.lit(1), F.col("whole")))
    inserted = F.array(seen(F.col("whole.word"), F.size("grown"), F.get("grown", F.lit(0))))
    found = F.concat(
        F.when(F.size("longer") > 1, replaced).otherwise(F.slice(replaced, 1, 0)),
        F.when(F.col("whole").isNotNull() & (F.size("grown") > 0), F.concat(deleted, inserted)).otherwise(F.slice(deleted, 1, 0)),
    )
    per_word = groups.select(F.inline(found)).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return per_word.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.fewer")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Every word points further along its way each time, so the steps to go halve.
    Forms at least double in frequency, so no way leads back.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onwards = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ways.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ways = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ways


def spelling_variants(counts: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Each word's frequent near word and the root it leads to.

    ``counts`` has distinct ``word`` and ``n``, as ``count_words`` gives them. Words of
    fewer than ``min_letters`` letters or ``min_count`` occurrences take no part. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``: the form is the most
    frequent near word (the first in code-point order at ties) if it occurs at least
    ``dominance`` times as often as the word, else null; a word without a form is its own
    root. Null words are left out.
    """
    words = stored(counts.select("word", "n").where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = words.join(near_words(words), "word", "left")
    leads = F.col("near_n") >= dominance * F.col("n")
    formed = stored(
        near.select("word", F.when(leads, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("near_n")).alias("form_n")),
        "formed-words",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
