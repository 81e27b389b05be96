"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line is normalised to its lower-case words. Equal lines meet by their hash. For
near ones, the distinct words of each line are put in one order that all lines share,
long words first, as they are rarer. Lines alike have most words in common, so they
nearly always share two of their first five: each pair of these is a bucket, and
lines that share one are compared by edit distance. Lines that are alike, directly
or through others, form a group, and one occurrence of a group stays: the first in
the document with the least id. Everything runs as Spark expressions.

In a bucket all lines are compared with one of them. Only lines that no link joins
with it, in this bucket or another, meet the others, and only those that are not in one
group with them yet. A bucket of many variants of one line thus costs one comparison
for each, not one per pair. A bucket with many lines outside the group of that one is
split by further words first. Lines whose lengths differ too much are not compared.

Lines with up to a fifth of their words changed are found nearly always. Scattered
typos leave few words whole: with one letter in ten changed, a line of 30 words is
found about every second time.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.buckets import alike_in_buckets
from eventlake.llm.stored import keep_ids, release, stored

_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}\n]+"
# All these scripts lie above U+0E00, which is quicker to tell than the script of a letter.
_UNSPACED = r"(?=[\x{0E00}-\x{10FFFF}])([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)(?=[\p{L}\p{N}])"
_FIRST = 5  # words of a line whose pairs are its buckets


def _words(line: str) -> Column:
    """The words of a normalised line; in scripts without spaces, each character is one."""
    spaced = F.when(F.col(line).rlike(r"[\x{0E00}-\x{10FFFF}]"), F.regexp_replace(line, _UNSPACED, "$1 ")).otherwise(F.col(line))
    return F.split(spaced, " ")


def _ordered_words(words: Column) -> Column:
    """The distinct words as numbers in the order that all lines share, long words first, and 0 as an end."""

    def number(word: Column) -> Column:
        shortness = F.lit(16) - F.least(F.length(word), F.lit(15))
        return F.shiftleft(shortness.cast("long"), 58).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 6))

    return F.concat(F.sort_array(F.array_distinct(F.transform(words, number))), F.array(F.lit(0).cast("long")))


def _first_buckets(first: str) -> Column:
    """Per pair of a line's first words: the ``bucket``, and ``at``, the place of its last word."""
    pairs = [
        F.when(F.size(first) > b, F.struct(F.xxhash64(F.get(first, F.lit(a)), F.get(first, F.lit(b))).alias("bucket"), F.lit(b).alias("at")))
        for a, b in combinations(range(_FIRST), 2)
    ]
    return F.array_compact(F.array(*pairs))


def _next_buckets(ordered: str) -> Column:
    """Where a line goes from a bucket: on its next word and the one after; at its end it stays."""
    ways = [
        F.when(F.size(ordered) > F.col("at") + k, F.struct(F.xxhash64("bucket", F.get(ordered, F.col("at") + k)).alias("bucket"), (F.col("at") + k).alias("at")))
        for k in (1, 2)
    ]
    onwards = F.array_compact(F.array(*ways))
    return F.when(F.size(onwards) > 0, onwards).otherwise(F.array(F.struct("bucket", "at")))


def corpus_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Each line with words: its document, place, normalised text, hash, number of words and first words.

    Lines under ``min_words`` words have no first words. Characters of scripts without
    spaces are shorter than words, so a line also needs the length of that many
    one-letter words with spaces between them.
    """
    normalised = F.split(F.regexp_replace(F.lower("text"), _BETWEEN_WORDS, " "), "\n")
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(normalised).alias("place", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line != ''").withColumn("words", _words("line"))
    long_enough = (F.size("words") >= min_words) & (F.length("line") >= 2 * min_words - 1)
    first = F.when(long_enough, F.slice(_ordered_words(F.col("words")), 1, _FIRST))
    return lines.select("doc_id", "text_hash", "place", "line", F.xxhash64("line").alias("line_hash"), F.size("words").alias("n_words"), first.alias("first"))


def _one_letter_each(words: Column) -> Column:
    """A text with one letter for each word, by its hash, so that an edit distance of these texts counts words."""
    letters = F.transform(words, lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(0x4000)) + F.lit(0x4000)))
    return F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE")


def _differing(one: Column, other: Column, similarity: float) -> Column:
    """The edits that leave texts of these lengths alike, at most."""
    return F.floor((1 - similarity) * F.greatest(one, other) + 1e-9).cast("int")


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of line hashes whose texts have at least this edit similarity, in words or in letters.

    The cost of an edit distance grows with the square of the length, so words are
    compared first, and letters only where too many words differ.
    """
    pairs = stored(pairs.distinct(), "line-pairs")
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct(), "paired-lines")
    texts = keep_ids(lines.select("line_hash", "line"), "line_hash", members).dropDuplicates(["line_hash"])
    texts = stored(texts.withColumn("words", _one_letter_each(_words("line"))), "paired-texts")
    one = texts.select(F.col("line_hash").alias("a"), F.col("line").alias("line_a"), F.col("words").alias("words_a"))
    other = texts.select(F.col("line_hash").alias("b"), F.col("line").alias("line_b"), F.col("words").alias("words_b"))

    def near(kind: str) -> Column:
        one, other = F.length(f"{kind}_a"), F.length(f"{kind}_b")
        allowed = _differing(one, other, similarity)
        within = F.call_function("levenshtein", F.col(f"{kind}_a"), F.col(f"{kind}_b"), allowed) >= 0
        return (F.abs(one - other) <= allowed) & within

    met = pairs.join(one, "a").join(other, "b")
    links = stored(met.where(near("words") | near("line")).select("a", "b"), "line-links")
    release(pairs, members, texts)
    return links


def near_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """A stored table with the ``node`` and ``root`` of each distinct line that is like another, directly or through others."""
    sizes = ["n_words", "n_letters"]

    def may_be_alike(other: str) -> Column:
        """Each edit changes a length by one at most."""
        near = [F.abs(F.col(n) - F.col(f"{other}_{n}")) <= _differing(F.col(n), F.col(f"{other}_{n}"), similarity) for n in sizes]
        return near[0] | near[1]

    def split(crowded: DataFrame) -> DataFrame:
        members = stored(crowded.select(F.col("member").alias("line_hash")).distinct(), "crowded-members")
        texts = keep_ids(lines.select("line_hash", "line"), "line_hash", members).dropDuplicates(["line_hash"])
        ordered = texts.select(F.col("line_hash").alias("member"), _ordered_words(_words("line")).alias("ordered"))
        rows = stored(crowded.join(ordered, "member").select("member", *sizes, F.inline(_next_buckets("ordered"))), "line-buckets")
        release(members)
        return rows

    distinct = lines.where("first IS NOT NULL").select(F.col("line_hash").alias("member"), "n_words", F.length("line").alias("n_letters"), "first")
    rows = distinct.dropDuplicates(["member"]).select("member", *sizes, F.inline(_first_buckets("first")))
    return alike_in_buckets(rows, sizes, may_be_alike, lambda pairs: _alike(pairs, lines, similarity), split)


def repeated_lines(documents: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """Per text with lines to remove: ``doc_id``, ``text_hash`` and ``dropped``, the places of those lines.

    Lines under ``min_words`` words repeat only where they are equal: they are too short
    to be called near copies. Lines without letters and digits stay.
    Rows that share an id count as one document, each keeping its own first line of
    a group; a null id comes after all others.
    """
    lines = stored(corpus_lines(documents, min_words), "lines")
    distinct = lines.groupBy("line_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = near_lines(lines, similarity)
    grouped = distinct.join(groups, F.col("line_hash") == F.col("node"), "left").select(
        "line_hash", F.coalesce("root", "line_hash").alias("line_group"), "first_id", "n"
    )
    repeated = grouped.groupBy("line_group").agg(F.min("first_id").alias("keeper"), F.sum("n").alias("n")).where("n > 1").drop("n")
    found = lines.select("doc_id", "text_hash", "place", "line_hash").join(
        grouped.join(repeated, "line_group").select("line_hash", "line_group", "keeper"), "line_hash"
    )
    stays = F.when(F.col("doc_id").eqNullSafe(F.col("keeper")), F.array_min("places"))
    per_group = found.groupBy("doc_id", "text_hash", "line_group", "keeper").agg(F.collect_set("place").alias("places"))
    dropped = per_group.select("doc_id", "text_hash", F.filter("places", lambda place: ~place.eqNullSafe(stays)).alias("places"))
    per_text = dropped.where(F.size("places") > 0).groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("places")).alias("dropped"))
    found = stored(per_text, "dropped-lines")
    release(lines, groups)
    return found


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """``documents`` with the repeated lines cut out of their texts; every row and column stays.

    A null text stays null, and a text all of whose lines are repeats becomes empty.
    """
    found = repeated_lines(documents, similarity, min_words)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    same = (F.xxhash64(documents["text"]) == found["_hash"]) & documents["doc_id"].eqNullSafe(found["_id"])
    lines = F.split(documents["text"], "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["_dropped"])
    # The outer transform has one element, all lines: so the text is split once, not for each line.
    kept = F.transform(F.array(lines), lambda every: F.array_join(F.transform(places, lambda k: F.get(every, k)), "\n"))
    text = F.when(found["_dropped"].isNull(), documents["text"]).otherwise(F.get(kept, F.lit(0)))
    return documents.join(found, same, "left").select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])
