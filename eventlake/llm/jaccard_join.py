"""Near-duplicate texts, by a chosen-path similarity join on word shingles.

A text is the set of its runs of five words. The join splits the sets again and
again on a token that is sampled from each: sets that share many tokens tend to
sample the same one and stay together, others part. In a small bucket all sets are
compared, first by a sketch of 64 bits; in any bucket, those like its first member need no other comparison to be
in one class with it. Each run splits by other samples, and there are as many runs
as the wanted recall needs. Samples only propose pairs: a pair counts when its exact
Jaccard similarity is high enough.

Texts with equal sets are one member from the start. The links of a text are counted
inside its class, in blocks of bounded size, so all pairs are never listed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.buckets import alike_in_buckets
from eventlake.llm.chunk_table import in_slices
from eventlake.llm.stored import release, stored

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_MAX_DEPTH = 4  # looks at a bucket that stays crowded
_SKETCH_BITS = 64


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLY
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """The sorted 32-bit hashes of a text's runs of lower-case words; a shorter text is one run, an empty one none."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    hashes = _mix(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(first, lengths)], first))
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _BASE + hashes[k : len(hashes) - size + 1 + k]
    return np.unique((_mix(runs) >> np.uint64(32)).astype(np.uint32))


def _samples(path: int) -> np.ndarray:
    """The seeds that sample tokens in a bucket: one, and for a quarter of the buckets two."""
    seeds = _mix(np.array([path, path ^ 0x5BD1E995], np.int64).astype(np.uint64) + np.uint64(1))
    return seeds[: 2 if int(seeds[0]) % 4 == 0 else 1]


def child_paths(path: int, shingles: np.ndarray) -> list[int]:
    """Where a set goes from a bucket: on one or two sampled tokens."""
    return [int(_mix(seed + _mix(shingles ^ seed).min(keepdims=True))[0].astype(np.int64)) for seed in _samples(path)]


def first_buckets(sets: list[np.ndarray], runs: int) -> list[np.ndarray]:
    """Each set's buckets after the first split of every run; an empty set has none."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    full = np.flatnonzero(sizes)
    buckets = [np.empty(0, np.int64)] * len(sets)
    if len(full):
        tokens, starts = np.concatenate(sets).astype(np.uint64), (np.cumsum(sizes) - sizes)[full]
        seeds = np.concatenate([_samples(run) for run in range(runs)])
        # All sets start in the same buckets, so one pass over all tokens serves each seed.
        found = np.stack([_mix(seed + np.minimum.reduceat(_mix(tokens ^ seed), starts)) for seed in seeds], axis=1).astype(np.int64)
        for k, row in zip(full, found):
            buckets[k] = row
    return buckets


def needed_runs(similarity: float, recall: float, max_depth: int) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``, in buckets looked at ``max_depth`` times.

    They are split once before the first look and twice before each other one.
    """
    stay = 1.0
    for _ in range(2 * max_depth - 1):
        both = similarity * stay
        stay = 0.75 * both + 0.25 * (1 - (1 - both) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - stay))


def differing_bits(similarity: float, missed: float = 1e-4) -> int:
    """Bits in which the sketches of sets this similar differ at most, but for a share ``missed`` of them."""
    flip = (1 - similarity) / 2
    within, bits = (1 - flip) ** _SKETCH_BITS, 0
    while within < 1 - missed:
        bits += 1
        within += math.comb(_SKETCH_BITS, bits) * flip**bits * (1 - flip) ** (_SKETCH_BITS - bits)
    return bits


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """64 bits for each set, each taken from its least token in another random order: 0 for an empty set.

    A bit differs between two sets with half the probability that their least tokens do.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    full = np.flatnonzero(sizes)
    found = np.zeros(len(sets), np.uint64)
    if len(full):
        tokens, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
        orders = (_mix(np.arange(1, _SKETCH_BITS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for k, order in enumerate(orders):
            least = np.minimum.reduceat(tokens * order, starts)
            found[full] |= _mix(least.astype(np.uint64) + np.uint64(k)) >> np.uint64(63) << np.uint64(k)
    return found.astype(np.int64)


def _text_sets(documents: DataFrame, runs: int, words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, the number of the text's set, its size and sketch, and the buckets of all runs' first split."""

    @F.pandas_udf("set_id long, size int, sketch long, buckets array<long>")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for part in in_slices(texts.tolist()):
                sets = [shingle_set(text, words) for text in part]
                numbers = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
                found = {"set_id": numbers, "size": list(map(len, sets)), "sketch": sketches(sets), "buckets": first_buckets(sets, runs)}
                parts.append(pd.DataFrame(found))
            yield pd.concat(parts) if parts else pd.DataFrame({"set_id": [], "size": [], "sketch": [], "buckets": []})

    found = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), split(F.coalesce(documents["text"], F.lit(""))).alias("found"))
    rows = found.select("doc_id", "text_hash", "found.*")
    return rows.withColumn("set_id", F.when(F.col("size") > 0, F.col("set_id")))


def _shingles_of(documents: DataFrame, sets: DataFrame, set_ids: DataFrame, words: int) -> DataFrame:
    """A stored table of ``set_id`` and ``shingles`` for the given distinct ids, each made from the first text with that set."""

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, words).tobytes() for text in texts], dtype=object)

    wanted = stored(sets.select("set_id", "row_hash").join(set_ids, "set_id", "left_semi"), "set-rows")
    count = wanted.count()
    texts = documents.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("row_hash"), "text")
    found = texts.join(F.broadcast(wanted) if count <= 1_000_000 else wanted, "row_hash")
    table = stored(found.select("set_id", shingles("text").alias("shingles")), "sets")
    if table.count() > count:  # rows that repeat an id and its text
        repeated, table = table, stored(table.dropDuplicates(["set_id"]), "sets")
        release(repeated)
    release(wanted)
    return table


def _similar(pairs: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """A stored table of the pairs (a, b) of set ids whose exact Jaccard similarity is high enough."""
    pairs = stored(pairs.distinct(), "set-pairs")
    sets = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b"))

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            return shared >= similarity * (len(both) - shared) - 1e-9

        return pd.Series(map(test, left, right), dtype=bool)

    links = stored(pairs.join(one, "a").join(other, "b").where(alike("set_a", "set_b")).select("a", "b"), "set-links")
    release(pairs, sets)
    return links


def similar_sets(sets: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """A stored table with the ``node`` and ``root`` of each set that is similar to another, directly or through others.

    ``sets`` has ``set_id``, ``size``, ``sketch`` and the ``buckets`` of the first split;
    ``shingles_of`` makes a table of the shingles of given ids. Only sets whose sizes
    and sketches allow it are compared. A bucket that stays crowded is split twice more.
    """
    allowed = differing_bits(similarity)

    def may_be_similar(other: str) -> Column:
        sizes = F.least("size", f"{other}_size") >= similarity * F.greatest("size", f"{other}_size") - 1e-6
        return sizes & (F.bit_count(F.col("sketch").bitwiseXOR(F.col(f"{other}_sketch"))) <= allowed)

    @F.pandas_udf("array<long>")
    def onwards(buckets: pd.Series, shingles: pd.Series) -> pd.Series:
        tokens = (np.frombuffer(s, np.uint32).astype(np.uint64) for s in shingles)
        return pd.Series([[end for way in child_paths(b, t) for end in child_paths(way, t)] for b, t in zip(buckets, tokens)])

    def split(crowded: DataFrame) -> DataFrame:
        shingles = shingles_of(crowded.select(F.col("member").alias("set_id")).distinct())
        found = crowded.join(shingles.withColumnRenamed("set_id", "member"), "member")
        rows = stored(found.select("member", "size", "sketch", F.explode(onwards("bucket", "shingles")).alias("bucket")), "buckets")
        release(shingles)
        return rows

    rows = sets.select(F.col("set_id").alias("member"), "size", "sketch", F.explode("buckets").alias("bucket"))
    return alike_in_buckets(
        rows, ["size", "sketch"], may_be_similar, lambda pairs: _similar(pairs, shingles_of, similarity), split, max_depth=_MAX_DEPTH
    )


def _runs_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Consecutive rows with equal keys, also where a batch ends among them."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        for a, b in zip(starts, starts[1:]):
            yield rows.iloc[a:b]
        held = rows.iloc[starts[-1] :] if len(starts) else rows
    if held is not None and len(held):
        yield held


def _shared_tokens(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The number of tokens that each left set shares with each right one."""
    both = np.concatenate(left + right)
    _, token, times = np.unique(both, return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(left) + len(right)), list(map(len, left + right)))
    column = np.cumsum(times > 1) - 1  # tokens of one set only are shared by none
    keep = times[token] > 1
    token, member = column[token[keep]], member[keep]
    order = np.argsort(token, kind="stable")
    token, member = token[order], member[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(token, [first, first + width])
        block = np.zeros((len(left) + len(right), width), np.float32)
        block[member[a:b], token[a:b] - first] = 1
        counts += block[: len(left)] @ block[len(left) :].T
    return counts


def count_links(members: DataFrame, shingles: DataFrame, similarity: float, block: int = 2048, block_tokens: int = 1_000_000) -> DataFrame:
    """Per set, the copies of all other sets of its class that are similar to it.

    ``members`` has ``class``, ``set_id``, ``size`` and ``copies``, and ``shingles`` those
    of each set. A class is cut into blocks of about ``block`` sets or ``block_tokens``
    shingles, whichever are more blocks, and each two blocks meet in one step.
    """
    blocks = F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("size") / block_tokens))
    sizes = members.groupBy("class").agg(blocks.alias("blocks"))
    placed = members.join(sizes, "class").join(shingles, "set_id").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("class", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "set_id", "copies", "shingles")
    keys = ["class", "one", "two"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _runs_of(batches, keys):
            own, copies, ids = tile["own"].to_numpy(), tile["copies"].to_numpy(), tile["set_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint32) for s in tile["shingles"]]
            left, right = np.flatnonzero(own == tile["one"].iat[0]), np.flatnonzero(own == tile["two"].iat[0])
            if not len(left) or not len(right):
                continue
            shared = _shared_tokens([sets[k] for k in left], [sets[k] for k in right])
            size = np.array(list(map(len, sets)))
            linked = shared >= similarity * (size[left][:, None] + size[right] - shared) - 1e-4
            linked &= ids[left][:, None] != ids[right]
            yield pd.DataFrame({"set_id": ids[left], "links": linked @ copies[right]})
            if tile["one"].iat[0] != tile["two"].iat[0]:
                yield pd.DataFrame({"set_id": ids[right], "links": copies[left] @ linked})

    dealt = tiles.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(count, "set_id long, links long").groupBy("set_id").agg(F.sum("links").alias("links"))


def near_duplicates(documents: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``text_hash``, ``class_id``, ``n_links`` and ``is_first``.

    ``class_id`` is the least id among the texts joined by links of at least this
    similarity; ``n_links`` counts the other rows that are that similar to this one,
    exact copies among them. ``is_first`` marks the document with that id (rows that
    repeat its id and text are all marked). A null or empty text has no shingles,
    hence no links and a class of its own; null ids come after all others.
    """
    texts = stored(_text_sets(documents, needed_runs(similarity, recall, _MAX_DEPTH), words), "text-sets")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    alike = [F.first(c).alias(c) for c in ("size", "sketch", "buckets")]
    sets = texts.where("set_id IS NOT NULL").groupBy("set_id").agg(F.count("*").alias("copies"), F.min(order).alias("first"), *alike)
    sets = stored(sets.withColumn("row_hash", F.xxhash64("first.doc_id", "first.text_hash")), "distinct-sets")

    def shingles_of(set_ids: DataFrame) -> DataFrame:
        return _shingles_of(documents, sets, set_ids, words)

    groups = similar_sets(sets, shingles_of, similarity)
    classed = sets.select("set_id", "size", "copies", "first").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = classed.where("root IS NOT NULL").select(F.col("root").alias("class"), "set_id", "size", "copies")
    shingles = shingles_of(groups.select(F.col("node").alias("set_id")))
    links = stored(count_links(members, shingles, similarity), "link-counts")

    classed = classed.withColumn("class", F.coalesce("root", "set_id"))
    named = classed.groupBy("class").agg(F.min("first").alias("head"))
    per_set = classed.join(named, "class").join(links, "set_id", "left")
    per_set = per_set.select("set_id", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    per_set = stored(per_set, "set-classes")
    release(shingles, groups, links, sets)
    found = texts.select("doc_id", "text_hash", "set_id").join(per_set, "set_id", "left")
    alone = F.col("set_id").isNull()
    found = found.select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash")))).alias("is_first"),
    )
    found = stored(found, "near-duplicates")
    release(texts, per_set)
    return found


def keep_one_of_each(documents: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """``documents`` with one document of each class of near duplicates, that with the least id.

    Texts without words all stay. Rows that repeat an id and its text count as one
    document, and stay or go together.
    """
    later = near_duplicates(documents, similarity, words).where(~F.col("is_first"))
    later = later.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = (F.xxhash64(documents["text"]) == later["_hash"]) & documents["doc_id"].eqNullSafe(later["_id"])
    return documents.join(later, same, "left_anti")
