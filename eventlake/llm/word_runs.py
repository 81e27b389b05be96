"""Periodic runs of words in texts: stretches that repeat one block of words over and over.

A run is a stretch whose words equal those one period before, that reaches over at
least two periods and that no neighbouring word extends. Runs are found in two ways:

* Periods under a dozen words: the text is compared with itself, moved by each of them.
* Longer ones, at scales that double: the hashes of the windows of ``scale`` words pick
  some positions of the text, its synchronising set. A position is picked by the words
  of two such windows alone, so equal contexts pick alike, and two picked positions with
  equal contexts propose their distance as a period. Windows inside a run of a much
  shorter period would all be picked; they are left out. A run that starts with such a
  region is proposed where the region breaks off and goes on out of step.

Every proposal is extended word by word, so hashes decide nothing but where to look. The
work grows with the text's length times its logarithm, whatever repeats in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import in_slices
from eventlake.llm.word_arrays import all_words, join_hashes, least_of_next, mix, split_words

_SHORT = 12  # periods under this are found by direct comparison
_LAST = np.uint64(2**64 - 1)
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _shared_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two sequences have in common at their start."""
    size, at, step = min(len(one), len(other)), 0, 32
    while at < size:
        differ = one[at : min(at + step, size)] != other[at : min(at + step, size)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, step * 2
    return size


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) of periods under ``_SHORT``."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(_SHORT, len(words))):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= period]
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)]))
    return np.concatenate(found)


def _synchronising_set(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions where the least hash among the next ``scale + 1`` windows is the first or the last one.

    Windows of a period up to a third of their length don't count.
    """
    inside = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(inside):
        depth = np.zeros(len(windows) + 1, np.int64)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, inside[:, 1] - scale + 1, -1)
        windows = np.where(np.cumsum(depth[:-1]) > 0, _LAST, windows)
    least = least_of_next(windows, scale + 1)
    return np.flatnonzero((least != _LAST) & ((least == windows[:-scale]) | (least == windows[scale:])))


def _equal_contexts(positions: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Pairs (position, period) of equal contexts that lie 6 to 12 times ``scale`` apart."""
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    found, step = [np.empty((0, 2), np.int64)], 1
    while step < len(positions):
        apart = positions[step:] - positions[:-step]
        near = (contexts[step:] == contexts[:-step]) & (apart < 12 * scale)
        if not near.any():
            break
        near &= apart >= 6 * scale
        found.append(np.column_stack([positions[:-step][near], apart[near]]))
        step += 1
    return np.concatenate(found)


def _out_of_step(words: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Pairs (position, period) where a region of a short period breaks off and goes on out of step."""
    long = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 6 * scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    found = []
    for (start, end, period), (after, _, its_period) in zip(long, long[1:]):
        if period != its_period or after > end:
            continue
        block = words[after : after + period]
        for at in start + np.flatnonzero(words[start : start + period] == block[0]):
            if np.array_equal(words[at : at + period], block):
                first = 6 * scale + (after - at - 6 * scale) % period
                found += [(max(start, after - shift), shift) for shift in range(first, 12 * scale, period)]
    return np.array(found, np.int64).reshape(-1, 2)


def _extend(words: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """The runs (start, end, period) that proposed pairs (position, period) lie in."""
    found, last = [], (0, 0, 0)
    for at, period in proposed[np.lexsort((proposed[:, 0], proposed[:, 1]))].tolist():
        if period == last[2] and at + period < last[1]:
            continue
        start = at - _shared_length(words[:at][::-1], words[: at + period][::-1])
        end = at + period + _shared_length(words[at:], words[at + period :])
        last = (start, end, period)
        if end - start >= 2 * period:
            found.append(last)
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, longest: int | None = None, min_length: int = 12) -> np.ndarray:
    """All runs of at least ``min_length`` words, as rows (start, length, period) by start, then period.

    ``words`` are numbers. No run may be longer than ``longest``, by default all words.
    """
    longest = longest or len(words)
    runs, scale = _short_periods(words), 2
    windows = mix(words.astype(np.uint64))
    windows = join_hashes(windows[:-1], windows[1:])
    while 12 * scale <= longest:
        contexts = join_hashes(windows[:-scale], windows[scale:])
        picked = _synchronising_set(windows, scale, runs)
        proposed = [_equal_contexts(picked, contexts[picked], scale), _out_of_step(words, runs, scale)]
        runs = np.concatenate([runs, _extend(words, np.concatenate(proposed))])
        windows, scale = contexts, scale * 2
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    # Multiples of a run's period fit the same stretch: its least period is the one.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return np.column_stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]])


def runs_of_texts(texts: list[str], min_length: int = 12) -> pd.DataFrame:
    """Per text: ``n_words``, its ``runs``, and ``collapsed``, the text with one period of each run."""
    split = split_words(texts)
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    # All texts in one row of numbers, each followed by a number of its own that no run can cross.
    ends = np.cumsum(sizes + 1) - 1
    firsts = ends - sizes
    numbers = np.empty(sizes.sum() + len(sizes), np.int64)
    numbers[ends] = -1 - np.arange(len(ends))
    inside = np.ones(len(numbers), bool)
    inside[ends] = False
    numbers[inside] = pd.factorize(all_words(split))[0]
    runs = find_runs(numbers, int(sizes.max()), min_length)
    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    bounds = np.searchsorted(runs[:, 0], [*firsts, len(numbers)])
    rows = []
    for words, first, a, b in zip(split, firsts, bounds, bounds[1:]):
        if a < b:
            words = [word for word, gone in zip(words, dropped[first:]) if not gone]
        own = [{"start": s - first, "length": length, "period": p} for s, length, p in runs[a:b].tolist()]
        rows.append((own, b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["runs", "collapsed"]).assign(n_words=sizes)[["n_words", "runs", "collapsed"]]


def word_runs(text: Column, min_length: int = 12) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed`` for each text."""

    @F.pandas_udf(f"n_words long, runs {_RUNS}, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for part in in_slices(texts.tolist()):
                yield runs_of_texts(part, min_length)

    return search(F.coalesce(text, F.lit("")))


def find_word_runs(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are what white space parts, compared exactly. A run has ``start`` (the number
    of its first word, from 0), ``length`` (at least ``min_length`` words and two periods)
    and ``period``, the smallest one; runs come by start, then period, and may overlap.
    ``collapsed`` joins the words by one space and leaves out those that any run holds
    after its first period. A null text counts as empty and has no runs. Repeated rows
    each have their row; other columns are left out.
    """
    found = documents.select("doc_id", word_runs(documents["text"], min_length).alias("_runs"))
    return found.select("doc_id", "_runs.n_words", "_runs.runs", "_runs.collapsed")


def longest_run(runs: Column) -> Column:
    """The longest of a text's runs, the first of them at ties; null without runs."""

    def longer(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), longer)
