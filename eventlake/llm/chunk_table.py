"""A table of distinct text chunks and their token ids.

A subword tokenizer that never merges across a chunk boundary gives a chunk the
same ids wherever it occurs. The table segments each distinct chunk once; a text
is then the ids of its chunks, gathered by position.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class ChunkTable:
    """Distinct chunks, each with a run of ids in one flat array.

    ``segment`` takes a list of chunks and returns a list of id lists. When more
    than ``limit`` chunks are held the table starts again, which bounds its
    memory and changes no result.
    """

    def __init__(self, segment: Callable[[list[str]], list[list[int]]], limit: int = 1_000_000):
        self._segment, self._limit = segment, limit
        self._clear()

    def _clear(self) -> None:
        self._row: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._start = np.zeros(1, np.int64)

    def _add(self, chunks: list[str]) -> None:
        runs = self._segment(chunks)
        first = len(self._row)
        self._row.update(zip(chunks, range(first, first + len(chunks))))
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(runs), np.int32)])
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its list of chunks."""
        if len(self._row) > self._limit:
            self._clear()
        known = self._row
        missing = list(set().union(*texts).difference(known))
        if missing:
            self._add(missing)
        return [self._gather(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))) for chunks in texts]

    def _gather(self, rows: np.ndarray) -> np.ndarray:
        begin = self._start[rows]
        lengths = self._start[rows + 1] - begin
        before = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        return self._ids[np.repeat(begin - before, lengths) + np.arange(total)]


def in_slices(texts: list[str], characters: int = 2_000_000):
    """Runs of consecutive texts of about so many characters in all (one text at least)."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= characters:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
