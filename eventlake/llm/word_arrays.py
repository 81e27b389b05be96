"""Texts as arrays of numbers: words, hashes of their windows, and least values nearby."""

from __future__ import annotations

from itertools import chain

import numpy as np


def split_words(texts: list[str]) -> list[list[bytes]]:
    """The words of each text, in UTF-8; space, tab and line breaks (U+0009 to U+000D) part them."""
    return [text.encode("utf-8", "replace").split() for text in texts]


def all_words(split: list[list[bytes]]) -> np.ndarray:
    """The words of all texts in one array of objects."""
    words = np.empty(sum(map(len, split)), object)
    words[:] = list(chain.from_iterable(split))
    return words


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of windows made of two parts, given by theirs."""
    return mix(mix(left) * np.uint64(3) + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of ``length`` words, made of two halves that may share a word."""
    if length == 1:
        return words
    half = (length + 1) // 2
    parts = window_hashes(words, half)
    return join_hashes(parts[: len(parts) - (length - half)], parts[length - half :])


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """For each position with so many values from there on, the least of them."""
    least, width = values, 1
    while width * 2 <= count:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    size = max(0, len(values) - count + 1)
    return np.minimum(least[:size], least[count - width :][:size])
