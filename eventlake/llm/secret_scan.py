"""Secrets in texts: keyword prefilter, anchored patterns, checksum validation.

An Aho-Corasick automaton finds the keywords of all patterns in one pass. A
pattern runs only at a keyword hit, anchored there, so the rest of the text never
meets a regular expression. Runs of hexadecimal digits have no keyword of their
own; their characters are mapped to one letter first, and a run of that letter is
the keyword. Tokens that carry a checksum count only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_LENGTH = 24
# Prefixes of access tokens whose last 6 characters are the CRC-32 of the 30 before, in base 62.
_CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Hexadecimal digits become "h", every other byte a blank.
_HEX_CLASS = bytes(ord("h") if chr(byte) in "0123456789abcdef" else 32 for byte in range(256))


def base62_checksum(body: str) -> str:
    """The CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for prefix in _CHECKED_PREFIXES:
        found.add_word(prefix, ("checked", len(prefix)))
    found.make_automaton()
    return found


_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return base62_checksum(match[1]) == match[2]


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret, by start and then in the order of ``KINDS``."""
    lower = text.lower()
    if len(lower) != len(text):  # a letter that grows when lowered would move the hits
        lower = text.translate(_TO_LOWER)
    spans, done = [], dict.fromkeys(_PATTERNS, 0)
    for last, (kind, length) in keywords.iter(lower):
        start = last - length + 1
        # A pattern's matches don't overlap: what lies in the last one is passed over.
        if start >= done[kind] and (match := _PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _valid(kind, match):
                spans.append((start, match.end(), kind))
    # One byte for each code point, so that positions stay the same.
    classes, run = text.encode("latin-1", "replace").translate(_HEX_CLASS), b"h" * _HEX_LENGTH
    start = classes.find(run)
    while start >= 0:
        end = _HEX.match(text, start).end()
        spans.append((start, end, "hex"))
        start = classes.find(run, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``secrets``, an array of (start, end, kind) in code points, end exclusive.

    A null text counts as empty and has none. Repeated rows are scanned each on its own.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = _keywords()
        for texts in batches:
            found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t, keywords)] for t in texts]
            yield pd.Series(found, dtype=object)

    return documents.select("doc_id", scan(F.coalesce(documents["text"], F.lit(""))).alias("secrets"))
