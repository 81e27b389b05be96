"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def norm(value, exact=False):
    """A hashable, comparable form of a collected value (rows become tuples).

    Doubles are compared at 6 decimal places unless ``exact``.
    """
    if hasattr(value, "asDict") or isinstance(value, (tuple, list)):
        return tuple(norm(v, exact) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, exact) for v in value.values())
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value if exact else round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def multiset(rows, exact=False) -> Counter:
    return Counter(norm(r, exact) for r in rows)


def assert_same_rows(actual, expected, exact=False):
    a, e = multiset(actual, exact), multiset(expected, exact)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
