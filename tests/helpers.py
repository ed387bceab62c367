"""Row comparison helpers for tests."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset), for order-free comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def as_list(rows) -> list:
    return [tuple(norm(x) for x in r) for r in rows]
