"""Small helpers shared by the tests."""

from __future__ import annotations


def rows(df, sort: bool = True):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r)) if sort else out
