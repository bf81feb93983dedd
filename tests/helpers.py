"""Shared helpers for tests: compare DataFrames as multisets of rows."""

from collections import Counter


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def assert_same_rows(actual, expected, cols=None):
    cols = cols or expected.columns
    a, e = rows(actual, cols), rows(expected, cols)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
