"""Comparison helpers for Spark results against the brute-force model."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict


def data_root() -> str:
    """Folder holding the stored scales (sf0.001, sf0.01, odd)."""
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _bucket(rows):
    out = defaultdict(list)
    for r in rows:
        exact, floats = _split(r)
        out[exact].append(floats)
    return out


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, expected_rows, cols=None):
    """The DataFrame holds exactly the expected rows (floats compared with a tolerance)."""
    cols = cols or df.columns
    got = _bucket(spark_rows(df, cols))
    want = _bucket([tuple(norm(r[c]) for c in cols) for r in expected_rows])
    problems = []
    for key in set(got) | set(want):
        g = sorted(got.get(key, []))
        w = sorted(want.get(key, []))
        if len(g) != len(w) or not all(
            all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, w)
        ):
            problems.append((key, g[:2], w[:2]))
    assert not problems, f"{len(problems)} differing groups, e.g. {problems[:3]}"
