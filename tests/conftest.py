"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from feedyard.session import build_session
    yield build_session("local[4]", 4, app_name="feedyard-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(spark):
    from feedyard.session import new_run_dir
    return new_run_dir(spark, "tests")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected):
    """Compare two lists of tuples as multisets, floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and _close(float(x), float(y)) or x == y, (ra, re_)
            else:
                assert x == y, (ra, re_)


def duck_rows(tables_dir, sql, names):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
