"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows
from feedyard import jobs
from feedyard.oracles import oracle_queries

TABLES = ["position_lines", "client_lines", "book_lines", "security_lines", "country_lines",
          "quote_lines", "ticker_quote_lines", "book_limits"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    tables_dir = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, tables_dir)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(tables_dir, oracle_queries()[name], TABLES)
    assert_same_rows(actual, expected)
