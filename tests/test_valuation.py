"""Value at risk, explained value changes and the wide position table, on small made-up positions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from feedyard import jobs


def _line(firm, book, isin, qty, price):
    fields = ["0"] * 29
    fields[1], fields[2], fields[6], fields[14], fields[28] = firm, book, str(qty), isin, "03/07/2018"
    fields[7] = fields[8] = "" if price is None else str(price)
    return ",".join(fields)


def _days(n):
    return [dt.date(2018, 3, 1) + dt.timedelta(days=k) for k in range(n)]


@pytest.mark.parametrize("column,query", [("client_id", jobs.client_exposure), ("client_country", jobs.client_domicile_exposure),
                                          ("risk_country", jobs.country_risk_exposure)])
def test_position_table_adds_up_to_the_exposures(spark, data_dir, column, query):
    tables = f"{data_dir}/sf0.001"
    jobs.position_mart(spark, tables, "mart_under_test")
    sums = spark.sql(f"select business_date, {column}, sum(market_value) v from mart_under_test group by all").collect()
    exposure = query(spark, tables)
    expected = {(r["business_date"], r[1]): r["market_value"] for r in exposure.select("business_date", exposure.columns[1], "market_value").collect()}
    assert len(sums) == len(expected)
    for day, key, value in sums:
        assert expected[day, key] == pytest.approx(value) if value is not None else expected[day, key] is None
