"""Quote report and single-ticker view rules on small made-up lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedyard.plans import quotes as Q
from feedyard.plans import ticker_files as T


def _quotes(spark, lines):
    return spark.createDataFrame([(i, "q.csv", dt.datetime(2018, 3, 1), i, line)
                                  for i, line in enumerate(lines, 1)],
                                 "line_id bigint, file_name string, delivered_at timestamp, line_no int, line string")


def _q(ticker, price, date="2018-03-01"):
    return ",".join([ticker, date] + ["0"] * 7 + [price])


def test_report_averages_exact_ticker_text_with_run_date(spark):
    lines = _quotes(spark, [_q("AAA", "10"), _q("AAA", "20"), _q("BBB", "5"), _q("AAA ", "1e3"),
                            _q("aaa", " 7.5 ") + ",,"])
    got = sorted(tuple(r) for r in Q.ticker_average_report(lines, "03/07/2018").collect())
    assert got == [("AAA", "03/07/2018", "15.0"), ("AAA ", "03/07/2018", "1000.0"),
                   ("BBB", "03/07/2018", "5.0"), ("aaa", "03/07/2018", "7.5")]


@pytest.mark.parametrize("bad", [_q("AAA", "abc"), _q("AAA", ""), "AAA,2018-03-01,0,0"])
def test_report_fails_on_bad_price_or_short_line(spark, bad):
    lines = _quotes(spark, [_q("AAA", "10"), bad])
    with pytest.raises(Exception):
        Q.ticker_average(lines).collect()


def test_quote_history_skips_bad_rows_and_repeats(spark):
    lines = _quotes(spark, [_q("qzv ", "10.5"), _q("qzv ", "10.5"), _q("QZV", "x"),
                            _q("QZV", "11", "03/02/2018"), _q("QZV", "12", "2018-02-30")])
    got = sorted((r["ticker"], r["quote_date"], r["price"]) for r in Q.quote_history(lines).collect())
    assert got == [("QZV", dt.date(2018, 3, 1), 10.5), ("QZV", dt.date(2018, 3, 2), 11.0)]


def _ticker_lines(spark, lines):
    return spark.createDataFrame([(i, "TCS", "TCS.csv", dt.datetime(2018, 3, 1), i, line)
                                  for i, line in enumerate(lines, 1)],
                                 "line_id bigint, ticker string, file_name string, delivered_at timestamp, "
                                 "line_no int, line string")


def test_ticker_view_and_leading_columns(spark):
    loaded = dt.datetime(2018, 3, 7, 12, 0)
    lines = _ticker_lines(spark, ["2018-03-01,1,2,0.5,1.5,1.25,100", "2018-03-02,1,2,0.5,1.5,1.75,100,,"])
    rows = T.load_ticker_quotes(lines, loaded, view="tcs_quotes").collect()
    assert sorted(tuple(r) for r in rows) == [("TCS", "2018-03-01", 1.25, loaded), ("TCS", "2018-03-02", 1.75, loaded)]
    out = T.query_quotes_sql(spark, "SELECT Ticker, Date, Price, updated_time, 1 AS extra FROM tcs_quotes")
    assert out.columns == ["Ticker", "Date", "Price", "updated_time"]
    with pytest.raises(ValueError):
        T.query_quotes_sql(spark, "SELECT Ticker FROM tcs_quotes")


def test_ticker_view_fails_on_short_line(spark):
    lines = _ticker_lines(spark, ["2018-03-01,1,2,0.5,1.5,1.25,100", "2018-03-02,1,2,,,,"])
    with pytest.raises(Exception):
        T.load_ticker_quotes(lines, view=None).collect()


def test_drawdown_peak_and_trough(spark):
    # Made-up prices: peak 12 on day 2, trough 6 on day 4, recovery after.
    rows = [("T", f"2018-03-0{i}", p, dt.datetime(2018, 3, 7)) for i, p in enumerate([10.0, 12.0, 9.0, 6.0, 11.0], 1)]
    quotes = spark.createDataFrame(rows, "Ticker string, Date string, Price double, updated_time timestamp")
    r = T.single_ticker_drawdown(quotes).collect()[0]
    assert (r["peak_date"], r["trough_date"]) == ("2018-03-02", "2018-03-04")
    assert abs(r["max_drawdown"] - 0.5) < 1e-12


@pytest.mark.parametrize("daily", [False, True])
def test_report_folders_are_written_by_several_tasks(spark, workdir, daily):
    lines = _quotes(spark, [_q(f"T{i}", str(i)) for i in range(40)])
    folder = Q.write_ticker_average_report(lines, "03/07/2018", f"{workdir}/run=", daily=daily)
    files = [name for _, _, names in os.walk(folder) for name in names if name.startswith("part-")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1
