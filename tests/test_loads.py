"""Landing, standardizing and snapshot rules on small delivered files."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import delivery, lines_df
from feedyard import jobs
from feedyard.feeds import BOOKS, CLIENTS, COUNTRIES, POSITION_A_COLUMNS, POSITIONS_A, POSITIONS_B, SECURITIES
from feedyard.plans import landing as L
from feedyard.plans import positions as P
from feedyard.plans import reference as R
from feedyard.sinks.writes import current_version
from feedyard.streaming import quotes as streamed_quotes

D07, D08 = dt.date(2018, 3, 7), dt.date(2018, 3, 8)
HEADER_A = ",".join(POSITION_A_COLUMNS)


def position_line(firm, book="B1", qty="10"):
    fields = ["ISIN", firm, book, "USD", "desc", qty, qty, "1.0", "1.1", "0.1", "0.1", qty, "0", "0",
              "IS1", "CU1", "BB1", "1.0", "", "", "1", "0", "1", "GC", "", "", "1.5", "1", "03/07/2018"]
    return ",".join(fields)


def test_books_binding_keeps_empty_fields_and_quotes(spark, workdir):
    lines = lines_df(spark, delivery(["book_id,book_name,client_id", "1,,", '2,"x,y",z', "4,a,b,extra",
                                      "5, a ,b"])).drop("feed")
    L.standardize_text_day(spark, lines, BOOKS, workdir, "03/07/2018")
    rows = sorted(tuple(r) for r in L.read_snapshot(spark, workdir, "books").collect())
    assert rows == [("1", "", "", "2018", "03", "07"), ("2", '"x', 'y"', "2018", "03", "07"),
                    ("4", "a", "b", "2018", "03", "07"), ("5", " a ", "b", "2018", "03", "07")]


def test_short_book_line_fails_and_keeps_old_snapshot(spark, workdir):
    good = lines_df(spark, delivery(["book_id,book_name,client_id", "1,a,b"])).drop("feed")
    L.standardize_text_day(spark, good, BOOKS, workdir, "03/07/2018")
    bad = lines_df(spark, delivery(["book_id,book_name,client_id", "2,a,b"] + ["9,x,y"] * 50 + ["3,s"],
                                   day=D08)).drop("feed")
    with pytest.raises(Exception):
        L.standardize_text_day(spark, bad, BOOKS, workdir, "03/08/2018")
    assert [tuple(r)[:3] for r in L.read_snapshot(spark, workdir, "books").collect()] == [("1", "a", "b")]


def test_prefix_header_rule_drops_lookalike_ids(spark, workdir):
    lines = lines_df(spark, delivery(["book_id,n,c", "book_id_9,n,c", "7,n,c"])).drop("feed")
    L.standardize_text_day(spark, lines, BOOKS, workdir, "03/07/2018")
    assert [r["book_id"] for r in L.read_snapshot(spark, workdir, "books").collect()] == ["7"]


def test_securities_stamp_day_month_year_in_that_order(spark, workdir):
    line = ",".join(["NAME", "10"] + [""] * 29)
    lines = lines_df(spark, delivery([",".join(SECURITIES.columns), line])).drop("feed")
    L.standardize_text_day(spark, lines, SECURITIES, workdir, "03/07/2018", ("date", "month", "year"))
    snap = L.read_snapshot(spark, workdir, "securities")
    assert snap.columns[-3:] == ["date", "month", "year"]
    assert tuple(snap.collect()[0])[-3:] == ("07", "03", "2018")


def test_exact_header_rule_is_case_sensitive(spark, workdir):
    rows = ["client_id,a,b,c,d", "client_id_9,a,b,c,d", "CLIENT_ID,a,b,c,d", "client_id,a,b,c,d"]
    lines = lines_df(spark, delivery(rows)).drop("feed")
    L.land_day(spark, lines, CLIENTS, workdir, "03/07/2018")
    L.standardize_landed(spark, workdir, CLIENTS, "03/07/2018")
    kept = sorted(r["client_id"] for r in L.read_snapshot(spark, workdir, "clients").collect())
    assert kept == ["CLIENT_ID", "client_id_9"]


def test_rerun_replaces_only_its_day(spark, workdir):
    day7 = delivery([HEADER_A, position_line("1")], day=D07)
    day8 = delivery([HEADER_A, position_line("2"), position_line("3")], day=D08)
    day8_again = delivery([HEADER_A, position_line("4")], day=D08, version=2,
                          arrived=dt.datetime(2018, 3, 9, 9))
    L.land_feed_days(spark, lines_df(spark, day7), POSITIONS_A, workdir)
    L.land_feed_days(spark, lines_df(spark, day8), POSITIONS_A, workdir)
    L.land_feed_days(spark, lines_df(spark, day8, day8_again), POSITIONS_A, workdir)
    got = sorted((r["date"], r["firm_identifier"]) for r in L.read_landing(spark, workdir, POSITIONS_A).collect())
    assert got == [("07", "1"), ("07", "firm_identifier"), ("08", "4"), ("08", "firm_identifier")]
    # Rerunning the same input changes nothing.
    L.land_feed_days(spark, lines_df(spark, day7, day8, day8_again), POSITIONS_A, workdir)
    again = sorted((r["date"], r["firm_identifier"]) for r in L.read_landing(spark, workdir, POSITIONS_A).collect())
    assert again == got


def test_empty_file_empties_the_day(spark, workdir):
    L.land_feed_days(spark, lines_df(spark, delivery([HEADER_A, position_line("1")], day=D08)),
                     POSITIONS_A, workdir)
    empty = spark.createDataFrame([], lines_df(spark, delivery(["x"])).schema)
    L.land_day(spark, empty, POSITIONS_A, workdir, "03/08/2018")
    assert L.read_landing(spark, workdir, POSITIONS_A).where("date = '08'").count() == 0


def test_short_position_line_fails_only_its_day(spark, workdir):
    good = delivery([HEADER_A, position_line("1")], day=D07)
    bad = delivery([HEADER_A, position_line("2"), "ISIN,3,B1"], day=D08)
    with pytest.raises(L.LoadError):
        L.land_feed_days(spark, lines_df(spark, good, bad), POSITIONS_A, workdir)
    dates = {r["date"] for r in L.read_landing(spark, workdir, POSITIONS_A).collect()}
    assert dates == {"07"}


def test_standardize_missing_day_fails_and_keeps_snapshot(spark, workdir):
    L.land_feed_days(spark, lines_df(spark, delivery([HEADER_A, position_line("1")], day=D07)),
                     POSITIONS_A, workdir)
    L.standardize_landed(spark, workdir, POSITIONS_A, "03/07/2018")
    with pytest.raises(Exception):
        L.standardize_landed(spark, workdir, POSITIONS_A, "03/09/2018")
    snap = L.read_snapshot(spark, workdir, "positions_a")
    assert [r["firm_identifier"] for r in snap.collect()] == ["1"]
    assert snap.columns == POSITION_A_COLUMNS


def test_countries_keep_header_and_fail_on_short_line(spark, workdir):
    ok = spark.createDataFrame([("country_id,country_name,isd_code,currency_name,currency_symbol",),
                                ("1,India,+91,Rupee,₹",)], "line string")
    L.load_countries(spark, ok, workdir)
    assert L.read_snapshot(spark, workdir, COUNTRIES.name).count() == 2
    short = spark.createDataFrame([("1,India,+91,Rupee,",)], "line string")
    with pytest.raises(Exception):
        L.load_countries(spark, short, workdir)
    assert L.read_snapshot(spark, workdir, COUNTRIES.name).count() == 2


def test_countries_keep_symbols_byte_for_byte(spark):
    rows = R.countries(spark.createDataFrame([("7,Oroka,+433,Pra Mark,zł",)], "line string")).collect()
    assert tuple(rows[0]) == ("7", "Oroka", "+433", "Pra Mark", "zł")


def test_replacing_a_landing_table_keeps_the_old_one_on_failure(spark, workdir):
    good = ",".join(["x"] * 29)
    first, second, third = (dt.date(2018, 3, d) for d in (6, 7, 8))
    lines = lines_df(spark, delivery([good], day=first, feed="B"), delivery([good, good], day=second, feed="B"))
    assert L.replace_landing(spark, lines, POSITIONS_B, workdir).count() == 3
    short = lines_df(spark, delivery(["a,b"], day=third, feed="B"))  # made up: a line that lost its fields
    for bad in (lines, short):
        with pytest.raises(L.LoadError):
            L.replace_landing(spark, bad, POSITIONS_B, workdir, third)
        assert L.read_landing(spark, current_version(spark, workdir), POSITIONS_B).count() == 3
    assert L.replace_landing(spark, lines, POSITIONS_B, workdir, second).count() == 2


@pytest.mark.parametrize("job", [jobs.standardize_positions_a, jobs.standardize_clients, jobs.standardize_books, jobs.daily_load])
def test_a_day_without_a_delivery_fails(spark, data_dir, job):
    with pytest.raises(Exception):
        job(spark, f"{data_dir}/sf0.001", "01/01/1999").collect()


def test_a_day_without_lines_keeps_the_old_snapshot(spark, workdir):
    L.land_feed_days(spark, lines_df(spark, delivery([HEADER_A, position_line("1")], day=D07)), POSITIONS_A, workdir)
    L.standardize_landed(spark, workdir, POSITIONS_A, "03/07/2018")
    empty = spark.createDataFrame([], lines_df(spark, delivery(["x"])).schema)
    L.land_day(spark, empty, POSITIONS_A, workdir, "03/08/2018")
    with pytest.raises(L.LoadError):
        L.standardize_landed(spark, workdir, POSITIONS_A, "03/08/2018")
    assert L.read_snapshot(spark, workdir, "positions_a").count() == 1


def test_a_short_header_does_not_stop_a_backfill(spark, workdir):
    days = [dt.date(2018, 3, d) for d in (6, 7, 8)]
    books = [delivery(["book_id,book_name" if d == days[1] else "book_id,book_name,client_id", "1,B,7"], day=d) for d in days]
    security = ",".join(["s"] * 31)
    tables = {
        "position_lines": lines_df(spark, *[delivery([position_line("1")], day=d, feed=f) for d in days for f in "AB"]),
        "client_lines": lines_df(spark, *[delivery(["7,N,7,N,1"], day=d) for d in days], drop_feed=True),
        "book_lines": lines_df(spark, *books, drop_feed=True),
        "security_lines": lines_df(spark, *[delivery([security], day=d) for d in days], drop_feed=True)}
    landed = {(r["dataset"], r["date"]) for r in L.backfill(spark, tables, workdir).collect()}
    assert landed == {(f"landing_{f}", d) for f in ("positions_a", "positions_b", "clients") for d in ("06", "07", "08")}


def test_the_run_log_counts_delivered_lines(spark, workdir):
    lines = lines_df(spark, delivery([HEADER_A, position_line("1")], day=D07))
    L.land_lines(spark, lines, POSITIONS_A, workdir)
    L.record_landed_days(spark, lines, workdir, POSITIONS_A, "landing_positions_a")
    assert [(r["input_lines"], r["rows"]) for r in L.read_run_log(spark, workdir).collect()] == [(2, 2)]


def test_an_empty_isin_is_a_security(spark):
    rows = [(D07, "B", isin) for isin in ("a", "b", "", "")]
    history = spark.createDataFrame(rows, "business_date date, book_name string, isin string")
    assert P.approx_distinct_securities_per_book(history).first()["approx_securities"] == 3


def test_no_late_quotes_is_an_empty_table(spark, workdir):
    line = "ABC,2018-03-01,,,,,,,,1.5"
    streamed_quotes.apply_quote_batch(lines_df(spark, delivery([line]), drop_feed=True), 0, workdir)
    assert streamed_quotes.late_quotes(spark, workdir).collect() == []


def test_groups_of_one_micro_batch_meet_the_watermark_of_earlier_ones(spark, workdir):
    # made-up quotes: the second file brings a day 20 days before the first file's
    first = delivery(["ABC,2018-03-21,,,,,,,,1.5"], arrived=dt.datetime(2018, 3, 22), name="a.csv")
    second = delivery(["ABC,2018-03-01,,,,,,,,2.5", "ABC,2018-03-12,,,,,,,,3.5"], arrived=dt.datetime(2018, 3, 23), name="b.csv")
    streamed_quotes.apply_quote_batch(lines_df(spark, first, second, drop_feed=True), 0, workdir)
    assert [r["price"] for r in streamed_quotes.late_quotes(spark, workdir).collect()] == [2.5]
    assert sorted(r["daily_price"] for r in streamed_quotes.daily_quote_stats(spark, workdir).collect()) == [1.5, 3.5]
