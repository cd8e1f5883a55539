"""Laws the loads must keep, on the smallest tables and on hand-made deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import delivery, lines_df
from feedyard import jobs
from feedyard.feeds import POSITION_A_COLUMNS, POSITIONS_A
from feedyard.plans import landing as L
from feedyard.sources.deliveries import latest_lines, read_table

HEADER_A = ",".join(POSITION_A_COLUMNS)


def _line(firm):
    return ",".join(["ISIN", firm] + ["x"] * 27)


def test_reland_in_arrival_order_equals_one_landing_of_latest(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in jobs.reland_corrected_days(spark, tables_dir).collect())
    latest = latest_lines(read_table(spark, tables_dir, "position_lines"))
    expected = latest.groupBy("feed", "business_date").agg(
        F.max("version").cast("int").alias("version"), F.count(F.lit(1)).alias("rows"))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_late_older_version_does_not_replace_newer(spark, workdir):
    day = dt.date(2018, 3, 7)
    v2 = delivery([HEADER_A, _line("new")], day=day, version=2, arrived=dt.datetime(2018, 3, 8, 9))
    v1_late = delivery([HEADER_A, _line("old"), _line("old2")], day=day, version=1,
                       arrived=dt.datetime(2018, 3, 9, 9))
    out = L.reland_in_arrival_order(spark, lines_df(spark, v2, v1_late), workdir).collect()
    assert [(r["version"], r["rows"]) for r in out] == [(2, 2)]
    identifiers = {r["firm_identifier"] for r in L.read_landing(spark, workdir, POSITIONS_A).collect()}
    assert identifiers == {"firm_identifier", "new"}


def test_each_file_is_landed_once_however_many_senders_share_a_day(spark, workdir, monkeypatch):
    files = [delivery([HEADER_A, _line(f"{i}")], sender=f"S{i}", arrived=dt.datetime(2018, 3, 7, 10 + i)) for i in range(5)]
    files.append(delivery([HEADER_A, _line("new"), _line("new2")], sender="S0", version=2, arrived=dt.datetime(2018, 3, 8, 9)))
    landed, land = [], L.land_lines
    monkeypatch.setattr(L, "land_lines", lambda *args, **kw: landed.append(land(*args, **kw).input_lines))
    out = L.reland_in_arrival_order(spark, lines_df(spark, *files), workdir).collect()
    assert [(r["version"], r["rows"]) for r in out] == [(2, 11)]
    assert sum(landed) == sum(map(len, files))


def test_a_table_landed_by_whole_days_is_not_mixed_with_senders(spark, workdir):
    lines = lines_df(spark, delivery([HEADER_A, _line("1")]))
    L.land_lines(spark, lines, POSITIONS_A, workdir)
    with pytest.raises(L.LoadError):
        L.land_lines(spark, lines, POSITIONS_A, workdir, by_sender=True)
    assert L.read_landing(spark, workdir, POSITIONS_A).count() == 2


def test_landed_rows_equal_input_lines(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    landed = jobs.land_positions_a(spark, tables_dir).count()
    lines = latest_lines(read_table(spark, tables_dir, "position_lines").where("feed = 'A'")).count()
    assert landed == lines


def test_daily_load_restart_equals_clean_run(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    clean = sorted(tuple(r) for r in jobs.daily_load(spark, tables_dir).collect())
    restarted = sorted(tuple(r) for r in jobs.daily_load_restart(spark, tables_dir, stopped_after=3).collect())
    assert clean == restarted


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    from feedyard.plans import positions as P
    lines = read_table(spark, tables_dir, "position_lines")
    one = sorted(tuple(r) for r in P.book_exposure_daily(P.position_history(lines.repartition(1))).collect())
    many = sorted(tuple(r) for r in P.book_exposure_daily(P.position_history(lines.repartition(13))).collect())
    assert [r[:4] for r in one] == [r[:4] for r in many]


def test_landing_records_input_lines_per_day(spark, data_dir, workdir):
    from feedyard.feeds import POSITIONS_B
    tables_dir = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, tables_dir, "position_lines")
    L.land_feed_days(spark, lines, POSITIONS_B, workdir)
    L.record_landed_days(spark, L.feed_lines(lines, POSITIONS_B), workdir, POSITIONS_B, "landing_positions_b")
    log = {r["run_date"]: r["input_lines"] for r in L.read_run_log(spark, workdir).collect()}
    per_day = {r[0]: r[1] for r in latest_lines(lines.where("feed = 'B'")).groupBy("business_date").count().collect()}
    assert log == per_day


def test_securities_snapshot_records_input_lines(spark, data_dir):
    from feedyard.session import new_run_dir
    tables_dir = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, tables_dir, "security_lines")
    day = L.latest_business_date(lines)
    root = new_run_dir(spark, "tests")
    from feedyard.feeds import SECURITIES
    res = L.standardize_text_day(spark, L.day_text_lines(lines, SECURITIES, day), SECURITIES, root, day,
                                 ("date", "month", "year"))
    L.log_snapshot_run(spark, root, res, day)
    logged = L.read_run_log(spark, root).collect()[0]
    expected = latest_lines(lines.where(F.col("business_date") == day)).count()
    assert (logged["input_lines"], logged["rows"]) == (expected, L.read_snapshot(spark, root, "securities").count())


def test_reland_law_holds_for_hourly_arrival_windows(spark, data_dir, workdir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, tables_dir, "position_lines")
    got = sorted(tuple(r) for r in L.reland_in_arrival_order(spark, lines, workdir, "hour").collect())
    expected = latest_lines(lines).groupBy("feed", "business_date").agg(
        F.max("version").cast("int").alias("version"), F.count(F.lit(1)).alias("rows"))
    assert got == sorted(tuple(r) for r in expected.collect())
