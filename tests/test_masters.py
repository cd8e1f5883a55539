"""Stored masters: merging day by day equals one pass, and merging a day again changes nothing."""

from __future__ import annotations

import datetime as dt

from feedyard.plans import masters as M
from feedyard.plans import reference as R
from feedyard.sinks.writes import current_version, write_snapshot

DAYS = [dt.date(2018, 3, d) for d in (5, 6, 7, 8)]
# key, value on each day; None: absent
VALUES = {"same": "aaaa", "changed": "aabb", "gone": "aa..", "back": "a.aa", "late": "...a", "once": ".a.."}
SCHEMA = "business_date date, k string, v string"


def _rows(spark, days):
    return spark.createDataFrame([(d, k, v[DAYS.index(d)]) for d in days for k, v in VALUES.items()
                                  if v[DAYS.index(d)] != "."], SCHEMA)


def _stored(spark, path):
    return {tuple(r) for r in spark.read.parquet(current_version(spark, path)).collect()}


def test_daily_upserts_equal_one_pass(spark, workdir):
    M.merge_master(spark, f"{workdir}/once", _rows(spark, DAYS), "k", ["v"])
    for day in DAYS:
        M.merge_master(spark, f"{workdir}/daily", _rows(spark, [day]), "k", ["v"])
    daily = _stored(spark, f"{workdir}/daily")
    assert daily == _stored(spark, f"{workdir}/once")
    assert ("back", "a", DAYS[0], DAYS[3]) in daily and ("once", "a", DAYS[1], DAYS[1]) in daily
    M.merge_master(spark, f"{workdir}/daily", _rows(spark, [DAYS[3]]), "k", ["v"])
    assert _stored(spark, f"{workdir}/daily") == daily


def test_daily_intervals_equal_one_pass(spark, workdir):
    rows = _rows(spark, DAYS)
    expected = {tuple(r) for r in R.validity_intervals(rows, "k", ["v"], rows).collect()}
    first, path = _rows(spark, DAYS[:1]), f"{workdir}/intervals"
    write_snapshot(R.validity_intervals(first, "k", ["v"], first), path)
    for day in [*DAYS[1:], DAYS[3]]:  # the last day twice
        M.merge_validity_day(spark, path, _rows(spark, [day]), "k", ["v"], day)
    assert _stored(spark, path) == expected


def test_blank_identifiers_match_nothing(spark):
    day = DAYS[0]
    ids = "business_date date, isin string, cusip string, bloomberg string"
    rows = spark.createDataFrame([(day, "", "", ""), (day, "", "", ""), (day, "", "C", ""), (day, "I", "C", "B"), (day, "?", "", "B")], ids)
    securities = spark.createDataFrame([(day, "", "", "B", "3", "n", "A", "03/07/2020"), (day, "I", "", "", "1", "n", "A", ""),
                                        (day, "", "C", "", "2", "n", "A", "")],
                                       ids + ", sdr_id string, issuer_name string, s_p_lt_rating string, coupon_maturity_date string")
    found = sorted((r["matched_by"] or "", r["sdr_id"] or "") for r in R.enrich_positions(rows, securities).collect())
    assert found == [("", ""), ("", ""), ("bloomberg", "3"), ("cusip", "2"), ("isin", "1")]
