"""Reference-data and approximate queries on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

from feedyard import jobs
from feedyard.plans import positions as P
from feedyard.plans import quotes as Q
from feedyard.plans import reference as R

D1 = dt.date(2018, 3, 7)
CLIENT_SCHEMA = ("business_date date, client_id string, display_name string, parent_client_id string, "
                 "parent_display_name string, country_id string")


def test_duplicate_names_fold_case_blanks_and_width(spark):
    # Made-up client names.
    rows = [(D1, "1", "Acme  Fund ", "1", "", "7"), (D1, "2", "ACME FUND", "2", "", "7"),
            (D1, "3", "Ａｃｍｅ Fund", "3", "", "7"), (D1, "4", "Acmé Fund", "4", "", "7"),
            (D1, "5", "Other", "5", "", "7"), (D1, "CLIENT_ID", "Other", "x", "", "")]
    clients = spark.createDataFrame(rows, CLIENT_SCHEMA)
    got = sorted(tuple(r) for r in R.duplicate_client_names(clients).collect())
    assert got == [("1", "acme fund", 3), ("2", "acme fund", 3), ("3", "acme fund", 3)]


def test_hierarchy_closure_top_broken_and_cycle(spark, workdir):
    rows = [(D1, "T", "", "T", "", ""), (D1, "A", "", "T", "", ""), (D1, "B", "", "A", "", ""),
            (D1, "X", "", "", "", ""), (D1, "Y", "", "X", "", ""), (D1, "Z", "", "404", "", ""),
            (D1, "C1", "", "C2", "", ""), (D1, "C2", "", "C1", "", "")]
    clients = spark.createDataFrame(rows, CLIENT_SCHEMA)
    got = {r["client_id"]: (r["ultimate_parent"], r["depth"], r["status"])
           for r in R.client_hierarchy_closure(clients).collect()}
    assert got["T"] == ("T", 0, "ok")
    assert got["B"] == ("T", 2, "ok")
    assert got["X"] == ("X", 0, "broken")
    assert got["Y"] == ("X", 1, "broken")
    assert got["Z"] == ("Z", 0, "broken")
    assert got["C1"][2] == "cycle" and got["C2"][2] == "cycle"


def test_identity_clusters_match_union_find(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    t = {n: jobs.read_table(spark, tables_dir, n) for n in ("position_lines", "security_lines")}
    sec = R.securities_by_day(t["security_lines"]).select("isin", "cusip", "bloomberg")
    hist = P.position_history(t["position_lines"]).select("isin", "cusip", "bloomberg")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in sec.union(hist).collect():
        ids = [v for v in r if v]
        for v in ids:
            find(v)
        for v in ids[1:]:
            a, b = find(ids[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    expected = sorted((v, min(m), len(m)) for m in members.values() for v in m)
    got = sorted(tuple(r) for r in jobs.security_identity_clusters(spark, tables_dir).collect())
    assert got == expected


def test_approx_distinct_within_five_percent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    hist = P.position_history(jobs.read_table(spark, tables_dir, "position_lines"))
    from pyspark.sql import functions as F
    exact = {(r[0], r[1]): r[2] for r in hist.groupBy("business_date", "book_name")
             .agg(F.countDistinct("isin")).collect()}
    for r in P.approx_distinct_securities_per_book(hist).collect():
        e = exact[(r["business_date"], r["book_name"])]
        assert abs(r["approx_securities"] - e) <= 0.05 * e


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    hist = Q.quote_history(jobs.read_table(spark, tables_dir, "quote_lines"))
    prices = {}
    for r in hist.select("ticker", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in Q.approx_price_quantiles(hist).collect():
        xs = sorted(prices[r["ticker"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_repeatable_and_near_the_fraction(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.1")
    hist = P.position_history(jobs.read_table(spark, tables_dir, "position_lines"))
    a = sorted(r[0] for r in P.sample_positions_by_book(hist, 0.01, seed=3).collect())
    b = sorted(r[0] for r in P.sample_positions_by_book(hist.repartition(5), 0.01, seed=3).collect())
    assert a == b
    n = hist.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
