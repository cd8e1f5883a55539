"""Builders for small delivered-line tables used by the tests."""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = ("line_id bigint, feed string, file_name string, sender string, business_date date, "
               "version int, delivered_at timestamp, line_no int, line string")

_next_id = [1000]


def delivery(lines, *, day=dt.date(2018, 3, 7), feed="A", sender="S1", version=1,
             arrived=None, name=None):
    """Rows of one delivered file: one tuple per line, in LINE_SCHEMA order."""
    arrived = arrived or dt.datetime.combine(day, dt.time(18, 0))
    name = name or f"{feed}_{day:%Y%m%d}_{sender}_v{version}.csv"
    rows = []
    for i, line in enumerate(lines, start=1):
        _next_id[0] += 1
        rows.append((_next_id[0], feed, name, sender, day, version, arrived, i, line))
    return rows


def lines_df(spark, *deliveries, drop_feed=False):
    rows = [r for d in deliveries for r in d]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    return df.drop("feed") if drop_feed else df
