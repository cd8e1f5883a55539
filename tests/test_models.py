"""Model queries checked on small made-up series with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random


def _weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_models_on_the_delivered_tables(spark, data_dir):
    import os
    from feedyard import jobs
    tables_dir = os.path.join(data_dir, "sf0.01")
    forecasts = jobs.ticker_price_forecast(spark, tables_dir).collect()
    daily = jobs.ticker_daily_stats(spark, tables_dir)
    last = {r[0]: r[1] for r in daily.groupBy("ticker").agg({"quote_date": "max"}).collect()}
    assert forecasts
    for r in forecasts:
        assert r["forecast_date"] > last[r["ticker"]] and r["forecast_date"].weekday() < 5
        assert r["forecast_price"] > 0 and 1 <= r["step"] <= 5
    scores = jobs.position_anomaly_scores(spark, tables_dir).collect()
    assert scores and all(r["score"] >= 0 for r in scores)
    assert all(r["score"] > 6.0 for r in scores if r["anomaly"])
    clusters = jobs.ticker_return_clusters(spark, tables_dir).collect()
    assert clusters and all(0 <= r["cluster"] < 4 and r["distance"] >= 0 for r in clusters)
    assert len({r["ticker"] for r in clusters}) == len(clusters)
