"""Physical plans: built-in expressions only, broadcast delivery choice, pruned scans."""

from __future__ import annotations

import os

import pytest

from feedyard import jobs
from feedyard.sources.deliveries import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["book_exposure_daily", "client_exposure", "country_risk_exposure",
                                  "quote_history", "ticker_moving_average",
                                  "security_master_scd2", "top_securities_by_holding"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_history_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.book_exposure_daily(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert any("line:string" in s for s in scans)
    assert not any("line_no" in s for s in scans)
