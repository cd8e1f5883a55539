"""Record operators: bind split fields to columns, stamp run dates, drop headers.

Each operator is a pure DataFrame -> DataFrame function of built-in
expressions, so a whole load (split, filter, bind, stamp) pipelines into one
code-generated stage with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.rundate import RunDate
from feedyard.functions.text import fail_unless, split_drop_trailing, split_keep_empty

FIELDS = "_fields"


def short_record_message(width: int) -> str:
    return f"short record: fewer than {width} fields"


def split_lines(df: DataFrame, mode: str = "keep", line_col: str = "line") -> DataFrame:
    """Add the split-record column ``_fields`` ('keep' or 'drop' trailing empties)."""
    fn = split_keep_empty if mode == "keep" else split_drop_trailing
    return df.withColumn(FIELDS, fn(line_col))


def require_width(df: DataFrame, width: int) -> DataFrame:
    """Fail the job on any record with fewer than ``width`` fields.

    The check sits in a filter, so it runs even when later projections or a
    count would otherwise prune the field expressions.
    """
    ok = F.size(F.col(FIELDS)) >= width
    return df.where(fail_unless(ok, F.lit(True), short_record_message(width)))


def bind_schema(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                check: bool = True) -> DataFrame:
    """Name the first ``len(columns)`` fields of ``_fields`` as string columns.

    Extra fields are ignored; a short record fails the job when ``check`` is on.
    """
    src = require_width(df, len(columns)) if check else df
    keep = keep or []
    return src.select(*keep, *[F.col(FIELDS)[i].alias(name) for i, name in enumerate(columns)])


def stamp_run_date(df: DataFrame, run_date: RunDate | str, order: tuple[str, ...] = ("year", "month", "date")) -> DataFrame:
    """Add the run date as strings: year 'YYYY', month 'MM', date 'DD' (day of month)."""
    rd = RunDate.parse(run_date)
    values = {"year": rd.year, "month": rd.month, "date": rd.dom}
    return df.withColumns({name: F.lit(values[name]) for name in order})


def stamp_business_date(df: DataFrame, date_col: str = "business_date") -> DataFrame:
    """Add year, month, date strings derived from each row's business date."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "date": F.date_format(d, "dd"),
    })


def stamp_load_time(df: DataFrame, loaded_at: _dt.datetime, name: str = "updated_time") -> DataFrame:
    """Add one timestamp, taken once on the driver, to every row."""
    return df.withColumn(name, F.lit(loaded_at).cast("timestamp"))


def drop_header_equal(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Drop every row whose ``column`` equals ``name`` exactly (case-sensitive).

    Null never equals the name, so such a row is kept rather than dropped.
    """
    name = name or column
    return df.where(~F.col(column).eqNullSafe(F.lit(name)))


def drop_header_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every split record whose first field starts with ``prefix``."""
    first = F.col(FIELDS)[0]
    return df.where(~F.coalesce(first.startswith(prefix), F.lit(False)))


def header_like(first: Column, name: str) -> Column:
    """First field equals the header name ignoring case."""
    return F.coalesce(F.lower(first) == F.lit(name.lower()), F.lit(False))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows for a person to look at, in no defined order."""
    return df.limit(n)


def project_leading_columns(df: DataFrame, n: int = 4) -> DataFrame:
    """Keep the first ``n`` columns; a narrower result is an error."""
    if len(df.columns) < n:
        raise ValueError(f"result has {len(df.columns)} columns, needs at least {n}")
    return df.select(*df.columns[:n])


def shape_report(df: DataFrame, key: str, value: str, run_date: RunDate | str) -> DataFrame:
    """Turn (key, value) aggregate rows into three strings: key, run_date, value."""
    rd = RunDate.parse(run_date)
    return df.select(F.col(key), F.lit(rd.mdy).alias("run_date"),
                     F.col(value).cast("string").alias(value))
