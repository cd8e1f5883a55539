"""Single-ticker quote files: load them as a SQL view, query it, measure drawdowns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.parse import NUMBER_PATTERN
from feedyard.functions.text import fail_unless, split_drop_trailing
from feedyard.operators.records import project_leading_columns, stamp_load_time

TICKER_FILE_WIDTH = 6
DEFAULT_VIEW = "ticker_quotes"


def load_ticker_quotes(ticker_quote_lines: DataFrame, loaded_at: _dt.datetime | None = None,
                       view: str | None = DEFAULT_VIEW) -> DataFrame:
    """Rows (Ticker, Date, Price, updated_time) of every line; registered as ``view``.

    Ticker comes from the file's ticker, Date is field 0 as text, Price field 5
    as a double. A line with fewer than 6 fields or a non-numeric field 5
    fails the job. ``loaded_at`` is taken once (default: now, UTC).
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    f = split_drop_trailing("line")
    rows = ticker_quote_lines.select(F.col("ticker").alias("Ticker"), f.alias("_f"))
    rows = rows.where(fail_unless(F.size("_f") >= TICKER_FILE_WIDTH, F.lit(True),
                                  f"short ticker quote line: fewer than {TICKER_FILE_WIDTH} fields"))
    price = F.trim(F.col("_f")[5])
    price = fail_unless(F.coalesce(price.rlike(NUMBER_PATTERN), F.lit(False)), price.cast("double"),
                        "non-numeric Price")
    out = stamp_load_time(rows.select("Ticker", F.col("_f")[0].alias("Date"), price.alias("Price")),
                          loaded_at)
    if view:
        out.createOrReplaceTempView(view)
    return out


def query_quotes_sql(spark: SparkSession, sql: str, width: int = 4) -> DataFrame:
    """Run caller-supplied SQL over the loaded view; keep the first ``width`` columns."""
    return project_leading_columns(spark.sql(sql), width)


def single_ticker_drawdown(quotes: DataFrame) -> DataFrame:
    """Maximum drawdown of each ticker's price with its peak and trough dates."""
    daily = quotes.groupBy("Ticker", "Date").agg(F.avg("Price").alias("p"))
    w = Window.partitionBy("Ticker").orderBy("Date")
    run = daily.withColumn("hi", F.max("p").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("dd", F.lit(1.0) - F.col("p") / F.col("hi"))
    worst = run.groupBy("Ticker").agg(
        F.max("dd").alias("max_drawdown"), F.min("Date").alias("first_date"))
    at = run.join(worst, "Ticker").where(F.col("dd") == F.col("max_drawdown")) \
        .groupBy("Ticker").agg(F.min("Date").alias("trough_date"), F.first("max_drawdown").alias("max_drawdown"),
                               F.first("first_date").alias("first_date"))
    peak_hi = run.join(at.select("Ticker", "trough_date"), "Ticker") \
        .where(F.col("Date") == F.col("trough_date")).select("Ticker", F.col("hi").alias("peak_hi"))
    peak = run.join(at.select("Ticker", "trough_date"), "Ticker").join(peak_hi, "Ticker") \
        .where((F.col("Date") <= F.col("trough_date")) & (F.col("p") == F.col("peak_hi"))) \
        .groupBy("Ticker").agg(F.min("Date").alias("peak_date"))
    out = at.join(peak, "Ticker", "left")
    flat = F.col("max_drawdown") <= 0
    return out.select("Ticker",
                      F.when(flat, F.lit(0.0)).otherwise(F.col("max_drawdown")).alias("max_drawdown"),
                      F.when(flat, F.col("first_date")).otherwise(F.col("peak_date")).alias("peak_date"),
                      F.when(flat, F.col("first_date")).otherwise(F.col("trough_date")).alias("trough_date"))


# Reference SQL (DuckDB dialect) for the drawdown over single-ticker files.
SINGLE_TICKER_DRAWDOWN_SQL = r"""
WITH q AS (
  SELECT ticker AS Ticker, f[1] AS Date, CAST(trim(f[6]) AS DOUBLE) AS Price
  FROM (SELECT ticker, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ticker_quote_lines)
),
d AS (SELECT Ticker, Date, avg(Price) AS p FROM q GROUP BY Ticker, Date),
r AS (
  SELECT *, max(p) OVER (PARTITION BY Ticker ORDER BY Date ROWS UNBOUNDED PRECEDING) AS hi FROM d
),
dd AS (SELECT *, 1 - p / hi AS dd FROM r),
worst AS (SELECT Ticker, max(dd) AS mdd, min(Date) AS first_date FROM dd GROUP BY Ticker),
trough AS (
  SELECT w.Ticker, w.mdd, w.first_date, min(x.Date) AS trough_date
  FROM worst w JOIN dd x ON x.Ticker = w.Ticker AND x.dd = w.mdd GROUP BY ALL
),
peak AS (
  SELECT t.Ticker, min(x.Date) AS peak_date
  FROM trough t JOIN dd tr ON tr.Ticker = t.Ticker AND tr.Date = t.trough_date
  JOIN dd x ON x.Ticker = t.Ticker AND x.Date <= t.trough_date AND x.p = tr.hi
  GROUP BY t.Ticker
)
SELECT t.Ticker, CASE WHEN t.mdd <= 0 THEN 0.0 ELSE t.mdd END AS max_drawdown,
       CASE WHEN t.mdd <= 0 THEN t.first_date ELSE p.peak_date END AS peak_date,
       CASE WHEN t.mdd <= 0 THEN t.first_date ELSE t.trough_date END AS trough_date
FROM trough t LEFT JOIN peak p USING (Ticker)
"""
