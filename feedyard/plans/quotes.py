"""End-of-day quote analytics: the ticker average report and a cleaned quote history.

The ticker average report reads raw quote lines with strict rules (a short
line or non-numeric price fails the job) and keeps tickers exactly as
written. ``quote_history`` is the cleaned view the other analytics use:
normalized tickers, parsed dates and prices, and exact repeats within a file
removed.

Per-ticker windows (returns, moving averages, drawdowns) partition by ticker
over daily rows, so a window partition holds at most one row per calendar day,
however many quotes a hot ticker has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.parse import NUMBER_PATTERN, parse_feed_date, parse_number
from feedyard.functions.rundate import RunDate
from feedyard.functions.text import fail_unless, split_drop_trailing
from feedyard.operators.records import shape_report
from feedyard.session import join_path
from feedyard.sinks.writes import write_by_key, write_by_key_and_date

QUOTE_WIDTH = 10


def _strict_price(field: Column, what: str) -> Column:
    t = F.trim(field)
    return fail_unless(F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False)), t.cast("double"),
                       f"non-numeric {what}")


def quote_prices(quote_lines: DataFrame) -> DataFrame:
    """(Ticker, Price) of every quote line, tickers as written; bad lines fail the job."""
    f = split_drop_trailing("line")
    rows = quote_lines.select(f.alias("_f"))
    rows = rows.where(fail_unless(F.size("_f") >= QUOTE_WIDTH, F.lit(True),
                                  f"short quote line: fewer than {QUOTE_WIDTH} fields"))
    return rows.select(F.col("_f")[0].alias("Ticker"), _strict_price(F.col("_f")[9], "Price").alias("Price"))


def ticker_average(quote_lines: DataFrame) -> DataFrame:
    """Plain mean price per exact ticker text (partial then final aggregation)."""
    return quote_prices(quote_lines).groupBy("Ticker").agg(F.avg("Price").alias("avg_price"))


def ticker_average_report(quote_lines: DataFrame, run_date: RunDate | str) -> DataFrame:
    """The report rows: Ticker, run_date 'MM/dd/yyyy' and avg_price, all as text."""
    return shape_report(ticker_average(quote_lines), "Ticker", "avg_price", run_date)


def write_ticker_average_report(quote_lines: DataFrame, run_date: RunDate | str, prefix: str,
                                daily: bool = False) -> str:
    """Write the report to a new run folder ``prefix<run id>`` partitioned by Ticker.

    With ``daily`` the run date's year, month and day become partitions too.
    Returns the folder written.
    """
    rd = RunDate.parse(run_date)
    report = ticker_average_report(quote_lines, rd)
    if daily:
        report = report.withColumns({"year": F.lit(rd.year), "month": F.lit(rd.month), "date": F.lit(rd.dom)})
        return write_by_key_and_date(report, prefix)
    return write_by_key(report, prefix)


def read_ticker_average_report(spark, folder: str, daily: bool = False) -> DataFrame:
    """Read a written report back, with partition values kept as text."""
    cols = "Ticker string, run_date string, avg_price string"
    if daily:
        cols += ", year string, month string, date string"
    df = spark.read.schema(cols).option("basePath", folder).parquet(folder)
    # an empty ticker's folder reads back as null
    out = [F.coalesce("Ticker", F.lit("")).alias("Ticker"), F.col("run_date"), F.col("avg_price").cast("double").alias("avg_price")]
    if daily:
        out += [F.col("year"), F.col("month"), F.col("date")]
    return df.select(*out)


# --- cleaned history ----------------------------------------------------------------

def quote_history(quote_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned quotes: one row per kept line (line_id, ticker, quote_date, price).

    ``keep`` may add ``file_name`` and ``delivered_at``.

    Lines with fewer than 10 fields, an unreadable date or price are skipped;
    byte-equal lines within one file count once (smallest line_id).
    """
    firsts = quote_lines.groupBy("file_name", "delivered_at", "line").agg(F.min("line_id").alias("line_id"))
    f = split_drop_trailing("line")
    rows = firsts.select(*keep, "line_id", f.alias("_f")).where(F.size("_f") >= QUOTE_WIDTH)
    out = rows.select(*keep, "line_id", F.upper(F.trim(F.col("_f")[0])).alias("ticker"),
                      parse_feed_date(F.col("_f")[1]).alias("quote_date"),
                      parse_number(F.col("_f")[9]).alias("price"))
    return out.where(F.col("quote_date").isNotNull() & F.col("price").isNotNull())


def write_quote_history(history: DataFrame, path: str) -> None:
    """Write cleaned quotes partitioned by month ('yyyy-MM'), replacing the months present."""
    (history.withColumn("month", F.date_format("quote_date", "yyyy-MM"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def ticker_daily_stats(history: DataFrame) -> DataFrame:
    return history.groupBy("ticker", "quote_date").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.avg("price").alias("daily_price"))


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("quote_date")


def ticker_daily_returns(daily: DataFrame) -> DataFrame:
    w = _by_ticker()
    prev_price = F.lag("daily_price").over(w)
    rows = daily.select("ticker", "quote_date", F.lag("quote_date").over(w).alias("prev_date"),
                        F.when(prev_price == 0, F.lit(None)).otherwise(
                            F.col("daily_price") / prev_price - 1).alias("ret"))
    return rows.where(F.col("prev_date").isNotNull())


def ticker_moving_average(daily: DataFrame, days: int = 20) -> DataFrame:
    w = _by_ticker().rowsBetween(-(days - 1), 0)
    return daily.select("ticker", "quote_date", F.count(F.lit(1)).over(w).cast("int").alias("window_days"),
                        F.avg("daily_price").over(w).alias("ma20"))


def ticker_volatility(returns: DataFrame, periods: int = 252) -> DataFrame:
    rows = returns.where(F.col("ret").isNotNull())
    agg = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"),
                                     F.stddev_samp("ret").alias("vol"))
    return agg.select("ticker", "n", "mean_ret", "vol",
                      (F.col("vol") * F.lit(periods ** 0.5)).alias("vol_annual"))


def ticker_beta_to_index(returns: DataFrame, index_ticker: str = "QZV", min_dates: int = 3) -> DataFrame:
    """Beta and correlation of each ticker's daily returns to the index ticker's."""
    rows = returns.where(F.col("ret").isNotNull())
    # The index has one row per trading day: bounded by the calendar, broadcast.
    idx = F.broadcast(rows.where(F.col("ticker") == index_ticker)
                      .select("quote_date", F.col("ret").alias("m")))
    pairs = rows.where(F.col("ticker") != index_ticker).join(idx, "quote_date")
    agg = pairs.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"),
                                      F.covar_samp("ret", "m").alias("cov"),
                                      F.var_samp("m").alias("var_m"), F.var_samp("ret").alias("var_r"),
                                      F.corr("ret", "m").alias("c"))
    beta = F.when(F.col("var_m") == 0, F.lit(None)).otherwise(F.col("cov") / F.col("var_m"))
    correl = F.when((F.col("var_m") == 0) | (F.col("var_r") == 0), F.lit(None)).otherwise(F.col("c"))
    return agg.where(F.col("n") >= min_dates).select("ticker", "n", beta.alias("beta"), correl.alias("correl"))


def quote_gaps(daily: DataFrame) -> DataFrame:
    """Weekdays strictly inside each ticker's quoted span with no quote."""
    span = daily.groupBy("ticker").agg(F.min("quote_date").alias("lo"), F.max("quote_date").alias("hi"))
    days = span.where(F.datediff("hi", "lo") > 1).select(
        "ticker", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"))
    weekdays = days.where(F.dayofweek("missing_date").between(2, 6))
    have = daily.select("ticker", F.col("quote_date").alias("missing_date"))
    return weekdays.join(have, ["ticker", "missing_date"], "left_anti")


def monthly_ticker_summary(daily: DataFrame) -> DataFrame:
    rows = daily.withColumn("month", F.date_format("quote_date", "yyyy-MM"))
    return rows.groupBy("ticker", "month").agg(
        F.min_by("daily_price", "quote_date").alias("first_price"),
        F.max_by("daily_price", "quote_date").alias("last_price"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.avg("daily_price").alias("avg_price"), F.count(F.lit(1)).cast("int").alias("trading_days"))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per ticker (relative rank error 1/accuracy)."""
    agg = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("ticker", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def report_folder(root: str, name: str) -> str:
    return join_path(root, "reports", name) + "/run="


# Reference SQL (DuckDB dialect) over quote_lines; tests compare it with the
# DataFrame plans above.
TICKER_AVERAGE_SQL = r"""
SELECT f[1] AS Ticker, avg(CAST(trim(f[10]) AS DOUBLE)) AS avg_price
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM quote_lines)
GROUP BY f[1]
"""

QUOTE_HISTORY_SQL = r"""
WITH _q AS (
  SELECT min(line_id) AS line_id, line FROM quote_lines GROUP BY file_name, delivered_at, line
),
_s AS (
  SELECT line_id, CASE WHEN regexp_replace(line, ',+$', '') = '' AND line <> '' THEN []
                       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM _q
),
_t AS (
  SELECT line_id, upper(trim(f[1])) AS ticker,
    COALESCE(
      CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(f[2], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(f[2], '%m/%d/%Y') AS DATE) END
    ) AS quote_date,
    CASE WHEN regexp_full_match(trim(f[10]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(f[10]) AS DOUBLE) END AS price
  FROM _s WHERE len(f) >= 10
),
quote_history AS (
  SELECT * FROM _t WHERE quote_date IS NOT NULL AND price IS NOT NULL
)
"""

QUOTE_HISTORY_ROWS_SQL = QUOTE_HISTORY_SQL + "SELECT line_id, ticker, quote_date, price FROM quote_history"

TICKER_DAILY_STATS_SQL = QUOTE_HISTORY_SQL + """
SELECT ticker, quote_date, count(*) AS quotes, min(price) AS low, max(price) AS high,
       avg(price) AS daily_price
FROM quote_history GROUP BY ticker, quote_date
"""

TICKER_MOVING_AVERAGE_SQL = QUOTE_HISTORY_SQL + """
, d AS (SELECT ticker, quote_date, avg(price) AS p FROM quote_history GROUP BY ticker, quote_date)
SELECT ticker, quote_date,
       CAST(count(*) OVER w AS INTEGER) AS window_days, avg(p) OVER w AS ma20
FROM d WINDOW w AS (PARTITION BY ticker ORDER BY quote_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TICKER_DAILY_RETURNS_SQL = QUOTE_HISTORY_SQL + """
, d AS (SELECT ticker, quote_date, avg(price) AS p FROM quote_history GROUP BY ticker, quote_date),
r AS (
  SELECT ticker, quote_date, lag(quote_date) OVER w AS prev_date,
         CASE WHEN lag(p) OVER w = 0 THEN NULL ELSE p / lag(p) OVER w - 1 END AS ret
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY quote_date)
)
SELECT * FROM r WHERE prev_date IS NOT NULL
"""

TICKER_VOLATILITY_SQL = TICKER_DAILY_RETURNS_SQL.replace(
    "SELECT * FROM r WHERE prev_date IS NOT NULL", """
SELECT ticker, count(*) AS n, avg(ret) AS mean_ret, stddev_samp(ret) AS vol,
       stddev_samp(ret) * sqrt(252) AS vol_annual
FROM r WHERE prev_date IS NOT NULL AND ret IS NOT NULL GROUP BY ticker
""")

MONTHLY_TICKER_SUMMARY_SQL = QUOTE_HISTORY_SQL + """
, d AS (
  SELECT ticker, quote_date, min(price) AS low, max(price) AS high, avg(price) AS p
  FROM quote_history GROUP BY ticker, quote_date
)
SELECT ticker, strftime(quote_date, '%Y-%m') AS month, arg_min(p, quote_date) AS first_price,
       arg_max(p, quote_date) AS last_price, max(high) AS high, min(low) AS low, avg(p) AS avg_price,
       CAST(count(*) AS INTEGER) AS trading_days
FROM d GROUP BY ticker, strftime(quote_date, '%Y-%m')
"""

QUOTE_GAPS_SQL = QUOTE_HISTORY_SQL + """
, d AS (SELECT DISTINCT ticker, quote_date FROM quote_history),
span AS (SELECT ticker, min(quote_date) AS lo, max(quote_date) AS hi FROM d GROUP BY ticker),
cal AS (
  SELECT ticker, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP) + INTERVAL 1 DAY,
                                             CAST(hi AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM span WHERE hi - lo > 1
)
SELECT ticker, missing_date FROM cal
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.ticker = cal.ticker AND d.quote_date = cal.missing_date)
"""

TICKER_BETA_TO_INDEX_SQL = TICKER_DAILY_RETURNS_SQL.replace(
    "SELECT * FROM r WHERE prev_date IS NOT NULL", """
, rr AS (SELECT * FROM r WHERE prev_date IS NOT NULL AND ret IS NOT NULL),
pairs AS (
  SELECT t.ticker, t.ret AS x, i.ret AS m FROM rr t JOIN rr i ON i.quote_date = t.quote_date AND i.ticker = 'QZV'
  WHERE t.ticker <> 'QZV'
)
SELECT ticker, count(*) AS n,
       CASE WHEN var_samp(m) = 0 THEN NULL ELSE covar_samp(x, m) / var_samp(m) END AS beta,
       CASE WHEN var_samp(m) = 0 OR var_samp(x) = 0 THEN NULL ELSE corr(x, m) END AS correl
FROM pairs GROUP BY ticker HAVING count(*) >= 3
""")

# The report's run date defaults to today (UTC).
TICKER_AVERAGE_REPORT_SQL = TICKER_AVERAGE_SQL.replace(
    "SELECT f[1] AS Ticker, avg(", "SELECT f[1] AS Ticker, strftime(current_date, '%m/%d/%Y') AS run_date, avg(")

TICKER_AVERAGE_DAILY_SQL = TICKER_AVERAGE_SQL.replace(
    "SELECT f[1] AS Ticker, avg(CAST(trim(f[10]) AS DOUBLE)) AS avg_price",
    "SELECT f[1] AS Ticker, strftime(current_date, '%m/%d/%Y') AS run_date, "
    "avg(CAST(trim(f[10]) AS DOUBLE)) AS avg_price, strftime(current_date, '%Y') AS year, "
    "strftime(current_date, '%m') AS month, strftime(current_date, '%d') AS date")
