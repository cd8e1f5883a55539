"""Position history and the daily position analytics built on it.

``position_history`` parses every line of the latest position deliveries of
both feeds into typed columns, one row per line. Every analytic here is a
plan over that history: group-bys aggregate partially on the map side, so the
hot book that holds a large share of all lines never reaches one task whole,
and lookups against reference data join after pre-aggregating positions to
the lookup's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.parse import parse_feed_date, parse_decimal, parse_int, parse_long
from feedyard.functions.text import first_field, split_keep_empty
from feedyard.operators.joins import bounded_broadcast
from feedyard.operators.records import header_like
from feedyard.plans.deliveries import VALIDATE_POSITION_LINES_SQL, has_bad_number
from feedyard.sources.deliveries import latest_lines

POSITION_WIDTH = 29


def position_history(position_lines: DataFrame) -> DataFrame:
    """Typed positions of the latest deliveries, all days and both feeds.

    Drops header lines (field 0 equal to 'security_identifier_flag' in any
    case) and lines with fewer than 29 fields. Numbers and dates that do not
    parse become null; lines shifted by a quoted comma are parsed as they stand.
    """
    return parse_positions(latest_lines(position_lines))


def parse_positions(lines: DataFrame) -> DataFrame:
    """Typed positions of already-chosen deliveries, as :func:`position_history` has them."""
    # Conditions on the line itself: on its fields, each would split the line again.
    whole = F.col("line").rlike(f"^(?:[^,]*+,){{{POSITION_WIDTH - 1}}}")
    df = lines.where(whole & ~header_like(first_field("line"), "security_identifier_flag")) \
        .select("line_id", "feed", "sender", "business_date", "line", split_keep_empty("line").alias("_f"))

    def g(i: int) -> Column:
        return F.col("_f")[i]

    bid, ask = parse_decimal(g(7)), parse_decimal(g(8))
    out = df.select(
        "line_id", "feed", "sender", "business_date",
        g(1).alias("firm_identifier"), g(2).alias("book_name"), g(14).alias("isin"),
        F.upper(F.trim(g(3))).alias("currency"),
        parse_long(g(5)).alias("open_qty"), parse_long(g(6)).alias("current_qty"),
        parse_long(g(11)).alias("face_qty"),
        parse_int(g(20)).alias("buy_trades"), parse_int(g(21)).alias("sell_trades"),
        parse_int(g(22)).alias("total_trades"),
        bid.alias("bid"), ask.alias("ask"),
        parse_decimal(g(12)).alias("unrealized"), parse_decimal(g(13)).alias("realized"),
        parse_feed_date(g(25)).alias("next_coupon_date"),
        parse_feed_date(g(28)).alias("transaction_date"),
        g(15).alias("cusip"), g(16).alias("bloomberg"), "line",
    )
    mid = (F.col("bid") + F.col("ask")) / 2
    out = out.withColumn("mid", mid).withColumn("market_value", F.col("current_qty") * F.col("mid"))
    return out


HISTORY_COLUMNS = ["line_id", "feed", "sender", "business_date", "firm_identifier", "book_name",
                   "isin", "currency", "open_qty", "current_qty", "face_qty", "buy_trades",
                   "sell_trades", "total_trades", "bid", "ask", "unrealized", "realized",
                   "next_coupon_date", "transaction_date", "mid", "market_value"]


def history_view(history: DataFrame) -> DataFrame:
    """The published history columns (without the identifier helpers)."""
    return history.select(*HISTORY_COLUMNS)


def write_position_history(history: DataFrame, path: str) -> None:
    """Write the typed history partitioned by business date, replacing the days present."""
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("business_date").parquet(path))


def _abs_sum(c: str) -> Column:
    return F.sum(F.abs(F.col(c)))


def book_exposure_daily(history: DataFrame, *parts: str) -> DataFrame:
    """Per business date and book: positions, net quantity, net and gross value, unpriced rows.

    ``parts`` are columns that divide the figures further; :func:`add_up_exposure` unites them again.
    """
    return history.groupBy("business_date", *parts, "book_name").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("current_qty").alias("net_qty"),
        F.sum("market_value").alias("market_value"),
        _abs_sum("market_value").alias("gross_value"),
        F.count_if(F.col("market_value").isNull()).alias("unpriced"),
    )


def add_up_exposure(parts: DataFrame) -> DataFrame:
    """Book exposure per business date from the figures of its parts."""
    figures = ["positions", "net_qty", "market_value", "gross_value", "unpriced"]
    return parts.groupBy("business_date", "book_name").agg(*[F.sum(c).alias(c) for c in figures])


def currency_exposure(history: DataFrame) -> DataFrame:
    """Per business date and normalized currency: positions, net and gross value."""
    return history.groupBy("business_date", "currency").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("market_value").alias("market_value"),
        _abs_sum("market_value").alias("gross_value"),
    )


def book_pnl_daily(history: DataFrame) -> DataFrame:
    """Realized, unrealized and total profit and loss per business date and book."""
    agg = history.groupBy("business_date", "book_name").agg(
        F.sum("realized").alias("realized"), F.sum("unrealized").alias("unrealized"),
        F.count(F.lit(1)).alias("positions"))
    total = F.when(F.col("realized").isNull() & F.col("unrealized").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("realized", F.lit(0.0)) + F.coalesce("unrealized", F.lit(0.0)))
    return agg.select("business_date", "book_name", "realized", "unrealized",
                      total.alias("total"), "positions")


def book_trade_activity(history: DataFrame) -> DataFrame:
    """Daily buy, sell and total trade counts per book, with positions that traded."""
    return history.groupBy("business_date", "book_name").agg(
        F.sum("buy_trades").cast("bigint").alias("buys"),
        F.sum("sell_trades").cast("bigint").alias("sells"),
        F.sum("total_trades").cast("bigint").alias("trades"),
        F.count_if(F.col("total_trades") > 0).alias("traded_positions"),
        F.count(F.lit(1)).alias("positions"),
    )


def intraday_position_change(history: DataFrame) -> DataFrame:
    """Per business date and book, how far current positions moved from the opening ones."""
    rows = history.where(F.col("open_qty").isNotNull() & F.col("current_qty").isNotNull())
    agg = rows.groupBy("business_date", "book_name").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("open_qty").alias("open_total"),
        F.sum("current_qty").alias("current_total"),
        F.count_if(F.col("current_qty") != F.col("open_qty")).alias("moved"),
    )
    return agg.select("business_date", "book_name", "positions", "open_total", "current_total",
                      (F.col("current_total") - F.col("open_total")).alias("change"), "moved")


def trade_count_breaks(history: DataFrame) -> DataFrame:
    """Positions whose buy and sell counts do not add up to the total count."""
    rows = history.where(F.col("buy_trades").isNotNull() & F.col("sell_trades").isNotNull()
                         & F.col("total_trades").isNotNull())
    diff = F.col("total_trades") - F.col("buy_trades") - F.col("sell_trades")
    return rows.where(diff != 0).select(
        "line_id", "feed", "business_date", "firm_identifier", "buy_trades", "sell_trades",
        "total_trades", diff.cast("int").alias("difference"))


def stale_position_dates(history: DataFrame) -> DataFrame:
    """Positions whose transaction date lies before their business date."""
    rows = history.where(F.col("transaction_date").isNotNull()
                         & (F.col("transaction_date") < F.col("business_date")))
    return rows.select("line_id", "feed", "business_date", "book_name", "transaction_date",
                       F.datediff("business_date", "transaction_date").alias("days_stale"))


def bid_ask_spread_by_security(history: DataFrame) -> DataFrame:
    """Mean and widest bid-ask spread and mean mid per business date and isin."""
    rows = history.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    spread = F.col("ask") - F.col("bid")
    return rows.groupBy("business_date", "isin").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg(spread).alias("avg_spread"),
        F.max(spread).alias("max_spread"), F.avg("mid").alias("avg_mid"))


def coupon_calendar(history: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Positions whose next coupon falls within ``horizon_days`` after the business date."""
    days = F.datediff("next_coupon_date", "business_date")
    rows = history.where(F.col("next_coupon_date").isNotNull() & (days >= 0) & (days <= horizon_days))
    return rows.select("line_id", "business_date", "book_name", "isin", "next_coupon_date",
                       days.alias("days_to_coupon"), "face_qty")


def _ranked_top(df: DataFrame, part: str, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows per ``part`` by ``order``.

    The input is already one row per (part, item), so each window partition
    holds one day's items, never raw lines.
    """
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_books_by_exposure(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books with the largest gross market value per business date."""
    books = book_exposure_daily(history).where(F.col("gross_value").isNotNull())
    top = _ranked_top(books, "business_date", [F.col("gross_value").desc(), F.col("book_name").asc()], k)
    return top.select("business_date", F.col("rank").cast("int"), "book_name", "gross_value")


def top_securities_by_holding(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` isins with the largest total absolute current quantity per business date."""
    rows = history.where(F.col("current_qty").isNotNull())
    per_isin = rows.groupBy("business_date", "isin").agg(
        F.sum(F.abs("current_qty")).alias("holding"),
        F.countDistinct("book_name").alias("books"))
    top = _ranked_top(per_isin, "business_date", [F.col("holding").desc(), F.col("isin").asc()], k)
    return top.select("business_date", F.col("rank").cast("int"), "isin", "holding", "books")


def book_concentration_hhi(history: DataFrame) -> DataFrame:
    """Herfindahl index of each book's gross exposure across isins per business date."""
    rows = history.where(F.col("market_value").isNotNull())
    per_isin = rows.groupBy("business_date", "book_name", "isin").agg(
        F.abs(F.sum("market_value")).alias("v"))
    per_book = per_isin.groupBy("business_date", "book_name").agg(
        F.count(F.lit(1)).alias("securities"), F.sum("v").alias("total"),
        F.sum(F.col("v") * F.col("v")).alias("sq"))
    hhi = F.when(F.col("total") == 0, F.lit(None)).otherwise(F.col("sq") / (F.col("total") * F.col("total")))
    return per_book.select("business_date", "book_name", "securities", hhi.alias("hhi"))


def approx_distinct_securities_per_book(history: DataFrame, log_cells: int = 14) -> DataFrame:
    """Sketched count of distinct isins per business date and book.

    The sketch merges partially on the map side, so the hot book costs no
    more than any other. Small sets are counted nearly exactly and large ones
    to within 5%. Sketches skip empty texts, so an empty isin is added as one.
    """
    empty = F.max(F.when(F.col("isin") == "", 1).otherwise(0))
    return history.groupBy("business_date", "book_name").agg(
        (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("isin", log_cells)), F.lit(0)) + empty).alias("approx_securities"),
        F.count(F.lit(1)).alias("positions"))


def sample_positions_by_book(history: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli per row).

    The draw is a hash of the row's line id and the seed, so it is the same on
    every run and every partitioning, and each book-day stratum keeps about
    ``fraction`` of its rows.
    """
    u = (F.xxhash64(F.col("line_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / F.lit(float(1 << 53)))
    return history.where(u < F.lit(fraction)).select("line_id", "business_date", "book_name")


def position_limit_breaches(history: DataFrame, book_limits: DataFrame) -> DataFrame:
    """Positions whose absolute current quantity exceeds the smallest limit of their book.

    Exact repeated lines of one delivery give one breach, that of the smallest
    ``line_id``. Books without a limit cannot be in breach.
    """
    limits = book_limits.where("max_abs_qty is not null").groupBy("book_name").agg(F.min("max_abs_qty").alias("max_abs_qty"))
    excess = (F.abs("current_qty") - F.col("max_abs_qty")).alias("excess")
    over = history.join(bounded_broadcast(limits), "book_name").where(F.abs("current_qty") > F.col("max_abs_qty"))
    columns = ["business_date", "feed", "firm_identifier", "book_name", "isin", "current_qty", "max_abs_qty"]
    once = over.groupBy(*columns, "sender", F.sha2("line", 256).alias("digest")).agg(F.min("line_id").alias("line_id"))
    return once.select("line_id", *columns, excess)


def restated_book_exposure(position_lines: DataFrame) -> DataFrame:
    """Each book's exposure as known at the end of the business date (UTC), beside the figure after all corrections."""
    on_time = F.col("delivered_at") < F.to_timestamp(F.date_add("business_date", 1))

    def exposure(lines: DataFrame, name: str) -> DataFrame:
        return position_history(lines).groupBy("business_date", "book_name").agg(
            F.count(F.lit(1)).alias(f"{name}_positions"), F.sum("market_value").alias(f"{name}_value"))

    both = exposure(position_lines.where(on_time), "reported") \
        .join(exposure(position_lines, "final"), ["business_date", "book_name"], "full")
    return both.select("business_date", "book_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reported_positions", "final_positions")],
                       "reported_value", "final_value")


def value_unpriced_positions(history: DataFrame) -> DataFrame:
    """Positions delivered without a price, valued at their security's last known price.

    A security's price on a day is the mean mid of that day's rows; a later
    day's price is never used. Lines with shifted fields are left out. Prices
    are carried forward over one row for each security and day.
    """
    rows = history.where(~has_bad_number("line"))
    so_far = Window.partitionBy("isin").orderBy("business_date")
    daily = rows.where("isin <> ''").groupBy("isin", "business_date").agg(F.avg("mid").alias("price"))
    known = F.last(F.when(F.col("price").isNotNull(), F.struct("business_date", "price")), ignorenulls=True).over(so_far)
    prices = daily.select("isin", "business_date", known.alias("known"))
    return rows.where("mid is null and current_qty is not null").join(prices, ["isin", "business_date"], "left").select(
        "line_id", "business_date", "book_name", "isin", "current_qty", F.col("known")["business_date"].alias("price_date"),
        F.col("known")["price"].alias("est_price"), (F.col("current_qty") * F.col("known")["price"]).alias("est_value"))


def integer_mean_by_key(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Per key: total, count and mean truncated toward zero of readable integers."""
    v = df.select(F.col(key), value.alias("_v")).where(F.col("_v").isNotNull())
    agg = v.groupBy(key).agg(F.sum("_v").alias("total"), F.count("_v").alias("n"))
    return agg.select(key, "total", "n", F.expr("total div n").alias("mean"))


def position_day_over_day_change(history: DataFrame) -> DataFrame:
    """Change of each firm identifier's current quantity against the feed's previous business date."""
    # Exact repeated lines of one delivery count once.
    # The digest of a line is shuffled, not the line, which can be long.
    distinct_rows = history.select("feed", "sender", "business_date", "firm_identifier", "current_qty",
                                   F.sha2("line", 256).alias("digest")).distinct()
    qty = distinct_rows.groupBy("feed", "business_date", "firm_identifier").agg(
        F.sum("current_qty").alias("qty"))
    # One row per feed and day: bounded by the calendar, so broadcasting it is safe.
    days = F.broadcast(history.select("feed", "business_date").distinct())
    w = Window.partitionBy("feed").orderBy("business_date")
    day_pairs = days.withColumn("prev_date", F.lag("business_date").over(w)) \
        .where(F.col("prev_date").isNotNull())
    cur = qty.join(day_pairs, ["feed", "business_date"]) \
        .select("feed", "business_date", "prev_date", "firm_identifier", F.col("qty").alias("current_qty"),
                F.lit(True).alias("_now"))
    prev = qty.join(day_pairs.withColumnRenamed("business_date", "_next")
                    .withColumnRenamed("prev_date", "business_date"), ["feed", "business_date"]) \
        .select("feed", F.col("_next").alias("business_date"), "firm_identifier",
                F.col("qty").alias("prev_qty"), F.lit(True).alias("_before"))
    both = cur.drop("prev_date").join(prev, ["feed", "business_date", "firm_identifier"], "full")
    # An absent side counts as 0; a present side whose quantity is unreadable stays null.
    now_qty = F.when(F.col("_now").isNull(), F.lit(0)).otherwise(F.col("current_qty"))
    before_qty = F.when(F.col("_before").isNull(), F.lit(0)).otherwise(F.col("prev_qty"))
    change = now_qty - before_qty
    status = (F.when(F.col("_before").isNull(), "new")
              .when(F.col("_now").isNull(), "closed")
              .when(F.col("current_qty").eqNullSafe(F.col("prev_qty")), "unchanged")
              .otherwise("changed"))
    return both.select("feed", "business_date", "firm_identifier", "prev_qty", "current_qty",
                       change.alias("change"), status.alias("status"))


# Reference SQL (DuckDB dialect) for the position analytics, over the delivered
# position_lines table. It restates the latest-delivery choice and the parsing
# rules independently of the DataFrame code above; tests compare the two.
POSITION_HISTORY_SQL = r"""
WITH _files AS (
  SELECT feed, sender, business_date, version, file_name, delivered_at,
         row_number() OVER (PARTITION BY feed, sender, business_date
                            ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT feed, sender, business_date, version, file_name, delivered_at
        FROM position_lines)
),
_latest AS (
  SELECT p.* FROM position_lines p
  JOIN _files f ON p.file_name = f.file_name AND p.delivered_at = f.delivered_at AND f.rk = 1
),
_split AS (
  SELECT line_id, feed, sender, business_date, string_split(line, ',') AS f FROM _latest
),
_typed AS (
  SELECT line_id, feed, sender, business_date,
    f[2] AS firm_identifier, f[3] AS book_name, f[15] AS isin, upper(trim(f[4])) AS currency,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS open_qty,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS current_qty,
    CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS face_qty,
    CASE WHEN regexp_full_match(f[21], '[+-]?[0-9]+') THEN TRY_CAST(f[21] AS INTEGER) END AS buy_trades,
    CASE WHEN regexp_full_match(f[22], '[+-]?[0-9]+') THEN TRY_CAST(f[22] AS INTEGER) END AS sell_trades,
    CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN TRY_CAST(f[23] AS INTEGER) END AS total_trades,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[8] AS DOUBLE) END AS bid,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS ask,
    CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[13] AS DOUBLE) END AS unrealized,
    CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[14] AS DOUBLE) END AS realized,
    COALESCE(
      CASE WHEN regexp_full_match(f[26], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(f[26], '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(f[26], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[26], '%Y-%m-%d') AS DATE) END
    ) AS next_coupon_date,
    COALESCE(
      CASE WHEN regexp_full_match(f[29], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(f[29], '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(f[29], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[29], '%Y-%m-%d') AS DATE) END
    ) AS transaction_date
  FROM _split
  WHERE len(f) >= 29 AND lower(f[1]) <> 'security_identifier_flag'
),
history AS (
  SELECT *, (bid + ask) / 2 AS mid, current_qty * ((bid + ask) / 2) AS market_value FROM _typed
)
"""

BOOK_EXPOSURE_DAILY_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, book_name, count(*) AS positions, CAST(sum(current_qty) AS BIGINT) AS net_qty,
       sum(market_value) AS market_value, sum(abs(market_value)) AS gross_value,
       count(*) FILTER (WHERE market_value IS NULL) AS unpriced
FROM history GROUP BY business_date, book_name
"""

CURRENCY_EXPOSURE_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, currency, count(*) AS positions, sum(market_value) AS market_value,
       sum(abs(market_value)) AS gross_value
FROM history GROUP BY business_date, currency
"""

BOOK_PNL_DAILY_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, book_name, sum(realized) AS realized, sum(unrealized) AS unrealized,
       CASE WHEN sum(realized) IS NULL AND sum(unrealized) IS NULL THEN NULL
            ELSE coalesce(sum(realized), 0) + coalesce(sum(unrealized), 0) END AS total,
       count(*) AS positions
FROM history GROUP BY business_date, book_name
"""

BOOK_TRADE_ACTIVITY_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, book_name, CAST(sum(buy_trades) AS BIGINT) AS buys,
       CAST(sum(sell_trades) AS BIGINT) AS sells, CAST(sum(total_trades) AS BIGINT) AS trades,
       count(*) FILTER (WHERE total_trades > 0) AS traded_positions, count(*) AS positions
FROM history GROUP BY business_date, book_name
"""

INTRADAY_POSITION_CHANGE_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, book_name, count(*) AS positions, CAST(sum(open_qty) AS BIGINT) AS open_total,
       CAST(sum(current_qty) AS BIGINT) AS current_total,
       CAST(sum(current_qty) - sum(open_qty) AS BIGINT) AS change,
       count(*) FILTER (WHERE current_qty <> open_qty) AS moved
FROM history WHERE open_qty IS NOT NULL AND current_qty IS NOT NULL
GROUP BY business_date, book_name
"""

TRADE_COUNT_BREAKS_SQL = POSITION_HISTORY_SQL + """
SELECT line_id, feed, business_date, firm_identifier, buy_trades, sell_trades, total_trades,
       total_trades - buy_trades - sell_trades AS difference
FROM history
WHERE buy_trades IS NOT NULL AND sell_trades IS NOT NULL AND total_trades IS NOT NULL
  AND buy_trades + sell_trades <> total_trades
"""

STALE_POSITION_DATES_SQL = POSITION_HISTORY_SQL + """
SELECT line_id, feed, business_date, book_name, transaction_date,
       CAST(business_date - transaction_date AS INTEGER) AS days_stale
FROM history WHERE transaction_date IS NOT NULL AND transaction_date < business_date
"""

BID_ASK_SPREAD_BY_SECURITY_SQL = POSITION_HISTORY_SQL + """
SELECT business_date, isin, count(*) AS quotes, avg(ask - bid) AS avg_spread,
       max(ask - bid) AS max_spread, avg(mid) AS avg_mid
FROM history WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY business_date, isin
"""

COUPON_CALENDAR_SQL = POSITION_HISTORY_SQL + """
SELECT line_id, business_date, book_name, isin, next_coupon_date,
       CAST(next_coupon_date - business_date AS INTEGER) AS days_to_coupon, face_qty
FROM history
WHERE next_coupon_date IS NOT NULL AND next_coupon_date >= business_date
  AND next_coupon_date - business_date <= 30
"""

TOP_BOOKS_BY_EXPOSURE_SQL = POSITION_HISTORY_SQL + """
, books AS (
  SELECT business_date, book_name, sum(abs(market_value)) AS gross_value
  FROM history GROUP BY business_date, book_name
)
SELECT business_date, CAST(rank AS INTEGER) AS rank, book_name, gross_value FROM (
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY gross_value DESC, book_name) AS rank
  FROM books WHERE gross_value IS NOT NULL) WHERE rank <= 10
"""

BOOK_CONCENTRATION_HHI_SQL = POSITION_HISTORY_SQL + """
, v AS (
  SELECT business_date, book_name, isin, abs(sum(market_value)) AS v
  FROM history WHERE market_value IS NOT NULL GROUP BY business_date, book_name, isin
)
SELECT business_date, book_name, count(*) AS securities,
       CASE WHEN sum(v) = 0 THEN NULL ELSE sum(v * v) / (sum(v) * sum(v)) END AS hhi
FROM v GROUP BY business_date, book_name
"""

TOP_SECURITIES_BY_HOLDING_SQL = POSITION_HISTORY_SQL + """
, hold AS (
  SELECT business_date, isin, sum(abs(current_qty)) AS holding, count(DISTINCT book_name) AS books
  FROM history WHERE current_qty IS NOT NULL GROUP BY business_date, isin
)
SELECT business_date, CAST(rank AS INTEGER) AS rank, isin, CAST(holding AS BIGINT) AS holding, books FROM (
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY holding DESC, isin) AS rank FROM hold
) WHERE rank <= 10
"""

POSITION_DAY_OVER_DAY_CHANGE_SQL = POSITION_HISTORY_SQL + """
, dedup AS (
  SELECT DISTINCT ON (feed, sender, business_date, line_text) *
  FROM (SELECT h.*, p.line AS line_text FROM history h JOIN position_lines p USING (line_id))
),
qty AS (
  SELECT feed, business_date, firm_identifier, CAST(sum(current_qty) AS BIGINT) AS qty
  FROM dedup GROUP BY feed, business_date, firm_identifier
),
days AS (
  SELECT feed, business_date, lag(business_date) OVER (PARTITION BY feed ORDER BY business_date) AS prev_date
  FROM (SELECT DISTINCT feed, business_date FROM history)
),
cur AS (
  SELECT q.feed, q.business_date, q.firm_identifier, q.qty FROM qty q
  JOIN days d ON q.feed = d.feed AND q.business_date = d.business_date WHERE d.prev_date IS NOT NULL
),
prev AS (
  SELECT d.feed, d.business_date, q.firm_identifier, q.qty FROM qty q
  JOIN days d ON q.feed = d.feed AND q.business_date = d.prev_date
)
SELECT coalesce(c.feed, p.feed) AS feed, coalesce(c.business_date, p.business_date) AS business_date,
       coalesce(c.firm_identifier, p.firm_identifier) AS firm_identifier,
       p.qty AS prev_qty, c.qty AS current_qty,
       CASE WHEN c.feed IS NULL THEN 0 ELSE c.qty END - CASE WHEN p.feed IS NULL THEN 0 ELSE p.qty END AS change,
       CASE WHEN p.feed IS NULL THEN 'new' WHEN c.feed IS NULL THEN 'closed'
            WHEN c.qty IS NOT DISTINCT FROM p.qty THEN 'unchanged' ELSE 'changed' END AS status
FROM cur c FULL OUTER JOIN prev p
  ON c.feed = p.feed AND c.business_date = p.business_date AND c.firm_identifier = p.firm_identifier
"""

POSITION_LIMIT_BREACHES_SQL = POSITION_HISTORY_SQL + """
, once AS (
  SELECT min(h.line_id) AS line_id FROM history h JOIN position_lines p USING (line_id)
  GROUP BY h.feed, h.sender, h.business_date, p.line
),
limits AS (SELECT book_name, min(max_abs_qty) AS max_abs_qty FROM book_limits GROUP BY book_name)
SELECT h.line_id, h.business_date, h.feed, h.firm_identifier, h.book_name, h.isin, h.current_qty, l.max_abs_qty,
       abs(h.current_qty) - l.max_abs_qty AS excess
FROM history h JOIN once USING (line_id) JOIN limits l ON l.book_name = h.book_name
WHERE abs(h.current_qty) > l.max_abs_qty
"""

RESTATED_BOOK_EXPOSURE_SQL = """
WITH reported AS (
""" + POSITION_HISTORY_SQL.replace("WITH ", """WITH position_lines AS (
  SELECT * FROM main.position_lines WHERE delivered_at < CAST(business_date + INTERVAL 1 DAY AS TIMESTAMPTZ)
), """, 1) + """
  SELECT business_date, book_name, count(*) AS n, sum(market_value) AS v FROM history GROUP BY ALL
),
final AS (
""" + POSITION_HISTORY_SQL + """
  SELECT business_date, book_name, count(*) AS n, sum(market_value) AS v FROM history GROUP BY ALL
)
SELECT business_date, book_name, coalesce(r.n, 0) AS reported_positions, coalesce(f.n, 0) AS final_positions,
       r.v AS reported_value, f.v AS final_value
FROM reported r FULL JOIN final f USING (business_date, book_name)
"""

VALUE_UNPRICED_POSITIONS_SQL = POSITION_HISTORY_SQL + """
, good AS (
  SELECT * FROM history WHERE line_id NOT IN (SELECT line_id FROM (""" + VALIDATE_POSITION_LINES_SQL + """) WHERE status = 'bad_number')
),
prices AS (
  SELECT isin, business_date AS price_date, avg(mid) AS price FROM good WHERE isin <> '' AND mid IS NOT NULL GROUP BY ALL
)
SELECT line_id, business_date, book_name, g.isin, current_qty, price_date, price AS est_price, current_qty * price AS est_value
FROM good g ASOF LEFT JOIN prices p ON g.isin = p.isin AND g.business_date >= p.price_date
WHERE mid IS NULL AND current_qty IS NOT NULL
"""
