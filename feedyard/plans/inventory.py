"""What books still hold and since when, and which books could trade with each other instead of outside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.plans.valuation import READABLE_ROWS_SQL, readable_rows


def daily_holdings(history: DataFrame) -> DataFrame:
    """Quantity of each book and security on each business date, over both feeds.

    Lines whose fields have shifted are left out; exact repeats in a delivery count once.
    """
    once = readable_rows(history).select("feed", "sender", "business_date", "book_name", "isin", "current_qty",
                                         F.sha2("line", 256).alias("digest")).distinct()
    return once.groupBy("business_date", "book_name", "isin").agg(F.coalesce(F.sum("current_qty"), F.lit(0)).alias("qty"))


def internal_netting_matches(history: DataFrame) -> DataFrame:
    """Books that are long in a security, matched with books that are short of it, largest first.

    Each side's quantities are laid end to end on one line, long books above and
    short books below. Every stretch between two ends is then a match of the two
    books that lie there. What is held together for one security and day is one
    row for each of its books.
    """
    held = daily_holdings(history).where("isin <> '' and qty <> 0").withColumn("size", F.abs("qty")).withColumn("long", F.col("qty") > 0)
    queue = Window.partitionBy("business_date", "isin", "long").orderBy(F.desc("size"), "book_name").rowsBetween(Window.unboundedPreceding, 0)
    ends = held.withColumn("upto", F.sum("size").over(queue)).groupBy("business_date", "isin", "upto").agg(
        F.max(F.when(F.col("long"), F.col("book_name"))).alias("long_end"), F.max(F.when(~F.col("long"), F.col("book_name"))).alias("short_end"))
    # from the far end back: the last end seen on a side belongs to the book that lies there
    back = Window.partitionBy("business_date", "isin").orderBy(F.desc("upto"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        "business_date", "isin", F.last("long_end", True).over(seen).alias("long_book"), F.last("short_end", True).over(seen).alias("short_book"),
        (F.col("upto") - F.lead("upto", 1, 0).over(back)).alias("matched_qty")).where("long_book is not null and short_book is not null")


def aged_inventory(history: DataFrame) -> DataFrame:
    """The lots that each book still holds on the latest business date, oldest purchases counted as sold first.

    Then what is left are the newest purchases, up to the quantity held. A date
    without the position counts as nothing held. Short positions age alike, with
    negative quantities. At most one row for each business date is held
    together for a book and security.
    """
    # One row for each business date: bounded by the calendar.
    everything = Window.orderBy("business_date")
    days = readable_rows(history).select("business_date").distinct().select(
        "business_date", F.row_number().over(everything).alias("day"), F.max("business_date").over(Window.partitionBy()).alias("last_date"))
    position = Window.partitionBy("book_name", "isin")
    by_day = position.orderBy("day")
    newer = position.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    side = F.signum("left").cast("bigint")
    before = F.when(F.lag("day").over(by_day) == F.col("day") - 1, F.lag("qty").over(by_day)).otherwise(0)
    grown = F.greatest(side * F.col("qty"), F.lit(0)) - F.greatest(side * F.col("before"), F.lit(0))
    return daily_holdings(history).join(F.broadcast(days), "business_date") \
        .withColumn("before", before) \
        .withColumn("left", F.max(F.when(F.col("business_date") == F.col("last_date"), F.col("qty"))).over(position)).where("left <> 0") \
        .withColumn("bought", F.greatest(grown, F.lit(0))) \
        .withColumn("open", F.abs("left") - F.coalesce(F.sum("bought").over(newer), F.lit(0))) \
        .where("bought > 0 and open > 0") \
        .select("book_name", "isin", F.col("business_date").alias("acquired_date"), (side * F.least("bought", "open")).alias("qty"),
                F.datediff("last_date", "business_date").alias("days_held"))


# Reference SQL (DuckDB dialect) over the delivered tables.
DAILY_HOLDINGS_SQL = READABLE_ROWS_SQL + """
, once AS (SELECT DISTINCT feed, sender, business_date, book_name, isin, current_qty, line FROM good),
held AS (
  SELECT business_date, book_name, isin, CAST(coalesce(sum(current_qty), 0) AS BIGINT) AS qty FROM once GROUP BY ALL
)
"""

INTERNAL_NETTING_MATCHES_SQL = DAILY_HOLDINGS_SQL + """
, queue AS (
  SELECT *, sum(abs(qty)) OVER (PARTITION BY business_date, isin, qty > 0 ORDER BY abs(qty) DESC, book_name) AS upto
  FROM held WHERE isin <> '' AND qty <> 0
)
SELECT business_date, isin, l.book_name AS long_book, s.book_name AS short_book,
       CAST(least(l.upto, s.upto) - greatest(l.upto - l.qty, s.upto + s.qty) AS BIGINT) AS matched_qty
FROM queue l JOIN queue s USING (business_date, isin)
WHERE l.qty > 0 AND s.qty < 0 AND least(l.upto, s.upto) > greatest(l.upto - l.qty, s.upto + s.qty)
"""

AGED_INVENTORY_SQL = DAILY_HOLDINGS_SQL + """
, days AS (SELECT DISTINCT business_date FROM good),
open_now AS (SELECT book_name, isin, qty AS final FROM held WHERE business_date = (SELECT max(business_date) FROM days) AND qty <> 0),
filled AS (
  SELECT o.book_name, o.isin, o.final, d.business_date, greatest(sign(o.final) * coalesce(h.qty, 0), 0) AS amount
  FROM open_now o CROSS JOIN days d LEFT JOIN held h ON h.book_name = o.book_name AND h.isin = o.isin AND h.business_date = d.business_date
),
moved AS (
  SELECT *, amount - lag(amount, 1, 0) OVER (PARTITION BY book_name, isin ORDER BY business_date) AS change FROM filled
),
lots AS (
  SELECT *, sum(greatest(change, 0)) OVER w AS upto, sum(greatest(-change, 0)) OVER (PARTITION BY book_name, isin) AS sold
  FROM moved WINDOW w AS (PARTITION BY book_name, isin ORDER BY business_date)
)
SELECT book_name, isin, business_date AS acquired_date, CAST(sign(final) * least(change, upto - sold) AS BIGINT) AS qty,
       CAST((SELECT max(business_date) FROM days) - business_date AS INTEGER) AS days_held
FROM lots WHERE change > 0 AND upto > sold
"""
