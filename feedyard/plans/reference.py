"""Reference data: clients, books, securities and countries, and what hangs off them.

All days are processed at once: each daily file's standardized rows keep
their ``business_date``, and "that day's" lookups become equi-joins on
(business_date, key). Positions are aggregated to the lookup key before they
meet reference data, so a hot book or isin costs one row, not millions.
Per-key histories use windows partitioned by the key, whose rows are bounded
by the number of business dates.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedyard.feeds import BOOKS, CLIENTS, COUNTRIES, SECURITIES, SECURITY_COLUMNS
from feedyard.functions.parse import parse_mdy
from feedyard.operators.components import connected_components
from feedyard.operators.joins import bounded_broadcast, smallest_by
from feedyard.operators.records import bind_schema, header_like, split_lines
from feedyard.plans.landing import standardized_rows_of_lines
from feedyard.sources.deliveries import latest_lines


# --- standardized rows of every business date -------------------------------------------

def books_by_day(book_lines: DataFrame) -> DataFrame:
    """Standardized book rows of every business date (prefix header rule)."""
    return standardized_rows_of_lines(latest_lines(book_lines), BOOKS)


def securities_by_day(security_lines: DataFrame) -> DataFrame:
    """Standardized security rows of every business date (prefix header rule)."""
    return standardized_rows_of_lines(latest_lines(security_lines), SECURITIES)


def clients_by_day(client_lines: DataFrame) -> DataFrame:
    """Standardized client rows of every business date (exact header rule)."""
    return standardized_rows_of_lines(latest_lines(client_lines), CLIENTS)


def countries(country_lines: DataFrame) -> DataFrame:
    """The country table: lines split with trailing empty fields dropped, bound to 5 columns."""
    split = split_lines(country_lines.select("line"), COUNTRIES.split)
    return bind_schema(split, COUNTRIES.columns)


def country_names(country_rows: DataFrame) -> DataFrame:
    """country_id -> country_name (smallest name if an id repeats), size-checked for broadcast."""
    return bounded_broadcast(smallest_by(country_rows, ["country_id"], ["country_name"]))


def _not_header_any_case(col: str, name: str) -> Column:
    return ~header_like(F.col(col), name)


def _not_prefix_any_case(col: str, prefix: str) -> Column:
    return ~F.coalesce(F.lower(F.col(col)).startswith(prefix.lower()), F.lit(False))


# --- exposures through reference data ---------------------------------------------------

def _exposure_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("market_value").alias("market_value"),
        F.sum(F.abs("market_value")).alias("gross_value"))


def book_clients(books: DataFrame) -> DataFrame:
    """Per business date and book name: the smallest non-empty client id of its book rows."""
    nonempty = books.where(F.col("client_id") != "")
    return nonempty.groupBy("business_date", "book_name").agg(F.min("client_id").alias("client_id"))


def client_exposure(history: DataFrame, books: DataFrame) -> DataFrame:
    """Daily market value per client, through the same day's book file."""
    per_book = _exposure_sums(history, ["business_date", "book_name"])
    joined = per_book.join(book_clients(books), ["business_date", "book_name"], "left")
    return joined.groupBy("business_date", "client_id").agg(
        F.sum("positions").alias("positions"), F.sum("market_value").alias("market_value"),
        F.sum("gross_value").alias("gross_value"))


def client_domicile_exposure(exposure: DataFrame, clients: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Daily market value by the client's own country."""
    client_country = clients.groupBy("business_date", "client_id").agg(
        F.min("country_id").alias("country_id"))
    names = country_names(country_rows)
    rows = (exposure.join(client_country, ["business_date", "client_id"], "left")
            .join(names, "country_id", "left"))
    return rows.groupBy("business_date", "country_name").agg(
        F.countDistinct("client_id").alias("clients"),
        F.sum("positions").alias("positions"), F.sum("market_value").alias("market_value"),
        F.sum("gross_value").alias("gross_value"))


def country_risk_exposure(history: DataFrame, securities: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Daily market value by the issuer's country of risk."""
    per_isin = _exposure_sums(history, ["business_date", "isin"])
    risk = smallest_by(securities, ["business_date", "isin"], ["sdr_id"], ["issuer_country_risk"])
    names = country_names(country_rows).withColumnRenamed("country_id", "issuer_country_risk")
    rows = (per_isin.join(risk, ["business_date", "isin"], "left")
            .join(names, "issuer_country_risk", "left"))
    return rows.groupBy("business_date", "country_name").agg(
        F.sum("positions").alias("positions"), F.sum("market_value").alias("market_value"),
        F.sum("gross_value").alias("gross_value"))


def unmatched_position_securities(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Positions whose isin is missing from the same day's security master, per isin."""
    per_book = history.groupBy("business_date", "isin", "book_name").agg(F.count(F.lit(1)).alias("n"))
    known = securities.select("business_date", "isin").distinct()
    missing = per_book.join(known, ["business_date", "isin"], "left_anti")
    return missing.groupBy("business_date", "isin").agg(
        F.sum("n").alias("positions"), F.count(F.lit(1)).alias("books"))


ENRICH_ATTRS = ["sdr_id", "issuer_name", "s_p_lt_rating", "coupon_maturity_date"]


def enrich_positions(rows: DataFrame, securities: DataFrame) -> DataFrame:
    """``rows`` with the matching security: by isin, else cusip, else bloomberg id.

    Each distinct set of identifiers is resolved once. Blank identifiers take
    no part in the search, however many rows have them.
    """
    idents = ["isin", "cusip", "bloomberg"]

    def listed(df: DataFrame, *keep: str) -> DataFrame:
        named = F.array(*[F.struct(F.lit(rank).alias("rank"), F.col(c).alias("ident")) for rank, c in enumerate(idents)])
        return df.select("business_date", *keep, F.explode(F.filter(named, lambda x: x["ident"] != "")).alias("_id")) \
            .select("business_date", *keep, "_id.*")

    known = smallest_by(listed(securities, *ENRICH_ATTRS), ["business_date", "rank", "ident"], ["sdr_id"], ENRICH_ATTRS)
    wanted = listed(rows.select("business_date", *idents).distinct(), *idents)
    match = F.min_by(F.struct(F.element_at(F.array(*map(F.lit, idents)), F.col("rank") + 1).alias("matched_by"), *ENRICH_ATTRS),
                     "rank").alias("_m")
    found = wanted.join(known, ["business_date", "rank", "ident"]).groupBy("business_date", *idents).agg(match)
    out = rows.join(found, ["business_date", *idents], "left")
    return out.withColumns({
        "matched_by": F.col("_m.matched_by"), "sdr_id": F.col("_m.sdr_id"), "issuer_name": F.col("_m.issuer_name"),
        "s_p_lt_rating": F.col("_m.s_p_lt_rating"),
        "maturity_date": parse_mdy(F.col("_m.coupon_maturity_date")),
    }).drop("_m")


def security_enrichment(history: DataFrame, securities: DataFrame) -> DataFrame:
    return enrich_positions(history, securities).select(
        "line_id", "matched_by", "sdr_id", "issuer_name", "s_p_lt_rating", "maturity_date")


def whole_years_between(start: Column, end: Column) -> Column:
    """Largest n with start + n years not after end (end >= start)."""
    n = F.year(end) - F.year(start)
    return F.when(F.add_months(start, n * 12) > end, n - 1).otherwise(n)


def maturity_ladder(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Face position per book bucketed by whole years to the security's maturity."""
    held = history.groupBy("business_date", "book_name", "isin", "cusip", "bloomberg").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("face_qty").alias("face"))
    rows = enrich_positions(held, securities)
    m, b = F.col("maturity_date"), F.col("business_date")
    years = whole_years_between(b, m)
    bucket = (F.when(m.isNull(), "unknown").when(m < b, "matured")
              .when(years < 1, "0-1").when(years < 3, "1-3").when(years < 5, "3-5")
              .when(years < 10, "5-10").otherwise("10+"))
    return rows.withColumn("bucket", bucket).groupBy("business_date", "book_name", "bucket").agg(
        F.sum("positions").alias("positions"), F.sum("face").alias("face"))


# --- consistency checks -----------------------------------------------------------------

def orphan_books(books: DataFrame, clients: DataFrame) -> DataFrame:
    """Book rows whose client is empty or absent from the same day's client file."""
    rows = books.select("business_date", "book_id", "book_name", "client_id").distinct()
    known = clients.select("business_date", "client_id").distinct().withColumn("_known", F.lit(True))
    joined = rows.join(known, ["business_date", "client_id"], "left")
    reason = F.when(F.col("client_id") == "", "empty").when(F.col("_known").isNull(), "unknown")
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("business_date", "book_id", "book_name", "client_id", "reason"))


def client_country_check(clients: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Clients whose country id is empty or not in the country table, per business date."""
    rows = clients.select("business_date", "client_id", "country_id").distinct()
    known = bounded_broadcast(country_rows.select("country_id").distinct()
                              .withColumn("_known", F.lit(True)))
    joined = rows.join(known, "country_id", "left")
    reason = F.when(F.col("country_id") == "", "empty").when(F.col("_known").isNull(), "unknown")
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("business_date", "client_id", "country_id", "reason"))


# --- masters: upsert and validity-interval history --------------------------------------

SECURITY_MASTER_ATTRS = ["isin", "issuer_name", "s_p_lt_rating", "moodys_it_rating", "coupon_maturity_date"]


def _day_rows_smallest(rows: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Per business date and key, the smallest row by ``order_cols`` (distinct rows)."""
    return smallest_by(rows, ["business_date", key], order_cols)


def master_from_history(day_rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The master after upserting every day in date order, computed in one aggregation.

    The latest day's attributes win, first and last sightings are the min and
    max dates: exactly what merging day after day produces.
    """
    latest = F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col("business_date")).alias("_latest")
    agg = day_rows.groupBy(key).agg(latest, F.min("business_date").alias("first_seen"),
                                    F.max("business_date").alias("last_seen"))
    return agg.select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "first_seen", "last_seen")


def security_day_rows(securities: DataFrame) -> DataFrame:
    """One row per sdr_id and business date for the security master."""
    return _day_rows_smallest(securities, "sdr_id", SECURITY_COLUMNS)


BOOK_MASTER_ATTRS = ["book_name", "client_id"]


def book_day_rows(books: DataFrame) -> DataFrame:
    """One row per book_id and business date for the book master."""
    return _day_rows_smallest(books, "book_id", BOOK_MASTER_ATTRS)


def business_day_index(days: DataFrame) -> DataFrame:
    """Business dates numbered in order, with the next date. Bounded by the calendar."""
    w = Window.orderBy("business_date")
    return F.broadcast(days.select("business_date").distinct()
                       .withColumn("_idx", F.row_number().over(w))
                       .withColumn("_next_day", F.lead("business_date").over(w)))


def validity_intervals(day_rows: DataFrame, key: str, tracked: list[str], all_days: DataFrame) -> DataFrame:
    """Runs of consecutive business dates with unchanged tracked values, per key.

    valid_to is the business date after a run's last day, null when the run
    lasts to the last date. A key absent for a day starts a new run on return.
    """
    idx = business_day_index(all_days)
    rows = day_rows.join(idx, "business_date")
    w = Window.partitionBy(key).orderBy("_idx")
    vals = F.struct(*[F.col(c) for c in tracked])
    prev_idx, prev_vals = F.lag("_idx").over(w), F.lag(vals).over(w)
    starts = rows.withColumn("_start", F.when(
        prev_idx.isNull() | (prev_idx != F.col("_idx") - 1) | ~prev_vals.eqNullSafe(vals), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = runs.groupBy(key, "_run").agg(
        F.min("business_date").alias("valid_from"),
        F.max_by(F.col("_next_day"), F.col("_idx")).alias("valid_to"),
        F.first(vals).alias("_vals"))
    return agg.select(key, *[F.col(f"_vals.{c}").alias(c) for c in tracked], "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


CLIENT_TRACKED = ["display_name", "parent_client_id", "parent_display_name", "country_id"]
SECURITY_TRACKED = ["isin", "issuer_name", "coupon_rate", "coupon_maturity_date", "s_p_lt_rating",
                    "moodys_it_rating", "fitch_it_rating"]


def tracked_client_rows(clients: DataFrame) -> DataFrame:
    """One row per client and business date with the tracked values, header rows excluded."""
    rows = clients.where(_not_header_any_case("client_id", "client_id"))
    return _day_rows_smallest(rows, "client_id", CLIENT_TRACKED)


def tracked_security_rows(securities: DataFrame) -> DataFrame:
    """One row per security and business date with the tracked values, header rows excluded."""
    rows = securities.where(_not_prefix_any_case("issue_name", "issue_name"))
    return _day_rows_smallest(rows, "sdr_id", SECURITY_TRACKED)


def security_rating_changes(scd2: DataFrame) -> DataFrame:
    """Rating changes between a history row and the row it directly follows."""
    w = Window.partitionBy("sdr_id").orderBy("valid_from")
    cols = {"s_p": "s_p_lt_rating", "moodys": "moodys_it_rating", "fitch": "fitch_it_rating"}
    prev = scd2.select("sdr_id", "valid_from", "valid_to", *cols.values(),
                       F.lag("valid_to").over(w).alias("_prev_to"),
                       *[F.lag(c).over(w).alias(f"_old_{k}") for k, c in cols.items()])
    changed = F.lit(False)
    for k, c in cols.items():
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{k}"))
    rows = prev.where((F.col("_prev_to") == F.col("valid_from")) & changed)
    out = [F.col("sdr_id"), F.col("valid_from").alias("business_date")]
    for k, c in cols.items():
        out += [F.col(f"_old_{k}").alias(f"old_{k}"), F.col(c).alias(f"new_{k}")]
    return rows.select(*out)


def rating_distribution(securities: DataFrame) -> DataFrame:
    """Securities per agency rating and business date, one row per sdr_id and day."""
    rows = securities.where(_not_prefix_any_case("issue_name", "issue_name"))
    day_rows = _day_rows_smallest(rows, "sdr_id", SECURITY_COLUMNS)
    stacked = day_rows.select("business_date", F.explode(F.array(
        F.struct(F.lit("s_p").alias("agency"), F.col("s_p_lt_rating").alias("rating")),
        F.struct(F.lit("moodys").alias("agency"), F.col("moodys_it_rating").alias("rating")),
        F.struct(F.lit("fitch").alias("agency"), F.col("fitch_it_rating").alias("rating")))).alias("r"))
    return stacked.groupBy("business_date", F.col("r.agency").alias("agency"),
                           F.col("r.rating").alias("rating")).agg(F.count(F.lit(1)).alias("securities"))


def security_additions_removals(securities: DataFrame) -> DataFrame:
    """sdr_ids added to or removed from the master between consecutive business dates."""
    rows = securities.where(_not_prefix_any_case("issue_name", "issue_name")) \
        .select("business_date", "sdr_id").distinct()
    idx = business_day_index(securities)
    cur = rows.join(idx, "business_date").select("sdr_id", "_idx", "business_date")
    prev = rows.join(idx, "business_date").select(
        "sdr_id", (F.col("_idx") + 1).alias("_idx"), F.lit(True).alias("_before"))
    both = cur.withColumn("_now", F.lit(True)).join(prev, ["sdr_id", "_idx"], "full")
    dated = both.join(idx.select("_idx", F.col("business_date").alias("_d")), "_idx")
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
    return (dated.where(F.col("_idx") > 1).withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(F.col("_d").alias("business_date"), "sdr_id", "change"))


# --- client hierarchy ----------------------------------------------------------------

def latest_date(rows: DataFrame) -> _dt.date:
    """The latest business date: one scalar."""
    return rows.agg(F.max("business_date")).collect()[0][0]


def latest_day_rows(rows: DataFrame) -> DataFrame:
    """Rows of the latest business date; the date becomes a literal filter pushed to the scan."""
    return rows.where(F.col("business_date") == F.lit(latest_date(rows)))


def client_parents(clients: DataFrame) -> DataFrame:
    """The latest day's client -> parent links, header-like rows excluded."""
    rows = latest_day_rows(clients).where(_not_header_any_case("client_id", "client_id"))
    return smallest_by(rows, ["client_id"], ["parent_client_id"])


def client_hierarchy_closure(clients: DataFrame) -> DataFrame:
    """Ultimate parent and depth of every client, by pointer doubling.

    Each round joins the link table with itself, doubling how far every open
    client has looked, so a chain of length L is resolved after about log2(L)
    rounds and no acyclic chain over n clients needs more than log2(n) + 1.
    Each round is checkpointed to cut the lineage. A client still open after
    that bound is in, or leads into, a cycle.
    """
    import math
    links = client_parents(clients).checkpoint()
    n = links.count()
    max_rounds = math.ceil(math.log2(n + 1)) + 2
    ids = links.select(F.col("client_id").alias("parent_client_id"), F.lit(True).alias("_known"))
    s = links.join(ids, "parent_client_id", "left")
    top = F.col("parent_client_id") == F.col("client_id")
    broken = (F.col("parent_client_id") == "") | F.col("parent_client_id").isNull() | F.col("_known").isNull()
    state = s.select(
        "client_id",
        F.when(top | broken, F.col("client_id")).otherwise(F.col("parent_client_id")).alias("jump"),
        F.when(top | broken, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(top, "ok").when(broken, "broken").alias("term"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        if state.where(F.col("term").isNull()).limit(1).count() == 0:
            break
        nxt = state.select(F.col("client_id").alias("jump"), F.col("jump").alias("j2"),
                           F.col("dist").alias("d2"), F.col("term").alias("t2"))
        joined = state.join(nxt, "jump", "left")
        open_ = F.col("term").isNull()
        state = joined.select(
            "client_id",
            F.when(open_, F.col("j2")).otherwise(F.col("jump")).alias("jump"),
            F.when(open_, F.col("dist") + F.col("d2")).otherwise(F.col("dist")).alias("dist"),
            F.when(open_, F.col("t2")).otherwise(F.col("term")).alias("term")).checkpoint()
    status = F.coalesce(F.col("term"), F.lit("cycle"))
    cyc = F.col("term").isNull()
    return state.select("client_id",
                        F.when(cyc, F.lit(None).cast(StringType())).otherwise(F.col("jump")).alias("ultimate_parent"),
                        F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
                        status.alias("status"))


def parent_client_rollup(exposure: DataFrame, closure: DataFrame) -> DataFrame:
    """One day's client exposure rolled up to ultimate parents."""
    rows = exposure.join(closure.select("client_id", "ultimate_parent"), "client_id", "left")
    return rows.groupBy("ultimate_parent").agg(
        F.countDistinct("client_id").alias("clients"), F.sum("positions").alias("positions"),
        F.sum("market_value").alias("market_value"), F.sum("gross_value").alias("gross_value"))


# --- identifiers ---------------------------------------------------------------------

def identifier_edges(securities: DataFrame, history: DataFrame) -> DataFrame:
    """Undirected links between non-empty identifiers that share a row."""
    triples = securities.select("isin", "cusip", "bloomberg").unionByName(
        history.select("isin", "cusip", "bloomberg")).distinct()
    ids = F.filter(F.array("isin", "cusip", "bloomberg"), lambda x: x.isNotNull() & (x != ""))
    arr = triples.select(F.array_distinct(ids).alias("ids")).where(F.size("ids") > 0)
    # Link each identifier to the row's first one: a star per row keeps the component.
    return arr.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).distinct()


def security_identity_clusters(securities: DataFrame, history: DataFrame) -> DataFrame:
    labels = connected_components(identifier_edges(securities, history))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("identifier"),
                                              F.col("label").alias("cluster"), "size")


# --- names ---------------------------------------------------------------------------

def _name_key(names: pd.Series) -> pd.Series:
    """NFKC, trim, collapse inner white space, case-fold: one Arrow batch at a time."""
    import re
    import unicodedata
    ws = re.compile(r"\s+")

    def one(s):
        if s is None:
            return None
        return ws.sub(" ", unicodedata.normalize("NFKC", s).strip()).casefold()
    return names.map(one)


def _name_key_udf():
    from pyspark.sql.functions import pandas_udf
    return pandas_udf(_name_key, StringType())


def duplicate_client_names(clients: DataFrame) -> DataFrame:
    """Distinct client ids of the latest day whose normalized display names collide.

    The key is NFKC-normalized, trimmed, white space collapsed and case-folded,
    computed by a vectorized Arrow UDF (Spark has no NFKC or full case fold).
    """
    rows = latest_day_rows(clients).where(_not_header_any_case("client_id", "client_id")) \
        .select("client_id", "display_name").distinct()
    keyed = rows.withColumn("name_key", _name_key_udf()("display_name")) \
        .select("client_id", "name_key").distinct()
    sizes = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") > 1)
    return keyed.join(sizes, "name_key").select("client_id", "name_key", "group_size")


# Reference SQL (DuckDB dialect) for the country table.
LOAD_COUNTRIES_SQL = r"""
SELECT f[1] AS country_id, f[2] AS country_name, f[3] AS isd_code, f[4] AS currency_name,
       f[5] AS currency_symbol
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM country_lines)
"""

# The standardized rows of every business date, per reference feed, as DuckDB
# CTEs over the delivered tables: latest delivery per sender and day, split on
# every comma, header rule applied.
REFERENCE_ROWS_SQL = r"""
WITH _bf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM book_lines)
),
books AS (
  SELECT business_date, f[1] AS book_id, f[2] AS book_name, f[3] AS client_id FROM (
    SELECT l.business_date, string_split(l.line, ',') AS f FROM book_lines l
    JOIN _bf ON l.file_name = _bf.file_name AND l.delivered_at = _bf.delivered_at AND _bf.rk = 1)
  WHERE NOT starts_with(f[1], 'book_id')
),
_sf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM security_lines)
),
securities AS (
  SELECT business_date, f[1] AS issue_name, f[2] AS sdr_id, f[5] AS issuer_name,
         f[7] AS coupon_maturity_date, f[8] AS coupon_rate, f[9] AS isin, f[10] AS cusip, f[11] AS bloomberg,
         f[12] AS fitch_it_rating, f[16] AS s_p_lt_rating, f[18] AS moodys_it_rating,
         f[21] AS issuer_country_risk, f AS fields
  FROM (
    SELECT l.business_date, string_split(l.line, ',') AS f FROM security_lines l
    JOIN _sf ON l.file_name = _sf.file_name AND l.delivered_at = _sf.delivered_at AND _sf.rk = 1)
  WHERE NOT starts_with(f[1], 'issue_name')
),
_cf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM client_lines)
),
clients AS (
  SELECT business_date, f[1] AS client_id, f[2] AS display_name, f[3] AS parent_client_id,
         f[4] AS parent_display_name, f[5] AS country_id FROM (
    SELECT l.business_date, string_split(l.line, ',') AS f FROM client_lines l
    JOIN _cf ON l.file_name = _cf.file_name AND l.delivered_at = _cf.delivered_at AND _cf.rk = 1)
  WHERE f[1] <> 'client_id'
),
countries AS (
  SELECT f[1] AS country_id, f[2] AS country_name
  FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM country_lines)
)
"""

ORPHAN_BOOKS_SQL = REFERENCE_ROWS_SQL + """
SELECT DISTINCT b.business_date, b.book_id, b.book_name, b.client_id,
       CASE WHEN b.client_id = '' THEN 'empty' ELSE 'unknown' END AS reason
FROM books b
WHERE b.client_id = '' OR NOT EXISTS (
  SELECT 1 FROM clients c WHERE c.business_date = b.business_date AND c.client_id = b.client_id)
"""

CLIENT_COUNTRY_CHECK_SQL = REFERENCE_ROWS_SQL + """
SELECT DISTINCT c.business_date, c.client_id, c.country_id,
       CASE WHEN c.country_id = '' THEN 'empty' ELSE 'unknown' END AS reason
FROM clients c
WHERE c.country_id = '' OR c.country_id NOT IN (SELECT country_id FROM countries)
"""

BOOK_MASTER_UPSERT_SQL = REFERENCE_ROWS_SQL + """
, day_rows AS (
  SELECT business_date, book_id, book_name, client_id FROM (
    SELECT *, row_number() OVER (PARTITION BY business_date, book_id ORDER BY book_name, client_id) AS r
    FROM books) WHERE r = 1
)
SELECT book_id, arg_max(book_name, business_date) AS book_name, arg_max(client_id, business_date) AS client_id,
       min(business_date) AS first_seen, max(business_date) AS last_seen
FROM day_rows GROUP BY book_id
"""

RATING_DISTRIBUTION_SQL = REFERENCE_ROWS_SQL + """
, day_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_date, sdr_id ORDER BY fields) AS r
    FROM securities WHERE NOT starts_with(lower(issue_name), 'issue_name')) WHERE r = 1
)
SELECT business_date, agency, rating, count(*) AS securities FROM (
  SELECT business_date, 's_p' AS agency, s_p_lt_rating AS rating FROM day_rows
  UNION ALL SELECT business_date, 'moodys', moodys_it_rating FROM day_rows
  UNION ALL SELECT business_date, 'fitch', fitch_it_rating FROM day_rows)
GROUP BY business_date, agency, rating
"""

SECURITY_ADDITIONS_REMOVALS_SQL = REFERENCE_ROWS_SQL + """
, ids AS (
  SELECT DISTINCT business_date, sdr_id FROM securities WHERE NOT starts_with(lower(issue_name), 'issue_name')
),
days AS (
  SELECT business_date, lag(business_date) OVER (ORDER BY business_date) AS prev_date
  FROM (SELECT DISTINCT business_date FROM securities)
)
SELECT d.business_date, i.sdr_id, 'added' AS change FROM days d JOIN ids i ON i.business_date = d.business_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.business_date = d.prev_date AND p.sdr_id = i.sdr_id)
UNION ALL
SELECT d.business_date, p.sdr_id, 'removed' FROM days d JOIN ids p ON p.business_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.business_date = d.business_date AND i.sdr_id = p.sdr_id)
"""

CLIENT_MASTER_SCD2_SQL = REFERENCE_ROWS_SQL + """
, days AS (
  SELECT business_date, row_number() OVER (ORDER BY business_date) AS idx,
         lead(business_date) OVER (ORDER BY business_date) AS next_day
  FROM (SELECT DISTINCT business_date FROM clients)
),
day_rows AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.business_date, c.client_id
           ORDER BY display_name, parent_client_id, parent_display_name, country_id) AS r
    FROM clients c WHERE lower(c.client_id) <> 'client_id') WHERE r = 1
),
marked AS (
  SELECT d.*, days.idx, days.next_day,
    CASE WHEN lag(days.idx) OVER w IS NULL OR lag(days.idx) OVER w <> days.idx - 1
           OR lag(display_name) OVER w IS DISTINCT FROM display_name
           OR lag(parent_client_id) OVER w IS DISTINCT FROM parent_client_id
           OR lag(parent_display_name) OVER w IS DISTINCT FROM parent_display_name
           OR lag(country_id) OVER w IS DISTINCT FROM country_id THEN 1 ELSE 0 END AS start
  FROM day_rows d JOIN days USING (business_date)
  WINDOW w AS (PARTITION BY client_id ORDER BY days.idx)
),
runs AS (
  SELECT *, sum(start) OVER (PARTITION BY client_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT client_id, any_value(display_name) AS display_name, any_value(parent_client_id) AS parent_client_id,
       any_value(parent_display_name) AS parent_display_name, any_value(country_id) AS country_id,
       min(business_date) AS valid_from, arg_max_null(next_day, idx) AS valid_to,
       arg_max_null(next_day, idx) IS NULL AS is_current
FROM runs GROUP BY client_id, run
"""



def _with_history(sql_ctes: str) -> str:
    from feedyard.plans.positions import POSITION_HISTORY_SQL
    return POSITION_HISTORY_SQL + "," + sql_ctes.strip()[len("WITH"):]


# Position history and the reference rows in one WITH clause.
POSITIONS_WITH_REFERENCE_SQL = _with_history(REFERENCE_ROWS_SQL)

CLIENT_EXPOSURE_SQL = POSITIONS_WITH_REFERENCE_SQL + """
, book_client AS (
  SELECT business_date, book_name, min(client_id) AS client_id FROM books WHERE client_id <> ''
  GROUP BY business_date, book_name
)
SELECT h.business_date, bc.client_id, count(*) AS positions, sum(h.market_value) AS market_value,
       sum(abs(h.market_value)) AS gross_value
FROM history h LEFT JOIN book_client bc ON h.business_date = bc.business_date AND h.book_name = bc.book_name
GROUP BY h.business_date, bc.client_id
"""

COUNTRY_RISK_EXPOSURE_SQL = POSITIONS_WITH_REFERENCE_SQL + """
, risk AS (
  SELECT business_date, isin, issuer_country_risk FROM (
    SELECT *, row_number() OVER (PARTITION BY business_date, isin ORDER BY sdr_id, issuer_country_risk) AS r
    FROM securities) WHERE r = 1
),
names AS (SELECT country_id, min(country_name) AS country_name FROM countries GROUP BY country_id)
SELECT h.business_date, n.country_name, count(*) AS positions, sum(h.market_value) AS market_value,
       sum(abs(h.market_value)) AS gross_value
FROM history h
LEFT JOIN risk r ON h.business_date = r.business_date AND h.isin = r.isin
LEFT JOIN names n ON n.country_id = r.issuer_country_risk
GROUP BY h.business_date, n.country_name
"""

UNMATCHED_POSITION_SECURITIES_SQL = POSITIONS_WITH_REFERENCE_SQL + """
SELECT h.business_date, h.isin, count(*) AS positions, count(DISTINCT h.book_name) AS books
FROM history h
WHERE NOT EXISTS (SELECT 1 FROM securities s WHERE s.business_date = h.business_date AND s.isin = h.isin)
GROUP BY h.business_date, h.isin
"""

CLIENT_DOMICILE_EXPOSURE_SQL = POSITIONS_WITH_REFERENCE_SQL + """
, book_client AS (
  SELECT business_date, book_name, min(client_id) AS client_id FROM books WHERE client_id <> ''
  GROUP BY business_date, book_name
),
exposure AS (
  SELECT h.business_date, bc.client_id, count(*) AS positions, sum(h.market_value) AS market_value,
         sum(abs(h.market_value)) AS gross_value
  FROM history h LEFT JOIN book_client bc ON h.business_date = bc.business_date AND h.book_name = bc.book_name
  GROUP BY h.business_date, bc.client_id
),
client_country AS (
  SELECT business_date, client_id, min(country_id) AS country_id FROM clients GROUP BY business_date, client_id
),
names AS (SELECT country_id, min(country_name) AS country_name FROM countries GROUP BY country_id)
SELECT e.business_date, n.country_name, count(DISTINCT e.client_id) AS clients,
       CAST(sum(e.positions) AS BIGINT) AS positions, sum(e.market_value) AS market_value,
       sum(e.gross_value) AS gross_value
FROM exposure e
LEFT JOIN client_country cc ON cc.business_date = e.business_date AND cc.client_id = e.client_id
LEFT JOIN names n ON n.country_id = cc.country_id
GROUP BY e.business_date, n.country_name
"""

SECURITY_ENRICHMENT_SQL = POSITIONS_WITH_REFERENCE_SQL + """
, hist AS (
  SELECT h.*, p.f16 AS cusip, p.f17 AS bloomberg FROM history h
  JOIN (SELECT line_id, string_split(line, ',')[16] AS f16, string_split(line, ',')[17] AS f17
        FROM position_lines) p USING (line_id)
),
by_isin AS (SELECT * FROM (SELECT business_date, isin AS k, sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date,
  row_number() OVER (PARTITION BY business_date, isin ORDER BY sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date) AS r
  FROM securities WHERE isin <> '') WHERE r = 1),
by_cusip AS (SELECT * FROM (SELECT business_date, cusip AS k, sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date,
  row_number() OVER (PARTITION BY business_date, cusip ORDER BY sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date) AS r
  FROM securities WHERE cusip <> '') WHERE r = 1),
by_bbg AS (SELECT * FROM (SELECT business_date, bloomberg AS k, sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date,
  row_number() OVER (PARTITION BY business_date, bloomberg ORDER BY sdr_id, issuer_name, s_p_lt_rating, coupon_maturity_date) AS r
  FROM securities WHERE bloomberg <> '') WHERE r = 1),
m AS (
  SELECT h.line_id, h.business_date, h.book_name, h.face_qty,
    CASE WHEN i.k IS NOT NULL THEN 'isin' WHEN c.k IS NOT NULL THEN 'cusip' WHEN b.k IS NOT NULL THEN 'bloomberg' END AS matched_by,
    coalesce(i.sdr_id, c.sdr_id, b.sdr_id) AS sdr_id,
    CASE WHEN i.k IS NOT NULL THEN i.issuer_name WHEN c.k IS NOT NULL THEN c.issuer_name ELSE b.issuer_name END AS issuer_name,
    CASE WHEN i.k IS NOT NULL THEN i.s_p_lt_rating WHEN c.k IS NOT NULL THEN c.s_p_lt_rating ELSE b.s_p_lt_rating END AS s_p_lt_rating,
    CASE WHEN i.k IS NOT NULL THEN i.coupon_maturity_date WHEN c.k IS NOT NULL THEN c.coupon_maturity_date
         ELSE b.coupon_maturity_date END AS maturity_text
  FROM hist h
  LEFT JOIN by_isin i ON i.business_date = h.business_date AND i.k = h.isin
  LEFT JOIN by_cusip c ON c.business_date = h.business_date AND c.k = h.cusip
  LEFT JOIN by_bbg b ON b.business_date = h.business_date AND b.k = h.bloomberg
),
enriched AS (
  SELECT *, CASE WHEN regexp_full_match(maturity_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(maturity_text, '%m/%d/%Y') AS DATE) END AS maturity_date
  FROM m
)
"""

SECURITY_ENRICHMENT_ROWS_SQL = SECURITY_ENRICHMENT_SQL + """
SELECT line_id, matched_by, sdr_id, issuer_name, s_p_lt_rating, maturity_date FROM enriched
"""

MATURITY_LADDER_SQL = SECURITY_ENRICHMENT_SQL + """
, y AS (
  SELECT *, CASE WHEN maturity_date IS NULL THEN NULL
                 WHEN business_date + to_years(CAST(year(maturity_date) - year(business_date) AS INTEGER)) > maturity_date
                 THEN year(maturity_date) - year(business_date) - 1
                 ELSE year(maturity_date) - year(business_date) END AS years
  FROM enriched
)
SELECT business_date, book_name,
  CASE WHEN maturity_date IS NULL THEN 'unknown' WHEN maturity_date < business_date THEN 'matured'
       WHEN years < 1 THEN '0-1' WHEN years < 3 THEN '1-3' WHEN years < 5 THEN '3-5'
       WHEN years < 10 THEN '5-10' ELSE '10+' END AS bucket,
  count(*) AS positions, CAST(sum(face_qty) AS BIGINT) AS face
FROM y GROUP BY ALL
"""

SECURITY_MASTER_UPSERT_SQL = REFERENCE_ROWS_SQL + """
, day_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_date, sdr_id ORDER BY fields) AS r
                 FROM securities) WHERE r = 1
)
SELECT sdr_id, arg_max(isin, business_date) AS isin, arg_max(issuer_name, business_date) AS issuer_name,
       arg_max(s_p_lt_rating, business_date) AS s_p_lt_rating,
       arg_max(moodys_it_rating, business_date) AS moodys_it_rating,
       arg_max(coupon_maturity_date, business_date) AS coupon_maturity_date,
       min(business_date) AS first_seen, max(business_date) AS last_seen,
       max(business_date) = (SELECT max(business_date) FROM securities) AS active
FROM day_rows GROUP BY sdr_id
"""

SECURITY_MASTER_SCD2_SQL = REFERENCE_ROWS_SQL + """
, days AS (
  SELECT business_date, row_number() OVER (ORDER BY business_date) AS idx,
         lead(business_date) OVER (ORDER BY business_date) AS next_day
  FROM (SELECT DISTINCT business_date FROM securities)
),
day_rows AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.business_date, s.sdr_id ORDER BY isin, issuer_name, coupon_rate,
           coupon_maturity_date, s_p_lt_rating, moodys_it_rating, fitch_it_rating) AS r
    FROM securities s WHERE NOT starts_with(lower(s.issue_name), 'issue_name')) WHERE r = 1
),
marked AS (
  SELECT d.*, days.idx, days.next_day,
    CASE WHEN lag(days.idx) OVER w IS NULL OR lag(days.idx) OVER w <> days.idx - 1
           OR lag(isin) OVER w IS DISTINCT FROM isin OR lag(issuer_name) OVER w IS DISTINCT FROM issuer_name
           OR lag(coupon_rate) OVER w IS DISTINCT FROM coupon_rate
           OR lag(coupon_maturity_date) OVER w IS DISTINCT FROM coupon_maturity_date
           OR lag(s_p_lt_rating) OVER w IS DISTINCT FROM s_p_lt_rating
           OR lag(moodys_it_rating) OVER w IS DISTINCT FROM moodys_it_rating
           OR lag(fitch_it_rating) OVER w IS DISTINCT FROM fitch_it_rating THEN 1 ELSE 0 END AS start
  FROM day_rows d JOIN days USING (business_date)
  WINDOW w AS (PARTITION BY sdr_id ORDER BY days.idx)
),
runs AS (SELECT *, sum(start) OVER (PARTITION BY sdr_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM marked),
scd2 AS (
  SELECT sdr_id, any_value(isin) AS isin, any_value(issuer_name) AS issuer_name, any_value(coupon_rate) AS coupon_rate,
         any_value(coupon_maturity_date) AS coupon_maturity_date, any_value(s_p_lt_rating) AS s_p_lt_rating,
         any_value(moodys_it_rating) AS moodys_it_rating, any_value(fitch_it_rating) AS fitch_it_rating,
         min(business_date) AS valid_from, arg_max_null(next_day, idx) AS valid_to,
         arg_max_null(next_day, idx) IS NULL AS is_current
  FROM runs GROUP BY sdr_id, run
)
"""

SECURITY_MASTER_SCD2_ROWS_SQL = SECURITY_MASTER_SCD2_SQL + "SELECT * FROM scd2"

SECURITY_RATING_CHANGES_SQL = SECURITY_MASTER_SCD2_SQL + """
SELECT cur.sdr_id, cur.valid_from AS business_date, prev.s_p_lt_rating AS old_s_p, cur.s_p_lt_rating AS new_s_p,
       prev.moodys_it_rating AS old_moodys, cur.moodys_it_rating AS new_moodys,
       prev.fitch_it_rating AS old_fitch, cur.fitch_it_rating AS new_fitch
FROM scd2 cur JOIN scd2 prev ON prev.sdr_id = cur.sdr_id AND prev.valid_to = cur.valid_from
WHERE prev.s_p_lt_rating IS DISTINCT FROM cur.s_p_lt_rating
   OR prev.moodys_it_rating IS DISTINCT FROM cur.moodys_it_rating
   OR prev.fitch_it_rating IS DISTINCT FROM cur.fitch_it_rating
"""

CLIENT_HIERARCHY_CLOSURE_SQL = "WITH RECURSIVE" + REFERENCE_ROWS_SQL.strip()[len("WITH"):] + """
, last_day AS (
  SELECT client_id, min(parent_client_id) AS parent FROM clients
  WHERE business_date = (SELECT max(business_date) FROM clients) AND lower(client_id) <> 'client_id'
  GROUP BY client_id
),
walk AS (
  SELECT client_id AS start, client_id AS node, 0 AS depth, [client_id] AS seen FROM last_day
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1, list_append(w.seen, l.parent)
  FROM walk w JOIN last_day l ON l.client_id = w.node
  WHERE l.parent <> l.client_id AND l.parent IN (SELECT client_id FROM last_day)
    AND NOT list_contains(w.seen, l.parent)
),
ends AS (
  SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY start
)
SELECT e.start AS client_id, e.node AS ultimate_parent, CAST(e.depth AS INTEGER) AS depth,
  CASE WHEN l.parent = l.client_id THEN 'ok'
       WHEN l.parent = '' OR l.parent NOT IN (SELECT client_id FROM last_day) THEN 'broken'
       ELSE 'cycle' END AS status
FROM ends e JOIN last_day l ON l.client_id = e.node
"""

PARENT_CLIENT_ROLLUP_SQL = "WITH RECURSIVE" + POSITIONS_WITH_REFERENCE_SQL.strip()[len("WITH"):] + """
, last_day AS (
  SELECT client_id, min(parent_client_id) AS parent FROM clients
  WHERE business_date = (SELECT max(business_date) FROM clients) AND lower(client_id) <> 'client_id'
  GROUP BY client_id
),
walk AS (
  SELECT client_id AS start, client_id AS node, 0 AS depth, [client_id] AS seen FROM last_day
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1, list_append(w.seen, l.parent)
  FROM walk w JOIN last_day l ON l.client_id = w.node
  WHERE l.parent <> l.client_id AND l.parent IN (SELECT client_id FROM last_day)
    AND NOT list_contains(w.seen, l.parent)
),
ends AS (SELECT start, arg_max(node, depth) AS node FROM walk GROUP BY start),
closure AS (
  SELECT e.start AS client_id,
         CASE WHEN l.parent = l.client_id OR l.parent = '' OR l.parent NOT IN (SELECT client_id FROM last_day)
              THEN e.node END AS ultimate_parent
  FROM ends e JOIN last_day l ON l.client_id = e.node
),
book_client AS (
  SELECT business_date, book_name, min(client_id) AS client_id FROM books WHERE client_id <> ''
  GROUP BY business_date, book_name
),
exposure AS (
  SELECT h.business_date, bc.client_id, count(*) AS positions, sum(h.market_value) AS market_value,
         sum(abs(h.market_value)) AS gross_value
  FROM history h LEFT JOIN book_client bc ON h.business_date = bc.business_date AND h.book_name = bc.book_name
  WHERE h.business_date = (SELECT max(business_date) FROM history)
  GROUP BY h.business_date, bc.client_id
)
SELECT c.ultimate_parent, count(DISTINCT e.client_id) AS clients, CAST(sum(e.positions) AS BIGINT) AS positions,
       sum(e.market_value) AS market_value, sum(e.gross_value) AS gross_value
FROM exposure e LEFT JOIN closure c ON c.client_id = e.client_id
GROUP BY c.ultimate_parent
"""
