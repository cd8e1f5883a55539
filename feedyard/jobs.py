"""Entry points: each job takes a session and the folder holding the delivered tables.

Every function reads the tables it needs from ``<tables_dir>/<name>.parquet``
and returns a DataFrame. Jobs that land or publish data write into a fresh
warehouse folder under the session's shared folder (``spark.checkpoint.dir``)
and return what they read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.feeds import BOOKS, CLIENTS, POSITION_A_COLUMNS, POSITIONS_A, POSITIONS_B, SECURITIES
from feedyard.functions.rundate import RunDate
from feedyard.plans import deliveries as D
from feedyard.plans import inventory as I
from feedyard.plans import landing as L
from feedyard.plans import masters as M
from feedyard.plans import positions as P
from feedyard.plans import quotes as Q
from feedyard.plans import reference as R
from feedyard.plans import ticker_files as T
from feedyard.plans import valuation as V
from feedyard.session import apply_job_conf, join_path, new_run_dir
from feedyard.sinks.writes import current_version, write_snapshot
from feedyard.sources.deliveries import read_table

DATED = ["position_lines", "client_lines", "book_lines", "security_lines"]


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    apply_job_conf(spark)
    return {n: read_table(spark, tables_dir, n) for n in names}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, name)


def _run_date(lines: DataFrame, run_date: str | None) -> RunDate:
    return RunDate.parse(run_date) if run_date else RunDate(L.latest_business_date(lines))


# --- landing and publishing ---------------------------------------------------------

def _land_all(spark: SparkSession, tables_dir: str, layout, label: str) -> DataFrame:
    table = L.TABLE_OF_FEED[layout.name]
    lines = L.feed_lines(_table(spark, tables_dir, table), layout)
    root = new_run_dir(spark, label)
    L.land_lines(spark, lines, layout, root)
    L.record_landed_days(spark, lines, root, layout, f"landing_{layout.name}")
    return L.read_landing(spark, root, layout)


def land_positions_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's feed A positions; return the landing table read back."""
    return _land_all(spark, tables_dir, POSITIONS_A, "land_positions_a")


def land_positions_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's feed B positions (other days are never erased)."""
    return _land_all(spark, tables_dir, POSITIONS_B, "land_positions_b")


def reset_positions_b_landing(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Replace the feed B landing table, which holds every day, by one day's file; all other days go."""
    lines = _table(spark, tables_dir, "position_lines")
    path = join_path(new_run_dir(spark, "reset_positions_b_landing"), "positions_b")
    L.replace_landing(spark, lines, POSITIONS_B, path)
    return L.replace_landing(spark, lines, POSITIONS_B, path, _run_date(lines, run_date).day)


def land_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's client file."""
    return _land_all(spark, tables_dir, CLIENTS, "land_clients")


def _standardize_landed(spark: SparkSession, tables_dir: str, layout, run_date: str | None) -> DataFrame:
    lines = _table(spark, tables_dir, L.TABLE_OF_FEED[layout.name])
    rd = _run_date(lines, run_date)
    root = new_run_dir(spark, f"standardize_{layout.name}")
    L.land_feed_days(spark, lines, layout, root, [rd.day])
    L.standardize_landed(spark, root, layout, rd)
    return L.read_snapshot(spark, root, layout.name)


def standardize_positions_a(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return _standardize_landed(spark, tables_dir, POSITIONS_A, run_date)


def standardize_positions_b(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return _standardize_landed(spark, tables_dir, POSITIONS_B, run_date)


def standardize_clients(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return _standardize_landed(spark, tables_dir, CLIENTS, run_date)


def _standardize_text(spark: SparkSession, tables_dir: str, layout, order, run_date: str | None) -> DataFrame:
    lines = _table(spark, tables_dir, L.TABLE_OF_FEED[layout.name])
    rd = _run_date(lines, run_date)
    root = new_run_dir(spark, f"standardize_{layout.name}")
    res = L.standardize_text_day(spark, L.day_text_lines(lines, layout, rd), layout, root, rd, order)
    L.log_snapshot_run(spark, root, res, rd)
    return L.read_snapshot(spark, root, layout.name)


def standardize_books(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return _standardize_text(spark, tables_dir, BOOKS, ("year", "month", "date"), run_date)


def standardize_securities(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return _standardize_text(spark, tables_dir, SECURITIES, ("date", "month", "year"), run_date)


def load_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _table(spark, tables_dir, "country_lines")
    root = new_run_dir(spark, "load_countries")
    L.load_countries(spark, lines, root)
    return L.read_snapshot(spark, root, "countries")


def count_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.count_data_rows(_table(spark, tables_dir, "position_lines"))


def daily_load(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    tables = _tables(spark, tables_dir, DATED)
    rd = _run_date(tables["position_lines"], run_date)
    return L.daily_load(spark, tables, new_run_dir(spark, "daily_load"), rd)


def daily_load_restart(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                       stopped_after: int = 4) -> DataFrame:
    """A daily load stopped after ``stopped_after`` steps, then run again to the end."""
    tables = _tables(spark, tables_dir, DATED)
    rd = _run_date(tables["position_lines"], run_date)
    root = new_run_dir(spark, "daily_load_restart")
    L.daily_load(spark, tables, root, rd, stop_after=stopped_after)
    return L.daily_load(spark, tables, root, rd)


def backfill_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir, DATED)
    return L.backfill(spark, tables, new_run_dir(spark, "backfill"))


def reland_corrected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _table(spark, tables_dir, "position_lines")
    return L.reland_in_arrival_order(spark, lines, new_run_dir(spark, "reland"))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir, ["position_lines", "client_lines"])
    return L.landing_reconciliation(spark, tables, new_run_dir(spark, "reconcile"))


# --- deliveries and line quality -----------------------------------------------------

def latest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_deliveries(_tables(spark, tables_dir, DATED))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_deliveries(_tables(spark, tables_dir, DATED))


def delivery_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.delivery_sla_report(_tables(spark, tables_dir, DATED))


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.feed_field_profile(_tables(spark, tables_dir, DATED))


def validate_position_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every latest-delivery position line; write ok and quarantined lines in one pass."""
    lines = _table(spark, tables_dir, "position_lines")
    path = join_path(new_run_dir(spark, "validate"), "routed_lines")
    D.route_position_lines(lines, path)
    return D.read_routed_lines(spark, path).select("line_id", "feed", "business_date", "status")


def dedupe_position_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedupe_position_lines(_table(spark, tables_dir, "position_lines"))


def surviving_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.surviving_header_rows(_tables(spark, tables_dir, DATED))


# --- positions ----------------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.position_history(_table(spark, tables_dir, "position_lines"))


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history of all days, written partitioned by business date and read back."""
    path = join_path(new_run_dir(spark, "position_history"), "position_history")
    P.write_position_history(P.history_view(_history(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*P.HISTORY_COLUMNS)


def book_exposure_daily(spark, tables_dir):
    return P.book_exposure_daily(_history(spark, tables_dir))


def currency_exposure(spark, tables_dir):
    return P.currency_exposure(_history(spark, tables_dir))


def book_pnl_daily(spark, tables_dir):
    return P.book_pnl_daily(_history(spark, tables_dir))


def book_trade_activity(spark, tables_dir):
    return P.book_trade_activity(_history(spark, tables_dir))


def intraday_position_change(spark, tables_dir):
    return P.intraday_position_change(_history(spark, tables_dir))


def trade_count_breaks(spark, tables_dir):
    return P.trade_count_breaks(_history(spark, tables_dir))


def stale_position_dates(spark, tables_dir):
    return P.stale_position_dates(_history(spark, tables_dir))


def bid_ask_spread_by_security(spark, tables_dir):
    return P.bid_ask_spread_by_security(_history(spark, tables_dir))


def coupon_calendar(spark, tables_dir):
    return P.coupon_calendar(_history(spark, tables_dir))


def top_books_by_exposure(spark, tables_dir):
    return P.top_books_by_exposure(_history(spark, tables_dir))


def top_securities_by_holding(spark, tables_dir):
    return P.top_securities_by_holding(_history(spark, tables_dir))


def book_concentration_hhi(spark, tables_dir):
    return P.book_concentration_hhi(_history(spark, tables_dir))


def approx_distinct_securities_per_book(spark, tables_dir):
    return P.approx_distinct_securities_per_book(_history(spark, tables_dir))


def sample_positions_by_book(spark, tables_dir):
    return P.sample_positions_by_book(_history(spark, tables_dir))


def position_limit_breaches(spark, tables_dir):
    return P.position_limit_breaches(_history(spark, tables_dir), _table(spark, tables_dir, "book_limits"))


def restated_book_exposure(spark, tables_dir):
    return P.restated_book_exposure(_table(spark, tables_dir, "position_lines"))


def value_unpriced_positions(spark, tables_dir):
    return P.value_unpriced_positions(_history(spark, tables_dir))


def explain_book_value_changes(spark, tables_dir):
    return V.explain_book_value_changes(_history(spark, tables_dir))


def aged_inventory(spark, tables_dir):
    return I.aged_inventory(_history(spark, tables_dir))


def internal_netting_matches(spark, tables_dir):
    return I.internal_netting_matches(_history(spark, tables_dir))


def historical_var_by_book(spark, tables_dir):
    return V.historical_var_by_book(_history(spark, tables_dir))


def position_mart(spark, tables_dir, name: str = "position_mart"):
    """Positions with client, security and countries, stored by business date and read back by name."""
    t = _tables(spark, tables_dir, [*DATED, "country_lines"])
    rows = V.position_mart(P.position_history(t["position_lines"]), R.books_by_day(t["book_lines"]), R.clients_by_day(t["client_lines"]),
                           R.securities_by_day(t["security_lines"]), R.countries(t["country_lines"]))
    V.publish_mart(rows, L.snapshot_path(new_run_dir(spark, "position_mart"), name), name)
    return spark.table(name)


def position_day_over_day_change(spark, tables_dir):
    return P.position_day_over_day_change(_history(spark, tables_dir))


def _snapshot_a_rows(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The feed A standardized rows of a run date (default the latest), computed in place."""
    lines = _table(spark, tables_dir, "position_lines")
    rd = _run_date(lines, run_date)
    day = L.day_text_lines(lines, POSITIONS_A, rd)
    return L.standardized_rows_of_lines(day, POSITIONS_A).select(*POSITION_A_COLUMNS)


def preview_snapshot(spark, tables_dir):
    """Up to 20 rows of the latest feed A snapshot, published and read back."""
    from feedyard.operators.records import preview
    snap = standardize_positions_a(spark, tables_dir)
    return preview(snap)


def integer_mean_position(spark, tables_dir):
    from feedyard.functions.parse import parse_long
    rows = _snapshot_a_rows(spark, tables_dir)
    return P.integer_mean_by_key(rows, "book_name", parse_long(F.col("full_current_net_position")))


def position_key_concat(spark, tables_dir):
    from feedyard.functions.text import concat_text
    rows = _snapshot_a_rows(spark, tables_dir)
    return rows.select("firm_identifier", "book_name", "isin",
                       concat_text("book_name", "isin").alias("position_key"))


def unify_position_feeds(spark, tables_dir, run_date: str | None = None):
    lines = _table(spark, tables_dir, "position_lines")
    rd = _run_date(lines, run_date)
    parts = []
    for layout in (POSITIONS_A, POSITIONS_B):
        rows = L.standardized_rows_of_lines(L.day_text_lines(lines, layout, rd), layout)
        renamed = rows.select(*[F.col(b).alias(a) for a, b in zip(POSITION_A_COLUMNS, layout.columns)])
        parts.append(renamed.select(F.lit(layout.feed_code).alias("feed"),
                                    F.lit(rd.day).alias("business_date"), *POSITION_A_COLUMNS))
    return parts[0].unionByName(parts[1])


# --- reference data -------------------------------------------------------------------

def client_exposure(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "book_lines"])
    return R.client_exposure(P.position_history(t["position_lines"]), R.books_by_day(t["book_lines"]))


def client_domicile_exposure(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "book_lines", "client_lines", "country_lines"])
    exposure = R.client_exposure(P.position_history(t["position_lines"]), R.books_by_day(t["book_lines"]))
    return R.client_domicile_exposure(exposure, R.clients_by_day(t["client_lines"]),
                                      R.countries(t["country_lines"]))


def country_risk_exposure(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "security_lines", "country_lines"])
    return R.country_risk_exposure(P.position_history(t["position_lines"]),
                                   R.securities_by_day(t["security_lines"]), R.countries(t["country_lines"]))


def unmatched_position_securities(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "security_lines"])
    return R.unmatched_position_securities(P.position_history(t["position_lines"]),
                                           R.securities_by_day(t["security_lines"]))


def security_enrichment(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "security_lines"])
    return R.security_enrichment(P.position_history(t["position_lines"]),
                                 R.securities_by_day(t["security_lines"]))


def maturity_ladder(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "security_lines"])
    return R.maturity_ladder(P.position_history(t["position_lines"]), R.securities_by_day(t["security_lines"]))


def orphan_books(spark, tables_dir):
    t = _tables(spark, tables_dir, ["book_lines", "client_lines"])
    return R.orphan_books(R.books_by_day(t["book_lines"]), R.clients_by_day(t["client_lines"]))


def client_country_check(spark, tables_dir):
    t = _tables(spark, tables_dir, ["client_lines", "country_lines"])
    return R.client_country_check(R.clients_by_day(t["client_lines"]), R.countries(t["country_lines"]))


def _upserted(spark, rows, day_rows, label, key, attrs):
    """A stored master: all days but the last built in one pass, then the last one merged as a daily run does."""
    path = L.snapshot_path(new_run_dir(spark, label), label)
    day = R.latest_date(rows)
    for part in (rows.where(F.col("business_date") < F.lit(day)), rows.where(F.col("business_date") == F.lit(day))):
        M.merge_master(spark, path, day_rows(part), key, attrs)
    return spark.read.parquet(current_version(spark, path)), day


def security_master_upsert(spark, tables_dir):
    """Current security master by sdr_id, with first and last sighting and activity."""
    rows = R.securities_by_day(_table(spark, tables_dir, "security_lines"))
    master, day = _upserted(spark, rows, R.security_day_rows, "security_master", "sdr_id", R.SECURITY_MASTER_ATTRS)
    return master.withColumn("active", F.col("last_seen") == F.lit(day))


def book_master_upsert(spark, tables_dir):
    """Current book master by book_id."""
    rows = R.books_by_day(_table(spark, tables_dir, "book_lines"))
    return _upserted(spark, rows, R.book_day_rows, "book_master", "book_id", R.BOOK_MASTER_ATTRS)[0]


def _with_validity(spark, rows, day_rows, label, key, tracked):
    """Stored validity intervals: all days but the last built in one pass, then the last one merged."""
    path = L.snapshot_path(new_run_dir(spark, label), label)
    day = R.latest_date(rows)
    earlier = rows.where(F.col("business_date") < F.lit(day))
    write_snapshot(R.validity_intervals(day_rows(earlier), key, tracked, earlier), path)
    M.merge_validity_day(spark, path, day_rows(rows.where(F.col("business_date") == F.lit(day))), key, tracked, day)
    return spark.read.parquet(current_version(spark, path))


def client_master_scd2(spark, tables_dir):
    """History of client attributes as validity intervals."""
    rows = R.clients_by_day(_table(spark, tables_dir, "client_lines"))
    return _with_validity(spark, rows, R.tracked_client_rows, "client_history", "client_id", R.CLIENT_TRACKED)


def security_master_scd2(spark, tables_dir):
    """History of security terms and ratings as validity intervals."""
    rows = R.securities_by_day(_table(spark, tables_dir, "security_lines"))
    return _with_validity(spark, rows, R.tracked_security_rows, "security_history", "sdr_id", R.SECURITY_TRACKED)


def security_rating_changes(spark, tables_dir):
    return R.security_rating_changes(security_master_scd2(spark, tables_dir))


def rating_distribution(spark, tables_dir):
    return R.rating_distribution(R.securities_by_day(_table(spark, tables_dir, "security_lines")))


def security_additions_removals(spark, tables_dir):
    return R.security_additions_removals(R.securities_by_day(_table(spark, tables_dir, "security_lines")))


def client_hierarchy_closure(spark, tables_dir):
    from feedyard.session import shared_root
    shared_root(spark)
    return R.client_hierarchy_closure(R.clients_by_day(_table(spark, tables_dir, "client_lines")))


def parent_client_rollup(spark, tables_dir):
    t = _tables(spark, tables_dir, ["position_lines", "book_lines", "client_lines"])
    day = F.lit(R.latest_date(P.position_history(t["position_lines"])))
    positions, books = (t[name].where(F.col("business_date") == day) for name in ("position_lines", "book_lines"))
    exposure = R.client_exposure(P.position_history(positions), R.books_by_day(books))
    closure = client_hierarchy_closure(spark, tables_dir)
    return R.parent_client_rollup(exposure, closure)


def security_identity_clusters(spark, tables_dir):
    from feedyard.session import shared_root
    shared_root(spark)
    t = _tables(spark, tables_dir, ["position_lines", "security_lines"])
    return R.security_identity_clusters(R.securities_by_day(t["security_lines"]),
                                        P.position_history(t["position_lines"]))


def duplicate_client_names(spark, tables_dir):
    return R.duplicate_client_names(R.clients_by_day(_table(spark, tables_dir, "client_lines")))


# --- quotes ---------------------------------------------------------------------------

def _quote_history(spark, tables_dir):
    return Q.quote_history(_table(spark, tables_dir, "quote_lines"))


def quote_history(spark, tables_dir):
    """Cleaned quotes, written partitioned by month and read back."""
    path = join_path(new_run_dir(spark, "quote_history"), "quote_history")
    Q.write_quote_history(_quote_history(spark, tables_dir), path)
    return spark.read.parquet(path).select("line_id", "ticker", "quote_date", "price")


def _daily(spark, tables_dir):
    return Q.ticker_daily_stats(_quote_history(spark, tables_dir))


def ticker_daily_stats(spark, tables_dir):
    return _daily(spark, tables_dir)


def ticker_daily_returns(spark, tables_dir):
    return Q.ticker_daily_returns(_daily(spark, tables_dir))


def ticker_moving_average(spark, tables_dir):
    return Q.ticker_moving_average(_daily(spark, tables_dir))


def ticker_volatility(spark, tables_dir):
    return Q.ticker_volatility(Q.ticker_daily_returns(_daily(spark, tables_dir)))


def ticker_beta_to_index(spark, tables_dir, index_ticker: str = "QZV"):
    return Q.ticker_beta_to_index(Q.ticker_daily_returns(_daily(spark, tables_dir)), index_ticker)


def quote_gaps(spark, tables_dir):
    return Q.quote_gaps(_daily(spark, tables_dir))


def monthly_ticker_summary(spark, tables_dir):
    return Q.monthly_ticker_summary(_daily(spark, tables_dir))


def approx_price_quantiles_per_ticker(spark, tables_dir):
    return Q.approx_price_quantiles(_quote_history(spark, tables_dir))


def _report(spark, tables_dir, daily: bool, run_date: str | None):
    lines = _table(spark, tables_dir, "quote_lines")
    rd = RunDate.parse(run_date) if run_date else RunDate(_dt.datetime.now(_dt.timezone.utc).date())
    prefix = Q.report_folder(new_run_dir(spark, "ticker_average"), "ticker_average")
    folder = Q.write_ticker_average_report(lines, rd, prefix, daily=daily)
    return Q.read_ticker_average_report(spark, folder, daily=daily)


def ticker_average_report(spark, tables_dir, run_date: str | None = None):
    """Average price per exact ticker text, written as a run folder partitioned by Ticker."""
    return _report(spark, tables_dir, False, run_date)


def ticker_average_daily(spark, tables_dir, run_date: str | None = None):
    return _report(spark, tables_dir, True, run_date)


def ticker_average(spark, tables_dir):
    """The ticker averages without writing a report (Ticker, avg_price)."""
    return Q.ticker_average(_table(spark, tables_dir, "quote_lines"))


def load_ticker_quotes(spark, tables_dir, loaded_at: _dt.datetime | None = None):
    return T.load_ticker_quotes(_table(spark, tables_dir, "ticker_quote_lines"), loaded_at)


DEFAULT_QUOTES_SQL = (
    "SELECT Ticker, count(*) AS quotes, min(Price) AS low, max(Price) AS high, avg(Price) AS mean "
    "FROM ticker_quotes GROUP BY Ticker")


def query_quotes_sql(spark, tables_dir, sql: str = DEFAULT_QUOTES_SQL):
    load_ticker_quotes(spark, tables_dir)
    return T.query_quotes_sql(spark, sql)


def single_ticker_drawdown(spark, tables_dir):
    return T.single_ticker_drawdown(load_ticker_quotes(spark, tables_dir))


# --- models ----------------------------------------------------------------------------

def ticker_price_forecast(spark, tables_dir, horizon: int = 5):
    from feedyard.plans import models
    return models.ticker_price_forecast(_daily(spark, tables_dir), horizon)


def position_anomaly_scores(spark, tables_dir):
    from feedyard.plans import models
    return models.position_anomaly_scores(_history(spark, tables_dir))


def ticker_return_clusters(spark, tables_dir, k: int = 4):
    from feedyard.plans import models
    return models.ticker_return_clusters(Q.ticker_daily_returns(_daily(spark, tables_dir)), k)
