"""Reference SQL for the queries it can state, keyed by query name.

Each statement is DuckDB SQL over the delivered tables registered as views
under their own names. The statements live next to the plans they restate.
"""

from __future__ import annotations

from feedyard.plans import inventory, landing, positions, quotes, reference, ticker_files


def oracle_queries() -> dict[str, str]:
    return {
        "book_exposure_daily": positions.BOOK_EXPOSURE_DAILY_SQL,
        "currency_exposure": positions.CURRENCY_EXPOSURE_SQL,
        "book_pnl_daily": positions.BOOK_PNL_DAILY_SQL,
        "book_trade_activity": positions.BOOK_TRADE_ACTIVITY_SQL,
        "intraday_position_change": positions.INTRADAY_POSITION_CHANGE_SQL,
        "trade_count_breaks": positions.TRADE_COUNT_BREAKS_SQL,
        "stale_position_dates": positions.STALE_POSITION_DATES_SQL,
        "bid_ask_spread_by_security": positions.BID_ASK_SPREAD_BY_SECURITY_SQL,
        "coupon_calendar": positions.COUPON_CALENDAR_SQL,
        "top_books_by_exposure": positions.TOP_BOOKS_BY_EXPOSURE_SQL,
        "book_concentration_hhi": positions.BOOK_CONCENTRATION_HHI_SQL,
        "ticker_average": quotes.TICKER_AVERAGE_SQL,
        "quote_history": quotes.QUOTE_HISTORY_ROWS_SQL,
        "ticker_daily_stats": quotes.TICKER_DAILY_STATS_SQL,
        "ticker_moving_average": quotes.TICKER_MOVING_AVERAGE_SQL,
        "load_countries": reference.LOAD_COUNTRIES_SQL,
        "top_securities_by_holding": positions.TOP_SECURITIES_BY_HOLDING_SQL,
        "position_day_over_day_change": positions.POSITION_DAY_OVER_DAY_CHANGE_SQL,
        "orphan_books": reference.ORPHAN_BOOKS_SQL,
        "client_country_check": reference.CLIENT_COUNTRY_CHECK_SQL,
        "book_master_upsert": reference.BOOK_MASTER_UPSERT_SQL,
        "rating_distribution": reference.RATING_DISTRIBUTION_SQL,
        "security_additions_removals": reference.SECURITY_ADDITIONS_REMOVALS_SQL,
        "client_master_scd2": reference.CLIENT_MASTER_SCD2_SQL,
        "client_exposure": reference.CLIENT_EXPOSURE_SQL,
        "country_risk_exposure": reference.COUNTRY_RISK_EXPOSURE_SQL,
        "unmatched_position_securities": reference.UNMATCHED_POSITION_SECURITIES_SQL,
        "client_domicile_exposure": reference.CLIENT_DOMICILE_EXPOSURE_SQL,
        "restated_book_exposure": positions.RESTATED_BOOK_EXPOSURE_SQL,
        "value_unpriced_positions": positions.VALUE_UNPRICED_POSITIONS_SQL,
        "position_limit_breaches": positions.POSITION_LIMIT_BREACHES_SQL,
        "aged_inventory": inventory.AGED_INVENTORY_SQL,
        "internal_netting_matches": inventory.INTERNAL_NETTING_MATCHES_SQL,
        "ticker_daily_returns": quotes.TICKER_DAILY_RETURNS_SQL,
        "ticker_volatility": quotes.TICKER_VOLATILITY_SQL,
        "monthly_ticker_summary": quotes.MONTHLY_TICKER_SUMMARY_SQL,
        "quote_gaps": quotes.QUOTE_GAPS_SQL,
        "land_positions_a": landing.LAND_POSITIONS_A_SQL,
        "land_positions_b": landing.LAND_POSITIONS_B_SQL,
        "reset_positions_b_landing": landing.RESET_POSITIONS_B_LANDING_SQL,
        "land_clients": landing.LAND_CLIENTS_SQL,
        "standardize_positions_a": landing.STANDARDIZE_POSITIONS_A_SQL,
        "standardize_positions_b": landing.STANDARDIZE_POSITIONS_B_SQL,
        "standardize_clients": landing.STANDARDIZE_CLIENTS_SQL,
        "standardize_books": landing.STANDARDIZE_BOOKS_SQL,
        "standardize_securities": landing.STANDARDIZE_SECURITIES_SQL,
        "unify_position_feeds": landing.UNIFY_POSITION_FEEDS_SQL,
        "integer_mean_position": landing.INTEGER_MEAN_POSITION_SQL,
        "position_key_concat": landing.POSITION_KEY_CONCAT_SQL,
        "backfill_daily_load": landing.BACKFILL_DAILY_LOAD_SQL,
        "security_enrichment": reference.SECURITY_ENRICHMENT_ROWS_SQL,
        "maturity_ladder": reference.MATURITY_LADDER_SQL,
        "security_master_upsert": reference.SECURITY_MASTER_UPSERT_SQL,
        "security_master_scd2": reference.SECURITY_MASTER_SCD2_ROWS_SQL,
        "security_rating_changes": reference.SECURITY_RATING_CHANGES_SQL,
        "client_hierarchy_closure": reference.CLIENT_HIERARCHY_CLOSURE_SQL,
        "ticker_beta_to_index": quotes.TICKER_BETA_TO_INDEX_SQL,
        "single_ticker_drawdown": ticker_files.SINGLE_TICKER_DRAWDOWN_SQL,
        "parent_client_rollup": reference.PARENT_CLIENT_ROLLUP_SQL,
        "daily_load": landing.DAILY_LOAD_SQL,
        "daily_load_restart": landing.DAILY_LOAD_SQL,
        "landing_reconciliation": landing.LANDING_RECONCILIATION_SQL,
        "ticker_average_report": quotes.TICKER_AVERAGE_REPORT_SQL,
        "ticker_average_daily": quotes.TICKER_AVERAGE_DAILY_SQL,
    }
