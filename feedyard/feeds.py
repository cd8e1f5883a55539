"""Feed layouts: what each delivered file holds and how it is loaded.

Every feed is comma-delimited text bound by position. The layouts differ only
in their column names, how lines are split, how header lines are recognised,
and where the run date goes. Describing them as data lets one set of
DataFrame functions load all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Position feed A columns, in file order (29 fields).
POSITION_A_COLUMNS = [
    "security_identifier_flag", "firm_identifier", "book_name", "currency",
    "security_discription", "net_full_open_position", "full_current_net_position",
    "bid_price", "ask_price", "bid_yield", "ask_yield",
    "full_original_face_net_position", "unrealized_total_profit_loss",
    "realized_total_profit_loss", "isin", "cusip", "bloomberg", "avg_cost",
    "settle_date_long_position", "settle_date_short_position", "buy_trades",
    "sell_trades", "total_trades", "collateral_type", "previous_coupon_settle_date",
    "next_coupon_settle_date", "current_coupon", "contract_size",
    "transaction_system_date",
]

# Feed B spells five of the position columns differently (positions 12, 13, 24, 25, 28).
POSITION_B_RENAMES = {
    "unrealized_total_profit_loss": "unrealized_total_profit_loans",
    "realized_total_profit_loss": "realized_total_profit_loans",
    "previous_coupon_settle_date": "previous_coupon_settledate",
    "next_coupon_settle_date": "next_coupon_settledate",
    "transaction_system_date": "transaction_systemdate",
}
POSITION_B_COLUMNS = [POSITION_B_RENAMES.get(c, c) for c in POSITION_A_COLUMNS]

# Client file columns (5 fields).
CLIENT_COLUMNS = ["client_id", "display_name", "parent_client_id",
                  "parent_display_name", "country_id"]

# Book file columns (3 fields).
BOOK_COLUMNS = ["book_id", "book_name", "client_id"]

# Security master columns, in file order (31 fields).
SECURITY_COLUMNS = [
    "issue_name", "sdr_id", "description", "issuer_bloomberg_id", "issuer_name",
    "issue_currency", "coupon_maturity_date", "coupon_rate", "isin", "cusip",
    "bloomberg", "fitch_it_rating", "fitch_st_rating", "dbrs_lt_rating",
    "dbrs_st_rating", "s_p_lt_rating", "s_p_st_rating", "moodys_it_rating",
    "moodys_st_rating", "issuer_country_inc", "issuer_country_risk", "collable",
    "collable_date", "index_ratio", "collateral_type", "inflating_linked",
    "product_sub_type", "product_type", "sinkable", "issue_type", "issuer_rating",
]

# Country table columns (5 fields, no header).
COUNTRY_COLUMNS = ["country_id", "country_name", "isd_code", "currency_name",
                   "currency_symbol"]

# Run-date columns of landing tables, in partition order.
RUN_DATE_COLUMNS = ["year", "month", "date"]


@dataclass(frozen=True)
class FeedLayout:
    """How one delivered feed is split, bound and cleaned.

    split: 'keep' keeps trailing empty fields, 'drop' removes them.
    header_rule: 'equal' drops rows whose first column equals its name after
        binding; 'prefix' drops records whose first field starts with it
        before binding; None keeps every line.
    """

    name: str
    source_table: str
    columns: list[str]
    split: str = "keep"
    header_rule: str | None = "equal"
    feed_code: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def header_name(self) -> str:
        return self.columns[0]


POSITIONS_A = FeedLayout("positions_a", "position_lines", POSITION_A_COLUMNS, feed_code="A")
POSITIONS_B = FeedLayout("positions_b", "position_lines", POSITION_B_COLUMNS, feed_code="B")
CLIENTS = FeedLayout("clients", "client_lines", CLIENT_COLUMNS)
BOOKS = FeedLayout("books", "book_lines", BOOK_COLUMNS, header_rule="prefix")
SECURITIES = FeedLayout("securities", "security_lines", SECURITY_COLUMNS, header_rule="prefix")
COUNTRIES = FeedLayout("countries", "country_lines", COUNTRY_COLUMNS, split="drop",
                       header_rule=None)

DATED_FEEDS = {f.name: f for f in (POSITIONS_A, POSITIONS_B, CLIENTS, BOOKS, SECURITIES)}
