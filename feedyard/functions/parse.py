"""Typed parsing of feed text with explicit, lenient-to-null rules.

Feed values are text. Analytics read them with fixed rules: an integer is an
optionally signed run of digits, a decimal is an optionally signed digit run
with an optional fraction, dates are written MM/dd/yyyy or yyyy-MM-dd. Text
that does not follow the rule gives null instead of failing the job. The
regular expressions run JVM-side, so no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions.text import ColumnOrName, _col

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Plain or E-notation number, as Java's Double.parseDouble reads it.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_long(c: ColumnOrName) -> Column:
    """64-bit integer from a signed digit run; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c: ColumnOrName) -> Column:
    """32-bit integer from a signed digit run; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(c: ColumnOrName) -> Column:
    """Double from a signed decimal such as -12.50; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_number(c: ColumnOrName) -> Column:
    """Double from trimmed plain or E-notation text; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_mdy(c: ColumnOrName) -> Column:
    """Date from a real calendar date written MM/dd/yyyy; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Date from a real calendar date written yyyy-MM-dd; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_feed_date(c: ColumnOrName) -> Column:
    """Date written either MM/dd/yyyy or yyyy-MM-dd; null otherwise."""
    return F.coalesce(parse_mdy(c), parse_iso_date(c))
