"""Column expressions for splitting, binding and rendering delivered text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors. None of them trims, unquotes or unescapes:
the feeds carry no quoting, and a quoted comma is just another separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(c: ColumnOrName) -> Column:
    """Split on every comma and keep trailing empty fields ('a,,' -> [a, '', ''])."""
    return F.split(_col(c), ",", -1)


def split_drop_trailing(c: ColumnOrName) -> Column:
    """Split on commas and drop trailing empty fields, like Java's String.split(",").

    'a,b,,' -> [a, b]; ',,,' -> []; '' -> [''].
    """
    c = _col(c)
    stripped = F.regexp_replace(c, ",+$", "")
    return F.when((stripped == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, ",", -1))


def first_field(line: ColumnOrName) -> Column:
    """Text before the first comma of a line (the whole line when it has none)."""
    return F.substring_index(_col(line), ",", 1)


def to_text(c: ColumnOrName) -> Column:
    """Render a value as text (doubles use Java's notation, e.g. 1.0E-4)."""
    return _col(c).cast("string")


def concat_text(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Join two texts with no separator; null if either side is null."""
    return F.concat(_col(a), _col(b))


def fail_unless(condition: Column, value: Column, message: str) -> Column:
    """``value`` where ``condition`` holds; raise ``message`` on any other row."""
    return F.when(condition, value).otherwise(F.raise_error(F.lit(message)))
