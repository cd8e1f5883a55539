"""Join helpers: size-checked broadcasts and deterministic pick-one lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it well under executor
# memory. Beyond this many rows the join shuffles both sides instead.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured row count is at most ``max_rows``.

    Counting runs the (small) side once. Above the bound the plain DataFrame is
    returned, so Spark plans a shuffle join and adaptive execution can still
    switch strategy or split skewed partitions at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def smallest_by(df: DataFrame, keys: list[str], order_cols: list[str],
                value_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order_cols`` are smallest, as an aggregate.

    Uses ``min`` over a struct, which aggregates partially on the map side, so a
    hot key never lands on one task whole.
    """
    value_cols = value_cols if value_cols is not None else order_cols
    fields = list(dict.fromkeys(order_cols + value_cols))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    outputs = [c for c in value_cols if c not in keys]
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in outputs])