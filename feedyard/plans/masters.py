"""Stored master tables: each day's reference file is merged into what earlier days left.

A master is a published snapshot. A merge reads the current version, combines
it with the new rows and publishes the result as the next version, so readers
never see half a merge and merging the same file again changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.reference import master_from_history
from feedyard.sinks.writes import current_version, path_exists, write_snapshot


def merge_master(spark: SparkSession, path: str, day_rows: DataFrame, key: str, attrs: list[str]) -> None:
    """Upsert one or many days (one row per ``key`` and business date) into the master at ``path``.

    New keys are inserted, known keys take the attributes of the latest day
    and keys without a row are kept. The first merge creates the master.
    """
    rows = master_from_history(day_rows, key, attrs).withColumn("_new", F.lit(1))
    if path_exists(spark, f"{path}/published"):
        rows = rows.unionByName(spark.read.parquet(current_version(spark, path)).withColumn("_new", F.lit(0)))
    # a corrected file of the same day replaces what the day gave before
    latest = F.max_by(F.struct(*attrs), F.struct("last_seen", "_new")).alias("_latest")
    merged = rows.groupBy(key).agg(latest, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    write_snapshot(merged.select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "first_seen", "last_seen"), path)


def merge_validity_day(spark: SparkSession, path: str, day_rows: DataFrame, key: str, tracked: list[str],
                       day: _dt.date) -> None:
    """Merge the next business date into the validity intervals at ``path``.

    Current rows with unchanged values stay open. Changed and absent keys are
    closed with ``day``; new and changed values open a row on it. ``day`` must
    not lie before a day that has been merged already.
    """
    history = spark.read.parquet(current_version(spark, path))
    date = F.lit(day).cast("date")
    held, found = F.struct(*[F.col(f"held.{c}") for c in tracked]), F.col("found")
    both = history.where("is_current").select(key, F.struct(*tracked, "valid_from").alias("held")) \
        .join(day_rows.select(key, F.struct(*tracked).alias("found")), key, "full")
    same = F.col("held").isNotNull() & found.isNotNull() & held.eqNullSafe(found)

    def interval(values: str, start, end):
        return F.struct(*[F.col(f"{values}.{c}").alias(c) for c in tracked], start.alias("valid_from"), end.alias("valid_to"))

    open_end = F.lit(None).cast("date")
    closed = F.when(F.col("held").isNotNull(), interval("held", F.col("held.valid_from"), F.when(~same, date).otherwise(open_end)))
    opened = F.when(found.isNotNull() & ~same, interval("found", date, open_end))
    changed = both.select(key, F.explode(F.array_compact(F.array(closed, opened))).alias("row")).select(key, "row.*") \
        .withColumn("is_current", F.col("valid_to").isNull())
    write_snapshot(history.where("not is_current").unionByName(changed), path)
