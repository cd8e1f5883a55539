"""Delivered-line tables and the choice of which delivery a load uses.

Each delivered-line table holds one row per line of a delivered file. A file
is one (file_name, delivered_at): a resend of the same name at a later time is
a second file. For every feed, sender and business date the loads use the
latest delivery: the highest version, and of an identical resend one copy,
the first arrival.

The choice is made on a manifest with one row per file, aggregated from a few
small dictionary-encoded columns, and the lines are then semi-joined to the
chosen files. The manifest is broadcast when its measured row count is under a
bound; above it the join shuffles on the file key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.joins import bounded_broadcast

FILE_KEY = ["file_name", "delivered_at"]

# Source name of each dated feed table and the column that splits it.
SOURCE_OF_TABLE = {
    "position_lines": None,  # split by feed: positions_a / positions_b
    "client_lines": "clients",
    "book_lines": "books",
    "security_lines": "securities",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered-line (or reference) table stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_source(lines: DataFrame, table: str) -> DataFrame:
    """Add ``source``: positions_a/positions_b by feed, else the table's feed name."""
    if table == "position_lines":
        src = F.when(F.col("feed") == "A", F.lit("positions_a")).when(
            F.col("feed") == "B", F.lit("positions_b"))
    else:
        src = F.lit(SOURCE_OF_TABLE[table])
    return lines.withColumn("source", src)


def delivery_manifest(lines: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per delivered file with its group, version, arrival and line count."""
    return (lines.groupBy(*group_cols, "version", *FILE_KEY)
            .agg(F.count(F.lit(1)).alias("lines")))


def latest_files(manifest: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the file the loads use, with the number of its arrivals.

    Highest version wins; among arrivals of that version the earliest, ties by
    file name. ``copies`` counts the arrivals of the winning version and name.
    """
    by_group = Window.partitionBy(*group_cols)
    ranked = manifest.withColumn(
        "_rank", F.row_number().over(by_group.orderBy(
            F.col("version").desc(), F.col("delivered_at").asc(), F.col("file_name").asc())))
    copies = manifest.groupBy(*group_cols, "version", "file_name").agg(
        F.count(F.lit(1)).alias("copies"))
    return (ranked.where(F.col("_rank") == 1).drop("_rank")
            .join(copies, [*group_cols, "version", "file_name"], "left")
            .withColumn("copies", F.col("copies").cast("int")))


def latest_lines(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Lines of the latest delivery per group (default: feed if present, sender, business date)."""
    if group_cols is None:
        group_cols = (["feed"] if "feed" in lines.columns else []) + ["sender", "business_date"]
    chosen = latest_files(delivery_manifest(lines, group_cols), group_cols).select(*FILE_KEY)
    return lines.join(bounded_broadcast(chosen), FILE_KEY, "left_semi")

