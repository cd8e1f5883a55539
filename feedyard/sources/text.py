"""Text and Parquet sources for delivered files kept as plain files.

Deliveries may also arrive as comma-delimited text files in dated landing
folders (``<root>/year=YYYY/month=MM/date=DD``). These readers turn them into
the same ``line`` DataFrame the loads use, read in parallel by the executors
(every file split is its own task). ``spark.read.csv`` is deliberately not
used: it turns empty fields into nulls, honours quotes and skips blank lines,
none of which the feeds allow.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.feeds import RUN_DATE_COLUMNS
from feedyard.functions.rundate import RunDate
from feedyard.session import join_path

LINES = ["value AS line", "_metadata.file_path AS file_path"]


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder as ``line``, blank lines included, with their file."""
    return spark.read.text(path).selectExpr(*LINES)


def day_folder(root: str, run_date: RunDate | str) -> str:
    return join_path(root, RunDate.parse(run_date).partition_suffix())


def scan_text_partition(spark: SparkSession, root: str, run_date: RunDate | str) -> DataFrame:
    """One run date's text folder as lines with ``business_date``; a missing folder is an error."""
    rd = RunDate.parse(run_date)
    return scan_text(spark, day_folder(root, rd)).withColumn("business_date", F.lit(rd.day))


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """``lines`` without the first line of every file, whatever it holds.

    ``lines`` come straight from a text scan, with ``file_path`` and
    ``piece_start``, the byte at which the piece of the file that a task reads
    begins. Only the piece that starts at byte 0 holds the file's first line,
    as the first row of that piece, so each task finds it on its own, however a
    file is divided and however many small files a task reads.
    """
    def later_lines(batches: Iterable[pa.RecordBatch]):
        last = None  # file and piece of the row before this batch
        for batch in batches:
            if not batch.num_rows:
                continue
            path, start = batch.column("file_path"), batch.column("piece_start")
            new_piece = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1]))
            opens = pa.concat_arrays([pa.array([(path[0].as_py(), start[0].as_py()) != last]), new_piece])
            last = path[-1].as_py(), start[-1].as_py()
            yield batch.filter(pc.invert(pc.and_(opens, pc.equal(start, 0))))

    return lines.mapInArrow(later_lines, lines.schema)


def load_text_folders(spark: SparkSession, folders: dict[str, str], run_dates: Iterable[RunDate | str] | None = None) -> DataFrame:
    """Data lines of delivered text files: every line but the first of each file, unchanged.

    ``folders`` maps the name of each source to the folder that holds its dated
    folders. Returns ``source``, ``year``, ``month``, ``date`` as the folders
    spell them, and ``line``. Without ``run_dates`` every dated folder is
    loaded; a run date without a folder is an error.
    """
    schema = ", ".join(f"{c} string" for c in ["value", *RUN_DATE_COLUMNS])

    def source(name: str, root: str) -> DataFrame:
        paths = [root] if run_dates is None else [day_folder(root, d) for d in run_dates]
        lines = spark.read.schema(schema).option("basePath", root).text(paths) \
            .selectExpr(*RUN_DATE_COLUMNS, *LINES, "_metadata.file_block_start AS piece_start")
        return skip_first_lines(lines).select(F.lit(name).alias("source"), *RUN_DATE_COLUMNS, "line")

    return reduce(DataFrame.unionByName, [source(name, root) for name, root in folders.items()])


def count_data_rows_text(spark: SparkSession, path: str) -> DataFrame:
    """Per text file: its lines after the first, blank lines included.

    Each file's lines are counted where they are read (partial aggregation per
    split), so a file split across many tasks is never gathered in one place.
    A file with no lines at all yields no row.
    """
    return scan_text(spark, path).groupBy("file_path").agg((F.count(F.lit(1)) - 1).alias("data_rows"))
