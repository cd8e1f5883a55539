"""Writers: partition-replacing landings, staged snapshots and keyed reports.

Landing tables are partitioned by the run date's year, month and day. A run
replaces only the partitions it writes (dynamic partition overwrite), so
reruns add no duplicates and other days stay. Spark stages a dynamic
overwrite and swaps partitions in at job commit, so a failed run leaves the
earlier landing of its days intact.

Snapshots are unpartitioned tables replaced each run. Each run writes its rows
once, to a version folder of its own. Publishing a complete version creates one
small marker file, in a single step; readers take the version with the latest
marker. Whatever fails or stops before that leaves the old snapshot as it was.
Earlier versions stay for readers that still use them; a retention job of the
warehouse may delete versions that no marker or a later marker supersedes.

The writers never repartition by the run date: it is constant within a day,
so hashing on it would send a whole day to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.feeds import RUN_DATE_COLUMNS
from feedyard.session import new_run_id


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path fits ``pattern``, in which ``*`` stands for any name."""
    fs, jpattern = _hadoop_fs(spark, pattern)
    return bool(fs.globStatus(jpattern))


def write_day_partitions(df: DataFrame, root: str, partition_cols: list[str] | None = None) -> None:
    """Replace exactly the run-date partitions present in ``df``; keep all others.

    An empty ``df`` replaces nothing; use :func:`clear_day_partition` to empty a
    day explicitly.
    """
    cols = partition_cols or RUN_DATE_COLUMNS
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(root))


def clear_day_partition(spark: SparkSession, root: str, schema: StructType, year: str,
                        month: str, day: str) -> None:
    """Make one day's partition empty (a rerun from an empty file)."""
    path = f"{root.rstrip('/')}/year={year}/month={month}/date={day}"
    data_schema = StructType([f for f in schema.fields if f.name not in RUN_DATE_COLUMNS])
    spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, path: str) -> str:
    """Write a new version of the snapshot at ``path`` without publishing it; returns the version."""
    version = new_run_id()
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/versions/{version}")
    return version


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make a completely written version the current one, in one step."""
    fs, marker = _hadoop_fs(spark, f"{path.rstrip('/')}/published/{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the version published last; an error when there is none."""
    fs, markers = _hadoop_fs(spark, f"{path.rstrip('/')}/published")
    names = [f.getPath().getName() for f in fs.listStatus(markers)] if fs.exists(markers) else []
    if not names:
        raise FileNotFoundError(f"no snapshot has been published at {path}")
    return f"{path.rstrip('/')}/versions/{max(names)}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned snapshot once the new rows are complete.

    Callers that need the row count observe it on ``df``.
    """
    publish_version(df.sparkSession, path, write_version(df, path))


# Each task moves its own files into place; otherwise the driver moves all of them, one by one, when the job ends.
COMMIT_BY_TASKS = "mapreduce.fileoutputcommitter.algorithm.version"


def _write_keyed(df: DataFrame, out: str, partition_cols: list[str]) -> str:
    """Write ``df`` to the new folder ``out``, with a folder for each key.

    The rows are few and small, but each key costs a folder and a file. So the
    keys are dealt to all cores, where the size of the data would call for one task.
    They are dealt by a hash: rows already grouped by the key itself would stay where they are.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    (df.repartition(tasks, F.xxhash64(partition_cols[0])).write.mode("errorifexists").partitionBy(*partition_cols)
     .option(COMMIT_BY_TASKS, "2").parquet(out))
    return out


def write_by_key(df: DataFrame, prefix: str, key: str = "Ticker", run_id: str | None = None) -> str:
    """Write a report to a new run folder ``prefix + run_id``, partitioned by ``key``."""
    return _write_keyed(df, f"{prefix}{run_id or new_run_id()}", [key])


def write_by_key_and_date(df: DataFrame, prefix: str, key: str = "Ticker",
                          run_id: str | None = None) -> str:
    """As :func:`write_by_key`, partitioned by the key and the run date columns."""
    return _write_keyed(df, f"{prefix}{run_id or new_run_id()}", [key, *RUN_DATE_COLUMNS])
