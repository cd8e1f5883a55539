"""Session settings and working folders.

Jobs that write (landings, snapshots, reports, history tables) need a folder
that every executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same folder also serves ``DataFrame.checkpoint``
to cut long lineages. A local session without the setting gets a fresh
temporary folder, which is only acceptable because local executors share the
driver's disk.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# re-plans joins with measured sizes, coalesces small shuffle partitions and
# splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "feedyard") -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs' semantics depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    A local session without the setting gets its own temporary folder, which
    also becomes its checkpoint folder. A cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedyard-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of DataFrames made in this block as soon as their action has ended.

    For jobs of many large steps that checkpoint each result they use again.
    A DataFrame made here without a checkpoint would shuffle anew for each action.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def new_run_id() -> str:
    """A sortable, unique run id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/feedyard/{label}/{new_run_id()}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as hdfs:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
