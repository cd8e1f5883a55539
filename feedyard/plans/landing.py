"""Daily loads: land delivered feeds, publish standardized snapshots.

A warehouse is one folder:

    <root>/landing/<feed>/year=YYYY/month=MM/date=DD   partitioned landing tables
    <root>/snapshots/<dataset>                          unpartitioned snapshots
    <root>/runs                                         append-only run log

Landing keeps every line as delivered (header and repeated lines included),
bound by position to string columns; a rerun replaces the day's partition.
Standardizing publishes one day without header rows as a snapshot.

Many days land in one Spark job: the day's year/month/date come from each
row's business date and dynamic partition overwrite replaces exactly those
days. If a day holds a short line, the one-job attempt fails as a whole and
commits nothing; the load then finds the failing days, lands the others and
reports the failures, which is what landing each day on its own would do.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedyard.feeds import (BOOKS, CLIENTS, COUNTRIES, POSITIONS_A, POSITIONS_B, RUN_DATE_COLUMNS,
                            SECURITIES, FeedLayout)
from feedyard.functions.rundate import RunDate
from feedyard.operators.records import (FIELDS, bind_schema, drop_header_equal,
                                        drop_header_prefix, short_record_message,
                                        split_lines, stamp_business_date, stamp_run_date)
from feedyard.session import join_path, new_run_id
from feedyard.sinks.writes import (clear_day_partition, current_version, path_matches, publish_version, write_day_partitions,
                                   write_snapshot, write_version)
from feedyard.operators.joins import bounded_broadcast
from feedyard.sources.deliveries import latest_lines


class LoadError(RuntimeError):
    """A load step failed; earlier landings and snapshots are unchanged."""


def landing_schema(layout: FeedLayout) -> StructType:
    return StructType([StructField(c, StringType()) for c in layout.columns + RUN_DATE_COLUMNS])


def data_schema(layout: FeedLayout) -> StructType:
    return StructType([StructField(c, StringType()) for c in layout.columns])


def landing_path(root: str, layout: FeedLayout) -> str:
    return join_path(root, "landing", layout.name)


def snapshot_path(root: str, dataset: str) -> str:
    return join_path(root, "snapshots", dataset)


def feed_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """The delivered lines of one feed's latest deliveries."""
    if layout.feed_code is not None:
        lines = lines.where(F.col("feed") == F.lit(layout.feed_code))
    return latest_lines(lines)


def _landing_rows(lines: DataFrame, layout: FeedLayout, parts: list[str]) -> DataFrame:
    within_day = [c for c in parts if c not in RUN_DATE_COLUMNS]
    split = split_lines(lines.select("business_date", *within_day, "line"), layout.split)
    split = stamp_business_date(split)
    bound = bind_schema(split, layout.columns, keep=parts)
    return bound.select(*layout.columns, *parts)


@dataclass
class LandingResult:
    dataset: str
    input_lines: int
    landed_days: list[_dt.date] = field(default_factory=list)
    failed_days: list[_dt.date] = field(default_factory=list)


def _days_of(lines: DataFrame) -> list[_dt.date]:
    # Distinct business dates: bounded by the calendar, never by the data size.
    return sorted(r[0] for r in lines.select("business_date").distinct().collect())


def land_lines(spark: SparkSession, lines: DataFrame, layout: FeedLayout, root: str,
               raise_on_failure: bool = True, by_sender: bool = False) -> LandingResult:
    """Land already-chosen delivered lines (any number of days) into the feed's landing table.

    ``lines`` needs ``business_date`` and ``line``. Returns the number of input
    lines and the days landed; days with a short line are left as they were.

    With ``by_sender`` each day keeps its senders apart, and of a day only the
    senders in ``lines`` (which then needs ``sender``) are replaced. A landing
    table is written either this way or by whole days, never both.
    """
    target = landing_path(root, layout)
    parts = [*RUN_DATE_COLUMNS, "sender"] if by_sender else RUN_DATE_COLUMNS
    landed = f"{target}/year=*/month=*/date=*"
    if path_matches(spark, landed) and by_sender != path_matches(spark, f"{landed}/sender=*"):
        raise LoadError(f"{target} is landed {'by whole days' if by_sender else 'by sender'}")
    obs = Observation(f"land_{layout.name}_{new_run_id()}")
    rows = _landing_rows(lines, layout, parts).observe(obs, F.count(F.lit(1)).alias("lines"))
    try:
        write_day_partitions(rows, target, parts)
        n = int(obs.get["lines"])
        return LandingResult(layout.name, n, landed_days=[])
    except Exception as exc:  # the one-job attempt failed: find the failing days
        if short_record_message(layout.width) not in str(exc):
            raise
    flagged = (split_lines(lines.select("business_date", "line"), layout.split)
               .groupBy("business_date")
               .agg(F.max((F.size(F.col(FIELDS)) < layout.width).cast("int")).alias("bad"),
                    F.count(F.lit(1)).alias("n")))
    bad_days = sorted(r["business_date"] for r in flagged.where("bad = 1").select("business_date").collect())
    good = lines.where(~F.col("business_date").isin(bad_days)) if bad_days else lines
    obs2 = Observation(f"land_{layout.name}_{new_run_id()}")
    write_day_partitions(_landing_rows(good, layout, parts).observe(obs2, F.count(F.lit(1)).alias("lines")),
                         target, parts)
    result = LandingResult(layout.name, int(obs2.get["lines"]), failed_days=bad_days)
    if raise_on_failure and bad_days:
        raise LoadError(f"{layout.name}: short lines on {', '.join(map(str, bad_days))}; "
                        "those days keep their earlier landing")
    return result


def land_feed_days(spark: SparkSession, lines: DataFrame, layout: FeedLayout, root: str,
                   days: list[_dt.date] | None = None, raise_on_failure: bool = True) -> LandingResult:
    """Land the latest deliveries of ``layout`` for ``days`` (default: every day present).

    The day filter is applied before the delivery choice, so only those days'
    files are considered and the scan reads only their row groups.
    """
    if days is not None:
        lines = lines.where(F.col("business_date").isin(list(days)))
    return land_lines(spark, feed_lines(lines, layout), layout, root, raise_on_failure)


def record_landed_days(spark: SparkSession, lines: DataFrame, root: str, layout: FeedLayout, dataset: str) -> None:
    """Append each day's delivered lines and landed rows to the run log.

    ``lines`` are the chosen lines that were to be landed; the rows are counted
    in the landing table.
    """
    delivered = lines.groupBy(F.col("business_date").alias("run_date")).agg(F.count(F.lit(1)).alias("input_lines"))
    landed = read_landing(spark, root, layout).groupBy(*RUN_DATE_COLUMNS).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.to_date(F.concat_ws("-", *RUN_DATE_COLUMNS)).alias("run_date"), "rows")
    log = delivered.join(landed, "run_date", "left").select(
        F.lit(new_run_id()).alias("run_id"), F.lit(dataset).alias("dataset"), "run_date", "input_lines",
        F.coalesce("rows", F.lit(0)).alias("rows"), F.current_timestamp().alias("finished_at"))
    log.coalesce(1).write.mode("append").parquet(join_path(root, "runs"))


def log_snapshot_run(spark: SparkSession, root: str, result: "SnapshotResult",
                     run_date: RunDate | str) -> None:
    """Append one snapshot run (input lines including headers, published rows) to the run log."""
    rd = RunDate.parse(run_date)
    now = _dt.datetime.now(_dt.timezone.utc)
    _append_run_log(spark, root, [(new_run_id(), result.dataset, rd.day, result.input_lines,
                                   result.rows, now)])


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only run log: dataset, run date, input lines and rows per run."""
    return spark.read.parquet(join_path(root, "runs"))


def land_day(spark: SparkSession, lines: DataFrame, layout: FeedLayout, root: str,
             run_date: RunDate | str) -> LandingResult:
    """Land one run date; an empty delivery empties that day's partition."""
    rd = RunDate.parse(run_date)
    result = land_feed_days(spark, lines, layout, root, [rd.day])
    if result.input_lines == 0:
        clear_day_partition(spark, landing_path(root, layout), landing_schema(layout),
                            rd.year, rd.month, rd.dom)
    result.landed_days = [rd.day]
    return result


def replace_landing(spark: SparkSession, lines: DataFrame, layout: FeedLayout, path: str,
                    day: _dt.date | None = None) -> DataFrame:
    """Replace a whole landing table by the latest deliveries of ``day`` (default: every day); all other days go.

    The table at ``path`` keeps versions, as snapshots do. The new one is landed
    beside the old and published when complete, so a day without lines or a
    short line leaves the old table with all its days. Returns the new table.
    """
    given = lines.where(F.col("business_date") == day) if day else lines
    if layout.feed_code is not None:
        given = given.where(F.col("feed") == layout.feed_code)
    if given.isEmpty():
        raise LoadError(f"no {layout.name} lines for {day or 'any day'}")
    version = new_run_id()
    land_feed_days(spark, given, layout, f"{path}/versions/{version}")
    publish_version(spark, path, version)
    return read_landing(spark, current_version(spark, path), layout)


def read_landing(spark: SparkSession, root: str, layout: FeedLayout) -> DataFrame:
    """The whole landing table, partition columns read as strings."""
    schema = landing_schema(layout)
    return spark.read.schema(schema).parquet(landing_path(root, layout)).select(*schema.names)


def read_landed_day(spark: SparkSession, root: str, layout: FeedLayout,
                    run_date: RunDate | str) -> DataFrame:
    """One landed day, read from its own folder; a missing day is an error."""
    rd = RunDate.parse(run_date)
    path = join_path(landing_path(root, layout), rd.partition_suffix())
    return spark.read.schema(data_schema(layout)).parquet(path).select(*layout.columns)


@dataclass
class SnapshotResult:
    dataset: str
    input_lines: int
    rows: int


def _publish(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(f"publish_{name}_{new_run_id()}")
    write_snapshot(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def standardize_landed(spark: SparkSession, root: str, layout: FeedLayout,
                       run_date: RunDate | str, dataset: str | None = None) -> SnapshotResult:
    """Publish one landed day without exact header rows as the feed's snapshot.

    A day that was not landed, or holds no line, fails and keeps the old snapshot.
    """
    name = dataset or layout.name
    obs = Observation(f"landed_{name}_{new_run_id()}")
    day = read_landed_day(spark, root, layout, run_date).observe(obs, F.count(F.lit(1)).alias("lines"))
    rows = _publish_checked(spark, drop_header_equal(day, layout.header_name), snapshot_path(root, name), name, obs)
    return SnapshotResult(name, int(obs.get["lines"]), rows)


def standardize_text_rows(lines: DataFrame, layout: FeedLayout, run_date: RunDate | str,
                          date_order: tuple[str, ...]) -> DataFrame:
    """Split, drop prefix headers, bind and stamp one day's text lines."""
    split = split_lines(lines.select("line"), layout.split)
    kept = drop_header_prefix(split, layout.header_name)
    return stamp_run_date(bind_schema(kept, layout.columns), run_date, date_order)


def standardize_text_day(spark: SparkSession, day_lines: DataFrame, layout: FeedLayout,
                         root: str, run_date: RunDate | str,
                         date_order: tuple[str, ...] = ("year", "month", "date")) -> SnapshotResult:
    """Publish one day's delivered text (books, securities) as a snapshot.

    ``day_lines`` is the day's dated text: lines of the latest deliveries of
    that business date. A day with no lines fails and keeps the old snapshot.
    """
    obs = Observation(f"input_{layout.name}_{new_run_id()}")
    counted = day_lines.observe(obs, F.count(F.lit(1)).alias("lines"))
    rows_df = standardize_text_rows(counted, layout, run_date, date_order)
    path = snapshot_path(root, layout.name)
    staged_rows = _publish_checked(spark, rows_df, path, layout.name, obs)
    return SnapshotResult(layout.name, int(obs.get["lines"]), staged_rows)


def _publish_checked(spark: SparkSession, df: DataFrame, path: str, name: str,
                     input_obs: Observation) -> int:
    """Write ``df`` as a new version; publish it only if the day had input lines."""
    out_obs = Observation(f"rows_{name}_{new_run_id()}")
    version = write_version(df.observe(out_obs, F.count(F.lit(1)).alias("rows")), path)
    if int(input_obs.get["lines"]) == 0:
        raise LoadError(f"{name}: no delivered lines for the run date")
    publish_version(spark, path, version)
    return int(out_obs.get["rows"])


def day_text_lines(lines: DataFrame, layout: FeedLayout, run_date: RunDate | str) -> DataFrame:
    """The dated text of one business date: its latest deliveries' lines."""
    rd = RunDate.parse(run_date)
    day = lines.where(F.col("business_date") == F.lit(rd.day))
    if layout.feed_code is not None:
        day = day.where(F.col("feed") == F.lit(layout.feed_code))
    return latest_lines(day)


def latest_day_lines(tables: dict[str, DataFrame], run_date: RunDate | str) -> dict[str, DataFrame]:
    """Each table's latest deliveries of one business date, chosen once per table."""
    rd = RunDate.parse(run_date)
    return {name: latest_lines(df.where(F.col("business_date") == F.lit(rd.day)))
            for name, df in tables.items()}


def read_snapshot(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, snapshot_path(root, dataset)))


def load_countries(spark: SparkSession, country_lines: DataFrame, root: str) -> SnapshotResult:
    """Turn the undated country text into a five-column snapshot (header lines are data)."""
    split = split_lines(country_lines.select("line"), COUNTRIES.split)
    rows = bind_schema(split, COUNTRIES.columns)
    n = _publish(rows, snapshot_path(root, COUNTRIES.name), COUNTRIES.name)
    return SnapshotResult(COUNTRIES.name, n, n)


def standardized_rows_of_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """What landing then standardizing yields for the given lines, without writing.

    Keeps ``business_date`` (and any of feed, sender, line_id present) so that
    analytics can work on every day at once.
    """
    keep = [c for c in ("line_id", "feed", "sender", "business_date") if c in lines.columns]
    split = split_lines(lines.select(*keep, "line"), layout.split)
    if layout.header_rule == "prefix":
        split = drop_header_prefix(split, layout.header_name)
        return bind_schema(split, layout.columns, keep=keep)
    bound = bind_schema(split, layout.columns, keep=keep)
    if layout.header_rule == "equal":
        bound = drop_header_equal(bound, layout.header_name)
    return bound


# Order of the steps of a daily load, with the dataset each one produces.
DAILY_STEPS = [
    ("landing_positions_a", "land", POSITIONS_A),
    ("landing_positions_b", "land", POSITIONS_B),
    ("landing_clients", "land", CLIENTS),
    ("books", "text", BOOKS),
    ("securities", "text", SECURITIES),
    ("positions_a", "standardize", POSITIONS_A),
    ("clients", "standardize", CLIENTS),
    ("positions_b", "standardize", POSITIONS_B),
]

TABLE_OF_FEED = {"positions_a": "position_lines", "positions_b": "position_lines",
                 "clients": "client_lines", "books": "book_lines", "securities": "security_lines"}


def _append_run_log(spark: SparkSession, root: str, records: list[tuple]) -> None:
    schema = "run_id string, dataset string, run_date date, input_lines bigint, rows bigint, finished_at timestamp"
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(join_path(root, "runs"))


def daily_load(spark: SparkSession, tables: dict[str, DataFrame], root: str,
               run_date: RunDate | str, stop_after: int | None = None) -> DataFrame:
    """Land and publish all five feeds for one run date, stopping at the first failure.

    ``tables`` maps position_lines, client_lines, book_lines and security_lines
    to their DataFrames. Returns one row per dataset with its row count for the
    run date. ``stop_after`` ends the run after that many steps (for restarts).
    """
    rd = RunDate.parse(run_date)
    run_id = new_run_id()
    counts: list[tuple[str, int]] = []
    log: list[tuple] = []
    day_lines = latest_day_lines(tables, rd)
    for i, (dataset, kind, layout) in enumerate(DAILY_STEPS):
        if stop_after is not None and i >= stop_after:
            break
        lines = day_lines[TABLE_OF_FEED[layout.name]]
        if kind == "land":
            given = lines if layout.feed_code is None else lines.where(F.col("feed") == F.lit(layout.feed_code))
            res = land_lines(spark, given, layout, root)
            if res.input_lines == 0:
                raise LoadError(f"{layout.name}: no delivered lines for {rd}")
            counts.append((dataset, res.input_lines))
            log.append((run_id, dataset, rd.day, res.input_lines, res.input_lines))
        elif kind == "text":
            order = ("date", "month", "year") if layout is SECURITIES else ("year", "month", "date")
            res = standardize_text_day(spark, lines, layout, root, rd, order)
            counts.append((dataset, res.rows))
            log.append((run_id, dataset, rd.day, res.input_lines, res.rows))
        else:
            res = standardize_landed(spark, root, layout, rd, dataset)
            counts.append((dataset, res.rows))
            log.append((run_id, dataset, rd.day, None, res.rows))
    now = _dt.datetime.now(_dt.timezone.utc)
    _append_run_log(spark, root, [r + (now,) for r in log])
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def latest_business_date(lines: DataFrame) -> _dt.date:
    """The latest business date present."""
    return lines.agg(F.max("business_date")).collect()[0][0]


def first_bad_day(tables: dict[str, DataFrame]) -> _dt.date | None:
    """The earliest business date on which the latest delivery of any feed has a short line."""
    found = []
    for _, kind, layout in DAILY_STEPS:
        if kind in ("land", "text"):
            lines = feed_lines(tables[TABLE_OF_FEED[layout.name]], layout)
            split = split_lines(lines.select("business_date", "line"), layout.split)
            if kind == "text":  # these loads drop headers before they bind fields
                split = drop_header_prefix(split, layout.header_name)
            found.append(split.where(F.size(F.col(FIELDS)) < layout.width).agg(F.min("business_date")).first()[0])
    return min((d for d in found if d is not None), default=None)


def backfill(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Build full landing history for every business date, ending with the last day's snapshots.

    Equivalent to a daily load of each date in ascending order: the first day
    with a short line in any feed is found beforehand, each landing feed lands
    all days before it in one job, and the last of them is published. The bad
    day's own load then fails at the step where it would in sequence, and
    nothing after it is landed.
    """
    position_lines = tables["position_lines"]
    days = _days_of(position_lines.select("business_date").union(
        tables["client_lines"].select("business_date")))
    bad_day = first_bad_day(tables)
    good_days = [d for d in days if bad_day is None or d < bad_day]
    if good_days:
        for _, kind, layout in DAILY_STEPS:
            if kind == "land":
                land_feed_days(spark, tables[TABLE_OF_FEED[layout.name]], layout, root, good_days)
        daily_load(spark, tables, root, good_days[-1])
    if bad_day is not None:
        daily_load(spark, tables, root, bad_day)
    parts = []
    for dataset, kind, layout in DAILY_STEPS:
        if kind == "land":
            parts.append(read_landing(spark, root, layout).groupBy(*RUN_DATE_COLUMNS)
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(dataset).alias("dataset"), *RUN_DATE_COLUMNS, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reland_in_arrival_order(spark: SparkSession, position_lines: DataFrame, root: str,
                            arrival_window: str | None = None) -> DataFrame:
    """Process position deliveries in arrival order, re-landing a day whenever its files change.

    A delivered file changes its (feed, sender, day) when it carries a higher
    version than every earlier arrival of that group; an identical resend or a
    late older version changes nothing. Every change lands its file in place of
    the sender's earlier one, so that the day holds, per sender, the newest file
    seen so far, and each file is written once however many senders share a day.
    With ``arrival_window`` (a ``date_trunc`` unit such as 'hour' or 'day') a
    sender's day is landed once for each window in which it changed.

    The senders of a day are independent partitions, so only the order within
    a sender's day matters: the k-th change of all of them is written in one job
    ("generation" k), generations in ascending order. Returns per feed and
    business date the highest version landed and the landed rows.
    """
    from feedyard.sources.deliveries import delivery_manifest
    group = ["feed", "sender", "business_date"]
    in_order = Window.partitionBy(*group).orderBy("delivered_at", "file_name")
    prior = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    events = delivery_manifest(position_lines, group).withColumn("_prior", prior) \
        .where(F.col("_prior").isNull() | (F.col("version") > F.col("_prior")))
    if arrival_window is not None:
        last = Window.partitionBy(*group, F.date_trunc(arrival_window, "delivered_at")).orderBy(F.col("version").desc())
        events = events.withColumn("_r", F.row_number().over(last)).where("_r = 1")
    plan = events.withColumn("gen", F.row_number().over(in_order)) \
        .select("feed", "business_date", "gen", "version", "file_name", "delivered_at").checkpoint()
    # As many as the versions of one sender's day.
    generations = [r[0] for r in plan.select("gen").distinct().orderBy("gen").collect()]
    for gen in generations:
        for layout in (POSITIONS_A, POSITIONS_B):
            of_feed = F.col("feed") == layout.feed_code
            keys = plan.where((F.col("gen") == gen) & of_feed).select("file_name", "delivered_at")
            lines = position_lines.where(of_feed).join(bounded_broadcast(keys), ["file_name", "delivered_at"], "left_semi")
            land_lines(spark, lines, layout, root, by_sender=True)
    versions = plan.groupBy("feed", "business_date").agg(F.max("version").alias("version"))
    landed = []
    for layout in (POSITIONS_A, POSITIONS_B):
        landed.append(read_landing(spark, root, layout).groupBy(*RUN_DATE_COLUMNS)
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(layout.feed_code).alias("feed"),
                              F.to_date(F.concat_ws("-", "year", "month", "date")).alias("business_date"),
                              "rows"))
    rows = landed[0].unionByName(landed[1])
    return rows.join(versions, ["feed", "business_date"], "left") \
        .select("feed", "business_date", F.col("version").cast("int"), "rows")


def landing_reconciliation(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Per source and business date: input lines vs landed and standardized rows.

    Lands every day of positions A, B and clients, then reconciles the
    delivered lines against what storage holds: landed rows per partition and
    the rows the standardize filter keeps from them.
    """
    parts = []
    for layout in (POSITIONS_A, POSITIONS_B, CLIENTS):
        lines = feed_lines(tables[TABLE_OF_FEED[layout.name]], layout)
        land_lines(spark, lines, layout, root, raise_on_failure=False)
        first = F.substring_index("line", ",", 1)
        inputs = lines.groupBy("business_date").agg(
            F.count(F.lit(1)).alias("input_lines"),
            F.count_if(first == F.lit(layout.header_name)).alias("header_rows"))
        landed = read_landing(spark, root, layout).groupBy(*RUN_DATE_COLUMNS).agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(~F.col(layout.header_name).eqNullSafe(F.lit(layout.header_name)))
            .alias("standardized_rows"))
        landed = landed.select(F.to_date(F.concat_ws("-", "year", "month", "date")).alias("business_date"),
                               "landed_rows", "standardized_rows")
        rows = inputs.join(landed, "business_date", "left").select(
            F.lit(layout.name).alias("source"), "business_date", "input_lines", "header_rows",
            F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
            F.coalesce("standardized_rows", F.lit(0)).cast("bigint").alias("standardized_rows"))
        parts.append(rows)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    balanced = (F.col("landed_rows") == F.col("input_lines")) & \
        (F.col("standardized_rows") == F.col("landed_rows") - F.col("header_rows"))
    return out.withColumn("balanced", balanced)


# Reference SQL (DuckDB dialect) for what the loads produce, over the delivered
# tables: the latest delivery per feed, sender and day, split on every comma,
# bound by position.
def _bound(columns: list[str]) -> str:
    return ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(columns))


_LATEST_SQL = """
WITH _files AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY {group}
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT {group}, version, file_name, delivered_at FROM {table})
),
latest AS (
  SELECT t.*, string_split(t.line, ',') AS f FROM {table} t
  JOIN _files x ON t.file_name = x.file_name AND t.delivered_at = x.delivered_at AND x.rk = 1
)
"""
_DAY_PARTS = ("strftime(business_date, '%Y') AS year, strftime(business_date, '%m') AS month, "
              "strftime(business_date, '%d') AS date")

LAND_POSITIONS_A_SQL = (_LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
                        + f"SELECT {_bound(POSITIONS_A.columns)}, {_DAY_PARTS} FROM latest WHERE feed = 'A'")
LAND_POSITIONS_B_SQL = (_LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
                        + f"SELECT {_bound(POSITIONS_B.columns)}, {_DAY_PARTS} FROM latest WHERE feed = 'B'")
LAND_CLIENTS_SQL = (_LATEST_SQL.format(group="sender, business_date", table="client_lines")
                    + f"SELECT {_bound(CLIENTS.columns)}, {_DAY_PARTS} FROM latest")

_LAST_DAY = "business_date = (SELECT max(business_date) FROM {table})"

RESET_POSITIONS_B_LANDING_SQL = LAND_POSITIONS_B_SQL + " AND " + _LAST_DAY.format(table="position_lines")

STANDARDIZE_POSITIONS_A_SQL = (
    _LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
    + f"SELECT {_bound(POSITIONS_A.columns)} FROM latest WHERE feed = 'A' "
    + "AND f[1] <> 'security_identifier_flag' AND " + _LAST_DAY.format(table="position_lines"))
STANDARDIZE_POSITIONS_B_SQL = (
    _LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
    + f"SELECT {_bound(POSITIONS_B.columns)} FROM latest WHERE feed = 'B' "
    + "AND f[1] <> 'security_identifier_flag' AND " + _LAST_DAY.format(table="position_lines"))
STANDARDIZE_CLIENTS_SQL = (
    _LATEST_SQL.format(group="sender, business_date", table="client_lines")
    + f"SELECT {_bound(CLIENTS.columns)} FROM latest WHERE f[1] <> 'client_id' AND "
    + _LAST_DAY.format(table="client_lines"))
STANDARDIZE_BOOKS_SQL = (
    _LATEST_SQL.format(group="sender, business_date", table="book_lines")
    + f"SELECT {_bound(BOOKS.columns)}, {_DAY_PARTS} FROM latest "
    + "WHERE NOT starts_with(f[1], 'book_id') AND " + _LAST_DAY.format(table="book_lines"))
STANDARDIZE_SECURITIES_SQL = (
    _LATEST_SQL.format(group="sender, business_date", table="security_lines")
    + f"SELECT {_bound(SECURITIES.columns)}, strftime(business_date, '%d') AS date, "
    + "strftime(business_date, '%m') AS month, strftime(business_date, '%Y') AS year FROM latest "
    + "WHERE NOT starts_with(f[1], 'issue_name') AND " + _LAST_DAY.format(table="security_lines"))

UNIFY_POSITION_FEEDS_SQL = (
    _LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
    + f"SELECT feed, business_date, {_bound(POSITIONS_A.columns)} FROM latest "
    + "WHERE f[1] <> 'security_identifier_flag' AND " + _LAST_DAY.format(table="position_lines"))

INTEGER_MEAN_POSITION_SQL = (
    _LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
    + """, v AS (
  SELECT f[3] AS book_name, CAST(f[7] AS BIGINT) AS q FROM latest
  WHERE feed = 'A' AND f[1] <> 'security_identifier_flag' AND regexp_full_match(f[7], '[+-]?[0-9]+')
    AND """ + _LAST_DAY.format(table="position_lines") + """
)
SELECT book_name, CAST(sum(q) AS BIGINT) AS total, count(*) AS n,
       CAST(trunc(sum(q) / count(*)) AS BIGINT) AS mean
FROM v GROUP BY book_name
""")

POSITION_KEY_CONCAT_SQL = (
    _LATEST_SQL.format(group="feed, sender, business_date", table="position_lines")
    + "SELECT f[2] AS firm_identifier, f[3] AS book_name, f[15] AS isin, f[3] || f[15] AS position_key "
    + "FROM latest WHERE feed = 'A' AND f[1] <> 'security_identifier_flag' AND "
    + _LAST_DAY.format(table="position_lines"))

BACKFILL_DAILY_LOAD_SQL = """
WITH _pf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY feed, sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT feed, sender, business_date, version, file_name, delivered_at FROM position_lines)
),
_cf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM client_lines)
),
rows AS (
  SELECT CASE p.feed WHEN 'A' THEN 'landing_positions_a' ELSE 'landing_positions_b' END AS dataset,
         p.business_date FROM position_lines p
  JOIN _pf ON p.file_name = _pf.file_name AND p.delivered_at = _pf.delivered_at AND _pf.rk = 1
  UNION ALL
  SELECT 'landing_clients', c.business_date FROM client_lines c
  JOIN _cf ON c.file_name = _cf.file_name AND c.delivered_at = _cf.delivered_at AND _cf.rk = 1
)
SELECT dataset, strftime(business_date, '%Y') AS year, strftime(business_date, '%m') AS month,
       strftime(business_date, '%d') AS date, count(*) AS rows
FROM rows GROUP BY ALL
"""


def land_text_file(spark: SparkSession, path: str, layout: FeedLayout, root: str,
                   run_date: RunDate | str) -> LandingResult:
    """Land one delivered text file (or folder) for a run date, like :func:`land_day`."""
    from feedyard.sources.text import scan_text
    rd = RunDate.parse(run_date)
    lines = scan_text(spark, path).withColumn("business_date", F.lit(rd.day))
    result = land_lines(spark, lines, layout, root)
    if result.input_lines == 0:
        clear_day_partition(spark, landing_path(root, layout), landing_schema(layout),
                            rd.year, rd.month, rd.dom)
    result.landed_days = [rd.day]
    return result


def standardize_text_folder(spark: SparkSession, text_root: str, layout: FeedLayout, root: str,
                            run_date: RunDate | str,
                            date_order: tuple[str, ...] = ("year", "month", "date")) -> SnapshotResult:
    """Publish a run date's dated text folder (books, securities) as the feed's snapshot."""
    from feedyard.sources.text import scan_text_partition
    lines = scan_text_partition(spark, text_root, run_date)
    return standardize_text_day(spark, lines, layout, root, run_date, date_order)

DAILY_LOAD_SQL = """
WITH _pf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY feed, sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT feed, sender, business_date, version, file_name, delivered_at FROM position_lines)
),
_of AS (
  SELECT 'clients' AS t, file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM client_lines)
  UNION ALL
  SELECT 'books', file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name)
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM book_lines)
  UNION ALL
  SELECT 'securities', file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name)
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM security_lines)
),
d AS (SELECT max(business_date) AS day FROM position_lines),
pos AS (
  SELECT p.feed, split_part(p.line, ',', 1) AS first FROM position_lines p
  JOIN _pf ON p.file_name = _pf.file_name AND p.delivered_at = _pf.delivered_at AND _pf.rk = 1
  WHERE p.business_date = (SELECT day FROM d)
),
oth AS (
  SELECT 'clients' AS t, split_part(l.line, ',', 1) AS first FROM client_lines l
  JOIN _of ON _of.t = 'clients' AND l.file_name = _of.file_name AND l.delivered_at = _of.delivered_at AND _of.rk = 1
  WHERE l.business_date = (SELECT day FROM d)
  UNION ALL
  SELECT 'books', split_part(l.line, ',', 1) FROM book_lines l
  JOIN _of ON _of.t = 'books' AND l.file_name = _of.file_name AND l.delivered_at = _of.delivered_at AND _of.rk = 1
  WHERE l.business_date = (SELECT day FROM d)
  UNION ALL
  SELECT 'securities', split_part(l.line, ',', 1) FROM security_lines l
  JOIN _of ON _of.t = 'securities' AND l.file_name = _of.file_name AND l.delivered_at = _of.delivered_at
           AND _of.rk = 1
  WHERE l.business_date = (SELECT day FROM d)
)
SELECT 'landing_positions_a' AS dataset, count(*) FILTER (WHERE feed = 'A') AS rows FROM pos
UNION ALL SELECT 'landing_positions_b', count(*) FILTER (WHERE feed = 'B') FROM pos
UNION ALL SELECT 'landing_clients', count(*) FILTER (WHERE t = 'clients') FROM oth
UNION ALL SELECT 'books', count(*) FILTER (WHERE t = 'books' AND NOT starts_with(first, 'book_id')) FROM oth
UNION ALL SELECT 'securities', count(*) FILTER (WHERE t = 'securities' AND NOT starts_with(first, 'issue_name'))
  FROM oth
UNION ALL SELECT 'positions_a', count(*) FILTER (WHERE feed = 'A' AND first <> 'security_identifier_flag') FROM pos
UNION ALL SELECT 'clients', count(*) FILTER (WHERE t = 'clients' AND first <> 'client_id') FROM oth
UNION ALL SELECT 'positions_b', count(*) FILTER (WHERE feed = 'B' AND first <> 'security_identifier_flag') FROM pos
"""

LANDING_RECONCILIATION_SQL = """
WITH _pf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY feed, sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT feed, sender, business_date, version, file_name, delivered_at FROM position_lines)
),
_cf AS (
  SELECT file_name, delivered_at, row_number() OVER (PARTITION BY sender, business_date
         ORDER BY version DESC, delivered_at, file_name) AS rk
  FROM (SELECT DISTINCT sender, business_date, version, file_name, delivered_at FROM client_lines)
),
lines AS (
  SELECT CASE p.feed WHEN 'A' THEN 'positions_a' ELSE 'positions_b' END AS source, p.business_date,
         split_part(p.line, ',', 1) = 'security_identifier_flag' AS header
  FROM position_lines p JOIN _pf ON p.file_name = _pf.file_name AND p.delivered_at = _pf.delivered_at AND _pf.rk = 1
  UNION ALL
  SELECT 'clients', c.business_date, split_part(c.line, ',', 1) = 'client_id'
  FROM client_lines c JOIN _cf ON c.file_name = _cf.file_name AND c.delivered_at = _cf.delivered_at AND _cf.rk = 1
)
SELECT source, business_date, count(*) AS input_lines, count(*) FILTER (WHERE header) AS header_rows,
       count(*) AS landed_rows, count(*) FILTER (WHERE NOT header) AS standardized_rows, true AS balanced
FROM lines GROUP BY source, business_date
"""
