"""Streaming quote jobs: a running ticker average and watermarked daily statistics.

The running average is a Structured Streaming aggregation whose state lives
in the query's checkpoint; each micro-batch publishes the complete, small
per-ticker table. Parsing and failure rules are those of the batch report, so
the final state equals it.

Daily statistics use an explicit event-time watermark: when a group of files
arrives, lines dated before (latest quote date of all earlier groups - 10
days) are late. Late lines go to a side table instead of being dropped
silently, which Spark's built-in watermark cannot do. A micro-batch may hold
many groups. The watermark state is one row per micro-batch, so a replayed batch recomputes exactly the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.plans import quotes as Q
from feedyard.session import apply_job_conf, join_path, shared_root
from feedyard.sinks.writes import path_exists


def running_average_path(root: str) -> str:
    return join_path(root, "ticker_running_average")


def start_ticker_average(stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep (Ticker, quotes, avg_price) up to date as quote files stream in."""
    agg = Q.quote_prices(stream).groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("Price").alias("avg_price"))

    def publish(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(running_average_path(root))

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def running_average(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(running_average_path(root))


def accepted_path(root: str) -> str:
    return join_path(root, "accepted_quotes")


def late_path(root: str) -> str:
    return join_path(root, "late_quotes")


def watermark_path(root: str) -> str:
    return join_path(root, "quote_watermarks")


def apply_quote_batch(batch: DataFrame, batch_id: int, root: str, delay_days: int = 10) -> None:
    """Split quote files into accepted and late lines by the watermark.

    A micro-batch holds one or more whole groups of files that arrived at the same
    moment. Each group meets the watermark of all groups before it.
    """
    spark = batch.sparkSession
    apply_job_conf(spark)  # a stream turns adaptive execution off: every small step would run and write in 200 tasks
    marks = watermark_path(root)
    latest = None
    if path_exists(spark, marks):
        earlier = spark.read.parquet(marks).where(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("max_date")).collect()[0][0]
    shared_root(spark)  # names the folder that checkpoint() writes to
    rows = Q.quote_history(batch, keep=("delivered_at",)).checkpoint()
    # One row for each moment at which files arrived.
    before = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("delivered_at").agg(F.max("quote_date").alias("max_date")).select(
        "delivered_at", F.greatest(F.lit(latest).cast("date"), F.max("max_date").over(before)).alias("seen"))
    late = F.coalesce(F.col("quote_date") < F.date_sub("seen", delay_days), F.lit(False))
    flagged = rows.join(F.broadcast(groups), "delivered_at", "left").select(
        "line_id", "ticker", "quote_date", "price", late.alias("late"), F.lit(batch_id).alias("batch_id"))
    for df, path in ((flagged.where("not late"), accepted_path(root)), (flagged.where("late"), late_path(root))):
        (df.drop("late").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    (rows.agg(F.max("quote_date").alias("max_date")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(marks))


def start_daily_quotes(stream: DataFrame, root: str, checkpoint: str, delay_days: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_quote_batch(df, bid, root, delay_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_quote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and quote date over accepted lines: quotes and mean price."""
    acc = spark.read.parquet(accepted_path(root))
    return acc.groupBy("ticker", "quote_date").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("price").alias("daily_price"))


def late_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that came after the watermark; no rows while none has."""
    accepted = spark.read.parquet(accepted_path(root))
    if path_exists(spark, late_path(root)):
        return spark.read.schema(accepted.schema).parquet(late_path(root))  # the folder may hold no file yet
    return accepted.limit(0)
