"""Streaming jobs over a data folder.

The stored feed and CSV tables are replayed as arriving files: the feed is landed in a watched
folder as deliveries in ``update_seq`` order (one file each, written one after another, so the
file stream takes them oldest first), and every stored CSV file becomes a file in a watched
folder. Each job then runs its stream until all landed files are consumed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import remove_run_folder, run_folder
from starforge.sources import csv_files as CF
from starforge.sources.feed import read_feed
from starforge.sources.tables import read_table
from starforge.streaming import csv_folder as CSVS
from starforge.streaming import feed as FS

# Rows per landed feed delivery (one file, written by one task).
ROWS_PER_DELIVERY = 500_000
# Small row groups let several tasks read one delivery.
ROW_GROUP_BYTES = 4 << 20


def land_in_order(df: DataFrame, folder: str, order_col: str, min_deliveries: int = 4) -> int:
    """Append ``df`` to ``folder`` as consecutive ranges of ``order_col``, oldest range first.

    Returns the number of deliveries written. Every row lands in exactly one delivery.
    """
    span = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if span is None or span["n"] == 0:
        df.limit(0).write.mode("append").parquet(folder)
        return 0
    lo, hi, n = int(span["lo"]), int(span["hi"]), int(span["n"])
    deliveries = max(min_deliveries, math.ceil(n / ROWS_PER_DELIVERY))
    width = max(1, math.ceil((hi - lo + 1) / deliveries))
    # Dealt once, so that each delivery reads its own rows and not the whole table.
    dealt = run_folder(df.sparkSession, "deliveries")
    number = F.floor((F.col(order_col) - lo) / width).cast("int")
    df.withColumn("_delivery", number).write.partitionBy("_delivery").parquet(dealt)
    parts = df.sparkSession.read.parquet(dealt)
    for k in range(deliveries):
        part = parts.where(F.col("_delivery") == k).drop("_delivery").coalesce(1).sortWithinPartitions(order_col)
        part.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    remove_run_folder(df.sparkSession, dealt)
    return deliveries


def _landed_feed(spark: SparkSession, data_dir: str) -> tuple[str, object]:
    feed = read_feed(spark, data_dir)
    folder = run_folder(spark, "feed-landing")
    land_in_order(feed, folder, "update_seq")
    return folder, feed.schema


def _paths(spark: SparkSession, purpose: str) -> FS.StreamPaths:
    base = run_folder(spark, purpose)
    return FS.StreamPaths(f"{base}/checkpoint", f"{base}/output")


def crash_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean image per crash from the feed stream, upserted by crash id."""
    folder, schema = _landed_feed(spark, data_dir)
    paths = _paths(spark, "feed-ingest")
    FS.ingest_latest(FS.feed_stream(spark, folder, schema), paths, _paths(spark, "feed-rejects"))
    return FS.current_images(spark, paths.output)


def streaming_daily_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily casualty totals over each crash's latest image, maintained from the stream."""
    folder, schema = _landed_feed(spark, data_dir)
    paths = _paths(spark, "feed-daily")
    FS.daily_totals(FS.feed_stream(spark, folder, schema), paths)
    return FS.read_daily_totals(spark, paths.output)


def streaming_fatality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per crash, the first time a feed message reports a death."""
    folder, schema = _landed_feed(spark, data_dir)
    paths = _paths(spark, "feed-alerts")
    FS.fatality_alerts(FS.feed_stream(spark, folder, schema), paths)
    return FS.read_alerts(spark, paths.output)


def streaming_hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and crashes per hour of arrival, from the stream."""
    folder, schema = _landed_feed(spark, data_dir)
    paths = _paths(spark, "feed-hourly")
    FS.hourly_counts(FS.feed_stream(spark, folder, schema), paths)
    return FS.read_hourly_counts(spark, paths.output)


def csv_folder_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every CSV file dropped in a watched folder, each file ingested once."""
    folder = run_folder(spark, "csv-watch")
    CF.materialize(read_table(spark, data_dir, "crash_csv_files"), folder)
    paths = _paths(spark, "csv-stream")
    CSVS.ingest_folder(spark, folder, paths, run_folder(spark, "csv-stream-quarantine"))
    return CSVS.read_ingested(spark, paths.output)
