"""Streaming the revision feed: latest images, daily totals, fatality alerts, hourly counts.

Every query reads a folder of feed files as a file stream, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once sink: the file sink (append), or
``foreachBatch`` writing each micro-batch to a folder named after its batch id (a replayed batch
overwrites its own folder). Stopping and restarting from the same checkpoint therefore neither
loses nor double-counts messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from starforge.operators.cleaning import any_nonzero, clean_images, required_present
from starforge.functions.numbers import parse_whole_long
from starforge.plans.current_crashes import apply_changes, from_feed, latest_images
from starforge.streaming import state as S

FEED_TRIGGER_FILES = 1


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str


def feed_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = FEED_TRIGGER_FILES) -> DataFrame:
    """The feed files under ``folder`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def stream_images(stream: DataFrame) -> DataFrame:
    """Cleaned images of streamed messages (all-zero images kept)."""
    return clean_images(stream, ["update_seq", "delivered_at"])


def stream_rejects(stream: DataFrame) -> DataFrame:
    """Streamed messages that fail the required-field or whole-number id rules."""
    ok = required_present() & parse_whole_long("collision_id").isNotNull()
    return stream.where(~ok)


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_latest(stream: DataFrame, paths: StreamPaths, rejects: StreamPaths) -> None:
    """Merge clean messages into the crash table at ``paths.output``; write each rejected message once.

    The table ignores messages that it already reflects, so a batch that is run again changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_changes(paths.output, from_feed(batch))

    q1 = (
        stream_images(stream)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        stream_rejects(stream)
        .dropDuplicates(["update_seq"])
        .writeStream.format("parquet")
        .option("checkpointLocation", rejects.checkpoint)
        .option("path", rejects.output)
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)
    _run(q2)


def current_images(spark: SparkSession, output: str) -> DataFrame:
    """The latest clean image of every crash in the table, all-zero ones included."""
    return latest_images(spark, output).drop("withdrawn_at")


def daily_totals(stream: DataFrame, paths: StreamPaths) -> None:
    """Keep each crash's latest image as state; every batch writes those that it changed."""
    image = F.struct(
        "delivered_at",
        "update_seq",
        F.col("crash_ts").cast("date").alias("calendar_date"),
        any_nonzero().alias("counts"),
        F.col("number_of_persons_injured").alias("persons_injured"),
        F.col("number_of_persons_killed").alias("persons_killed"),
    )
    latest = stream_images(stream).groupBy("collision_id").agg(F.max(image).alias("latest"))
    q = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_batch_writer(paths.output))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Daily totals over the latest image of every crash, which is the greatest one written."""
    latest = spark.read.parquet(output).groupBy("collision_id").agg(F.max("latest").alias("latest"))
    return (
        latest.select("latest.*").where("counts")
        .groupBy("calendar_date")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.sum("persons_injured").cast("long").alias("persons_injured"),
            F.sum("persons_killed").cast("long").alias("persons_killed"),
        )
    )


def fatality_alerts(stream: DataFrame, paths: StreamPaths) -> None:
    """Append one alert per crash, the first time a message reports a death."""
    fatal = stream_images(stream).where(F.col("number_of_persons_killed") > 0).select(
        "collision_id", "update_seq", "delivered_at", "number_of_persons_killed"
    )
    alerts = fatal.groupBy("collision_id").applyInPandasWithState(
        S.first_fatal_alert, S.ALERT_SCHEMA, S.ALERT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    q = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(S.ALERT_SCHEMA).parquet(output)


def hourly_counts(stream: DataFrame, paths: StreamPaths) -> None:
    """Exact distinct messages and crash ids per one-hour arrival window, updated per batch.

    No watermark is set, so a message arriving out of time order still lands in its own window.
    """
    tagged = stream.select(
        F.window("delivered_at", "1 hour").start.cast("timestamp_ntz").alias("window_start"),
        "update_seq",
        "collision_id",
    )
    counts = tagged.groupBy("window_start").applyInPandasWithState(
        S.window_distinct_counts, S.WINDOW_COUNT_SCHEMA, S.WINDOW_STATE, "update", GroupStateTimeout.NoTimeout
    )
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_batch_writer(paths.output))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final counts per window: counts only grow, so the largest written value is the latest."""
    return (
        spark.read.parquet(output)
        .groupBy("window_start")
        .agg(F.max("messages").alias("messages"), F.max("collisions").alias("collisions"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "messages",
            "collisions",
        )
    )
