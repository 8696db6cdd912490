"""Jobs over a data folder: the crash revision feed in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import revisions as R
from starforge.operators.analytics import crash_dedup_latest_by_id
from starforge.operators.registered_streets import registered_streets
from starforge.operators.street_history import apply_register
from starforge.plans import current_crashes as CC
from starforge.plans.jobs import clean_table
from starforge.session import run_folder, stage
from starforge.sources.feed import read_feed
from starforge.sources.tables import read_extract, read_table

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("update_seq", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("number_of_persons_injured", T.LongType()),
        T.StructField("number_of_persons_killed", T.LongType()),
    ]
)


def crash_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every revised crash, merged into a (new, empty) history table."""
    images = R.feed_images(read_feed(spark, data_dir))
    folder = run_folder(spark, "revision-history")
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    return stage(R.merge_history(empty, images), f"{folder}/history")


def killed_count_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose death count a later revision raised, with when the raise first arrived."""
    return R.killed_count_upgrades(
        R.extract_images(read_extract(spark, data_dir)), R.feed_images(read_feed(spark, data_dir))
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and crashes per delivery-lag bucket."""
    return R.lateness_profile(R.feed_images(read_feed(spark, data_dir)))


def feed_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once and whether the copies are identical."""
    return R.redelivery_report(read_feed(spark, data_dir))


def _reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """All images of the extract and the feed, as changes to a crash table."""
    extract, feed = read_extract(spark, data_dir), read_feed(spark, data_dir)
    return CC.from_extract(R.extract_images(extract)).unionByName(CC.from_feed(R.feed_images(feed)))


def crash_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current crash table after the extract and the feed."""
    table = run_folder(spark, "crash-table")
    CC.apply_changes(table, _reported(spark, data_dir))
    return CC.current_crashes(spark, table)


def casualty_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feed changes the crash and casualty figures of each district and year."""
    extract = stage(R.extract_images(read_extract(spark, data_dir)), f"{run_folder(spark, 'restatement')}/extract")
    images = R.feed_images(read_feed(spark, data_dir))
    return R.restatement(R.upsert_latest(extract, images.where(F.lit(False))), R.upsert_latest(extract, images))


def crash_withdrawals_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current crash table after the extract, the feed and the withdrawal notices; unusable notices are stored beside it."""
    notices = read_table(spark, data_dir, "crash_withdrawals")
    table = run_folder(spark, "crash-table")
    reported = _reported(spark, data_dir)
    stage(R.rejected_notices(notices), f"{table}-rejects")
    CC.apply_changes(table, reported.unionByName(CC.from_notices(notices, reported)))
    return CC.current_crashes(spark, table)


def star_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star from the extract, then merge the feed into it without a rebuild."""
    from starforge.plans.jobs import RUN_DATE
    from starforge.plans.merge import merge_feed
    from starforge.plans.star import refresh_star

    star = refresh_star(read_extract(spark, data_dir), run_folder(spark, "warehouse"), "resolve", RUN_DATE)
    merged = merge_feed(star, R.feed_images(read_feed(spark, data_dir)), run_folder(spark, "warehouse-merged"), RUN_DATE)
    return merged.fact


def street_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every street's name, stored from the street register."""
    return apply_register(read_table(spark, data_dir, "street_register"), run_folder(spark, "street-history"))


def crash_register_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash with the registered street that bore its street name on the crash date."""
    crashes = crash_dedup_latest_by_id(clean_table(spark, data_dir)).select("collision_id", "crash_ts", "on_street_name")
    staged = stage(crashes, f"{run_folder(spark, 'registered-streets')}/crashes")
    return registered_streets(staged, street_dimension_history(spark, data_dir))
