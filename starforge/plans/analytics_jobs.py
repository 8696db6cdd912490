"""Jobs over a data folder: casualty analytics and audits of the crash extract.

Each job takes ``(spark, data_dir)``, cleans the extract found there and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import analytics as A
from starforge.operators import quality as Q
from starforge.operators.nearest import nearest_known
from starforge.operators.periods import daily_summaries, distinct_in_periods, trailing_periods
from starforge.operators.secondary import secondary_crashes
from starforge.plans.jobs import clean_table, raw_extract
from starforge.session import run_folder, stage


def casualties_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and casualty totals by district and crash year."""
    return A.casualties_by_borough_year(clean_table(spark, data_dir))


def casualties_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crash and casualty totals over the whole city."""
    return A.casualties_by_month(clean_table(spark, data_dir))


def casualties_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts by weekday and hour of day."""
    return A.casualties_by_weekday_hour(clean_table(spark, data_dir))


def top_streets_by_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 on-streets with the most persons injured."""
    return A.top_streets_by_injuries(clean_table(spark, data_dir))


def contributing_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-vehicle factors ranked by crash count within each district."""
    return A.contributing_factor_ranking(clean_table(spark, data_dir))


def vehicle_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties and fatal share by first-vehicle type."""
    return A.vehicle_type_severity(clean_table(spark, data_dir))


def zip_code_rank_within_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes ranked by persons injured within each district."""
    return A.zip_code_rank_within_borough(clean_table(spark, data_dir))


def rolling_28_day_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily persons injured per district with a trailing 28-day total."""
    return A.rolling_28_day_injuries(clean_table(spark, data_dir))


def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons injured per district and year with the change against the year before."""
    return A.borough_year_over_year(clean_table(spark, data_dir))


def intersection_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 unordered street intersections with the most crashes."""
    return A.intersection_hotspots(clean_table(spark, data_dir))


def crash_dedup_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current clean line per crash id: the last one in extract order."""
    return A.crash_dedup_latest_by_id(clean_table(spark, data_dir))


def borough_zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes placed in more than one district."""
    return A.borough_zip_conflicts(clean_table(spark, data_dir))


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned street names with two or more raw spellings, over every extract line."""
    return Q.street_spelling_variants(raw_extract(spark, data_dir))


def approx_distinct_streets_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct on-streets per district."""
    return A.approx_distinct_streets_by_borough(clean_table(spark, data_dir))


def approx_injury_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of persons injured per crash, per district."""
    return A.approx_injury_quantiles(clean_table(spark, data_dir))


def stratified_crash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of clean crashes in every district."""
    return A.stratified_crash_sample(clean_table(spark, data_dir))


def heavy_hitter_streets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent on-streets, found with a bounded-memory frequent-items pass."""
    streets = clean_table(spark, data_dir).select("on_street_name")
    return A.heavy_hitter_streets_approx(stage(streets, f"{run_folder(spark, 'heavy-hitters')}/streets"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, padded, distinct and longest values of every raw extract column."""
    return Q.raw_column_profile(raw_extract(spark, data_dir))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that repeat an earlier line cell for cell."""
    return Q.exact_duplicate_lines(raw_extract(spark, data_dir))


def fatal_crash_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fatal crash line with place, streets, vehicle, factor and death counts."""
    return A.fatal_crash_listing(clean_table(spark, data_dir))


def vulnerable_road_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pedestrian and cyclist share of casualties by district and year."""
    return A.vulnerable_road_user_share(clean_table(spark, data_dir))


def daily_casualty_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free daily series of crashes and casualties."""
    return A.daily_casualty_calendar(clean_table(spark, data_dir))


def casualty_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by district and year with all subtotals and a grand total."""
    return A.casualty_rollup_cube(clean_table(spark, data_dir))


def street_role_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each street is named as on, cross and off street."""
    return A.street_role_usage(clean_table(spark, data_dir))


def crash_grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 hundredth-degree map cells with the most persons injured."""
    return A.crash_grid_hotspots(clean_table(spark, data_dir))


def duplicate_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ids on two or more clean lines and whether the repeats are identical."""
    return A.duplicate_collision_report(clean_table(spark, data_dir))


def casualty_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean crashes whose person totals disagree with their parts."""
    return A.casualty_total_mismatch(clean_table(spark, data_dir))


def coordinate_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean crashes with a missing, zero or out-of-range position."""
    return A.coordinate_quality_flags(clean_table(spark, data_dir))


def secondary_crash_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash that followed another one within two hours and a kilometre, with that crash."""
    crashes = A.crash_dedup_latest_by_id(clean_table(spark, data_dir))
    crashes = crashes.where(F.col("crash_ts").isNotNull() & A.usable_position())
    columns = crashes.select("collision_id", "crash_ts", "latitude", "longitude")
    return secondary_crashes(stage(columns, f"{run_folder(spark, 'secondary')}/crashes"))


def nearest_zip_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For clean crashes with a position but no ZIP code, the ZIP code of the nearest crash that has one."""
    found = nearest_known(clean_table(spark, data_dir), "zip_code")
    return found.select("line_no", F.col("zip_code").alias("filled_zip_code"), "source_line_no", "distance_m")


def streets_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day the number of distinct on-streets with crashes in the year that ends with it, from stored daily summaries."""
    clean = clean_table(spark, data_dir).select(F.col("crash_ts").cast("date").alias("day"), "on_street_name")
    summaries = stage(daily_summaries(clean, "day", "on_street_name"), f"{run_folder(spark, 'street-summaries')}/days")
    found = distinct_in_periods(summaries, trailing_periods(summaries, 365))
    return found.select(F.col("last_day").alias("calendar_date"), F.col("distinct_values").alias("distinct_streets"))
