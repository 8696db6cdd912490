"""Jobs over a data folder: cleaning stages and the star schema.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs from ``data_dir`` and returns
a DataFrame. Jobs that write tables write them under the session's shared working folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import cleaning as C
from starforge.operators import dimensions as D
from starforge.plans.star import Star, build_star_staged, refresh_star, stage_clean
from starforge.plans.vehicles import named_vehicles, store_vehicle_fact
from starforge.schema import RAW_TEXT_COLUMNS
from starforge.session import run_folder
from starforge.sources.tables import read_extract, read_table, require_columns, spread

# Run date stamped on fact rows by the registered jobs, so their output is reproducible.
RUN_DATE = dt.date(2025, 1, 1)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned crash lines of the extract in ``data_dir``."""
    return C.clean_collisions(read_extract(spark, data_dir))


def staged_clean(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """Cleaned crash lines, staged once in a run folder for jobs that reuse them."""
    return stage_clean(read_extract(spark, data_dir), run_folder(spark, purpose))


def in_memory_star(spark: SparkSession, data_dir: str, mode: str = "resolve") -> Star:
    """The seven star tables over a staged clean table, without writing the star."""
    folder = run_folder(spark, f"star-{mode}")
    clean = stage_clean(read_extract(spark, data_dir), folder)
    return build_star_staged(clean, f"{folder}/_members", mode, RUN_DATE)


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with ``line_no`` and all 29 text columns."""
    raw = read_table(spark, data_dir, "crash_records")
    require_columns(raw, ["line_no", *RAW_TEXT_COLUMNS])
    return spread(raw.select("line_no", *RAW_TEXT_COLUMNS), "line_no")


# --- cleaning stage -------------------------------------------------------------------------


def clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning stage over the crash extract."""
    return clean_table(spark, data_dir)


def missing_token_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 raw columns with missing-value tokens nulled and everything else untouched."""
    return C.missing_token_scrub(raw_extract(spark, data_dir))


def collision_id_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose crash id is a whole 64-bit number, with that number."""
    return C.collision_id_parse(read_extract(spark, data_dir))


def crash_timestamp_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's wall-clock timestamp with date and time attributes."""
    return C.crash_timestamp_parts(read_extract(spark, data_dir))


def casualty_measures_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's eight casualty counts as whole numbers."""
    return C.casualty_measures_clean(read_extract(spark, data_dir))


def zero_casualty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with any non-zero cleaned casualty count, with their count sum."""
    return C.zero_casualty_filter(read_extract(spark, data_dir))


def text_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's district, ZIP, street, vehicle and factor text standardized."""
    return C.text_standardize(read_extract(spark, data_dir))


def coordinate_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's parsed coordinates."""
    return C.coordinate_parse(read_extract(spark, data_dir))


def rejected_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the cleaning drops, with the first reason; also written to a quarantine table."""
    rejected = C.rejected_lines(raw_extract(spark, data_dir))
    folder = run_folder(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected_lines")
    return spark.read.parquet(f"{folder}/rejected_lines").select(
        "line_no", "reason", "raw_collision_id"
    )


def unparsed_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines kept without a usable timestamp, with the raw text that failed."""
    return C.unparsed_timestamps(read_extract(spark, data_dir))


# --- dimensions and fact --------------------------------------------------------------------


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of observed crash dates."""
    return D.dim_date(clean_table(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day dimension of observed crash times, keyed from zero."""
    return D.dim_time(clean_table(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (borough, ZIP) pairs."""
    return D.dim_location(clean_table(spark, data_dir))


def dim_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street dimension shared by the three street roles, UNKNOWN resolved to key 0."""
    return D.dim_street(clean_table(spark, data_dir), "resolve")


def dim_street_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street dimension with a literal UNKNOWN numbered beside the key-0 member."""
    return D.dim_street(clean_table(spark, data_dir), "append")


def dim_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-vehicle type dimension, UNKNOWN resolved to key 0."""
    return D.dim_vehicle_type(clean_table(spark, data_dir), "resolve")


def dim_vehicle_type_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-vehicle type dimension with a literal UNKNOWN numbered beside the key-0 member."""
    return D.dim_vehicle_type(clean_table(spark, data_dir), "append")


def dim_contributing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing-factor dimension, UNKNOWN resolved to key 0."""
    return D.dim_contributing_factor(clean_table(spark, data_dir), "resolve")


def dim_contributing_factor_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing-factor dimension with a literal UNKNOWN numbered beside the key-0 member."""
    return D.dim_contributing_factor(clean_table(spark, data_dir), "append")


def fact_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision fact with every key resolved (missing and UNKNOWN names give key 0)."""
    return in_memory_star(spark, data_dir, "resolve").fact


def fact_collision_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision fact in append mode (missing names give null keys, UNKNOWN duplicates rows)."""
    return in_memory_star(spark, data_dir, "append").fact


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the seven warehouse tables; returns the written fact table."""
    target = run_folder(spark, "warehouse")
    return refresh_star(read_extract(spark, data_dir), target, "resolve", RUN_DATE).fact


def star_schema_refresh_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh in append mode (null keys, UNKNOWN matching two members); returns the fact."""
    target = run_folder(spark, "warehouse-append")
    return refresh_star(read_extract(spark, data_dir), target, "append", RUN_DATE).fact


def crash_vehicle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the vehicle-level fact and return it with its type and factor names."""
    return named_vehicles(store_vehicle_fact(raw_extract(spark, data_dir), run_folder(spark, "vehicles")))
