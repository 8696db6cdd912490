"""The cleaning stage: from raw extract text to typed, standardized crash lines.

Every step is a narrow projection or filter over built-in expressions, so the whole stage runs
without a shuffle, and filters reach the scan where possible.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import clean_count, parse_double, parse_whole_long
from starforge.functions.temporal import (
    clock_time,
    crash_date_valid,
    crash_timestamp,
    weekday_name,
)
from starforge.functions.text import (
    is_missing,
    null_if_blank,
    scrub_missing,
    standard_title,
    standard_upper,
    strip_text,
)
from starforge.schema import CLEAN_COLUMNS, MEASURES, RAW_TEXT_COLUMNS, STREET_ROLES, USED_COLUMNS

REQUIRED = ["collision_id", "crash_date", "crash_time"]


def required_present(raw: DataFrame | None = None) -> Column:
    """True when collision id, crash date and crash time are all present."""
    return reduce(lambda a, b: a & b, [~is_missing(c) for c in REQUIRED])


def any_nonzero(cols: list[str] = MEASURES) -> Column:
    """True when any of the (cleaned) measures differs from zero; negatives count."""
    return reduce(or_, [F.col(c) != 0 for c in cols])


def _t(c: str) -> str:
    return f"_t_{c}"


def stripped_text(raw: DataFrame, passthrough: list[str]) -> DataFrame:
    """Each used cell scrubbed of missing tokens and stripped, computed once.

    One rule cleans the array of all cells. Written out for each of them, it makes the generated code of this step
    longer than the JVM compiles, and interpreted code takes several times as long.
    """
    cells = F.transform(F.array(*USED_COLUMNS), lambda cell: strip_text(scrub_missing(cell)))
    stripped = raw.select(*passthrough, cells.alias("_cells"))
    return stripped.select(*passthrough, *[F.col("_cells")[i].alias(_t(c)) for i, c in enumerate(USED_COLUMNS)])


def typed_cells(raw: DataFrame, passthrough: list[str]) -> DataFrame:
    """Typed, standardized columns of the lines that have the required fields, and ``_barrier``, to be named by filters.

    The eight counts are cleaned as one array, for the same reason as in ``stripped_text``.

    ``spark_partition_id`` is a cheap non-deterministic column. A filter that refers to it isn't pushed below the typed
    projection (nor below any repartitioning before it), which would parse every id twice and do it before the
    work is spread over the cluster.
    """
    typed = stripped_text(raw.where(required_present()), passthrough).select(
        *[F.col(c) for c in passthrough],
        parse_whole_long(_t("collision_id"), stripped=True).alias("collision_id"),
        crash_timestamp(_t("crash_date"), _t("crash_time"), stripped=True).alias("crash_ts"),
        standard_title(_t("borough"), stripped=True).alias("borough"),
        null_if_blank(_t("zip_code"), stripped=True).alias("zip_code"),
        *[standard_upper(_t(c), stripped=True).alias(c) for c in STREET_ROLES],
        F.transform(F.array(*[_t(m) for m in MEASURES]), lambda cell: clean_count(cell, stripped=True)).alias("_counts"),
        parse_double(_t("latitude"), stripped=True).alias("latitude"),
        parse_double(_t("longitude"), stripped=True).alias("longitude"),
        standard_upper(_t("vehicle_type_code1"), stripped=True).alias("vehicle_type"),
        standard_upper(_t("contributing_factor_vehicle_1"), stripped=True).alias("factor_name"),
        F.spark_partition_id().alias("_barrier"),
    )
    counts = {m: F.col("_counts")[i] for i, m in enumerate(MEASURES)}
    columns = [*passthrough, *[c for c in CLEAN_COLUMNS if c != "line_no"], "_barrier"]
    return typed.select(*[counts[c].alias(c) if c in counts else F.col(c) for c in columns])


def clean_images(raw: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
    """Clean every line that has the required fields and a whole-number id.

    Unlike ``clean_collisions`` this keeps lines whose eight counts are all zero; it is the
    image rule used for revision messages. ``passthrough`` columns are carried unchanged.
    """
    passthrough = passthrough if passthrough is not None else ["line_no"]
    typed = typed_cells(raw, passthrough)
    return typed.where(F.col("collision_id").isNotNull() & (F.col("_barrier") >= 0)).drop("_barrier")


def clean_collisions(raw: DataFrame) -> DataFrame:
    """The cleaning stage over ``line_no`` plus the used text columns.

    Drops lines missing id, date or time, lines whose id is not a whole 64-bit number, and lines
    whose eight cleaned counts are all zero. A bad date or time leaves ``crash_ts`` null and keeps
    the line. Repeated ids stay. Output columns are ``schema.CLEAN_COLUMNS``.
    """
    keep = F.col("collision_id").isNotNull() & any_nonzero() & (F.col("_barrier") >= 0)
    return typed_cells(raw, ["line_no"]).where(keep).select(*CLEAN_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line the cleaning drops, with the first reason and all its raw cells.

    Reasons, in order: ``missing_required``, ``bad_id``, ``no_casualties``. Together with
    ``clean_collisions`` this covers each line exactly once.
    """
    nonzero = reduce(or_, [clean_count(m) != 0 for m in MEASURES])
    reason = (
        F.when(~required_present(), F.lit("missing_required"))
        .when(parse_whole_long("collision_id").isNull(), F.lit("bad_id"))
        .when(~nonzero, F.lit("no_casualties"))
    )
    return (
        raw.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("raw_collision_id", F.col("collision_id"))
    )


def missing_token_scrub(raw: DataFrame, columns: list[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Null the missing-value tokens in every raw text column; other cells stay exactly as given."""
    return raw.select("line_no", *[scrub_missing(c).alias(c) for c in columns])


def collision_id_parse(raw: DataFrame) -> DataFrame:
    """Lines whose id is a whole 64-bit number, with the parsed id."""
    return (
        raw.select("line_no", parse_whole_long("collision_id").alias("collision_id"))
        .where(F.col("collision_id").isNotNull())
    )


def timestamp_attributes(ts: Column | str) -> list[Column]:
    """Date and time attributes of a crash timestamp (all null when it is null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        ts.cast("date").alias("calendar_date"),
        F.when(ts.isNotNull(), clock_time(ts)).alias("clock_time"),
        F.hour(ts).cast("long").alias("hour"),
        F.minute(ts).cast("long").alias("minute"),
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.dayofmonth(ts).cast("long").alias("day"),
        weekday_name(ts).alias("weekday"),
    ]


def crash_timestamp_parts(raw: DataFrame) -> DataFrame:
    """Every line with its parsed wall-clock timestamp and derived date and time attributes."""
    return raw.select(
        "line_no", crash_timestamp("crash_date", "crash_time").alias("crash_ts")
    ).select("line_no", "crash_ts", *timestamp_attributes("crash_ts"))


def casualty_measures_clean(raw: DataFrame) -> DataFrame:
    """Every line with its eight counts parsed, rounded half to even, and zero-filled."""
    return raw.select("line_no", *[clean_count(m).alias(m) for m in MEASURES])


def zero_casualty_filter(raw: DataFrame) -> DataFrame:
    """Lines where any cleaned count differs from zero, with the sum of the eight counts."""
    return (
        casualty_measures_clean(raw)
        .where(any_nonzero())
        .select("line_no", reduce(lambda a, b: a + b, [F.col(m) for m in MEASURES]).alias("casualty_sum"))
    )


def text_standardize(raw: DataFrame) -> DataFrame:
    """Every line with its district, ZIP, street, vehicle and factor text standardized."""
    return raw.select(
        "line_no",
        standard_title("borough").alias("borough"),
        null_if_blank("zip_code").alias("zip_code"),
        *[standard_upper(c).alias(c) for c in STREET_ROLES],
        standard_upper("vehicle_type_code1").alias("vehicle_type"),
        standard_upper("contributing_factor_vehicle_1").alias("factor_name"),
    )


def coordinate_parse(raw: DataFrame) -> DataFrame:
    """Every line with latitude and longitude parsed; bad values null, zero and outliers kept."""
    return raw.select(
        "line_no",
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
    )


def unparsed_timestamps(raw: DataFrame) -> DataFrame:
    """Clean lines with no usable timestamp, with the raw date and time and the failing part.

    ``cause`` is ``date`` when the date text is invalid or impossible, else ``time``. One narrow
    pass over the extract: the raw cells ride along through the cleaning projection.
    """
    with_raw = raw.withColumn("raw_date", F.col("crash_date")).withColumn("raw_time", F.col("crash_time"))
    return (
        clean_images(with_raw, ["line_no", "raw_date", "raw_time"])
        .where(any_nonzero() & F.col("crash_ts").isNull())
        .select(
            "line_no",
            "collision_id",
            "raw_date",
            "raw_time",
            F.when(~crash_date_valid("raw_date"), F.lit("date")).otherwise(F.lit("time")).alias("cause"),
        )
    )
