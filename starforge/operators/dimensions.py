"""Dimensions numbered by first appearance.

A member's key follows the position of the first clean line that shows it. Members are found
with one partial-then-final aggregation per dimension (only distinct members are shuffled), and
keys come from ``keys.sequence_keys``, so no step gathers the dimension into one task.

Unknown members: in ``resolve`` mode (the default) a literal ``UNKNOWN`` value is not numbered
and maps, like a missing value, to the key-0 ``UNKNOWN`` member. In ``append`` mode every value
is numbered, ``UNKNOWN`` included, and the key-0 row is added beside it, so a literal
``UNKNOWN`` matches two members -- the behaviour of warehouses loaded that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.temporal import clock_time, weekday_name
from starforge.operators.keys import ROLE_STRIDE, sequence_keys
from starforge.schema import STREET_ROLES, UNKNOWN

MODES = ("resolve", "append")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown-member mode must be one of {MODES}, got {mode!r}")


def first_seen_members(df: DataFrame, cols: list[str], position: str = "line_no") -> DataFrame:
    """Distinct combinations of ``cols`` (null equal to null) with their first position."""
    return df.groupBy(*cols).agg(F.min(position).alias("_first"))


def unknown_member(spark, name_col: str, key_col: str) -> DataFrame:
    """The one-row key-0 ``UNKNOWN`` member."""
    return spark.range(1).select(
        F.lit(UNKNOWN).alias(name_col), F.lit(0).cast("long").alias(key_col)
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Observed calendar dates (a null date is one member), keyed 1.. by first appearance."""
    members = first_seen_members(
        clean.select("line_no", F.col("crash_ts").cast("date").alias("calendar_date")),
        ["calendar_date"],
    )
    d = F.col("calendar_date")
    return sequence_keys(members, "date_key", "_first").select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        weekday_name(d).alias("weekday"),
        "date_key",
    )


def dim_time(clean: DataFrame) -> DataFrame:
    """Observed times of day (a null time is one member), keyed 0.. by first appearance."""
    ts = F.col("crash_ts")
    members = first_seen_members(
        clean.select(
            "line_no",
            F.when(ts.isNotNull(), clock_time(ts)).alias("clock_time"),
            F.hour(ts).cast("long").alias("hour"),
            F.minute(ts).cast("long").alias("minute"),
        ),
        ["clock_time", "hour", "minute"],
    )
    return sequence_keys(members, "time_key", "_first", start=0).select(
        "clock_time", "hour", "minute", "time_key"
    )


def dim_location(clean: DataFrame) -> DataFrame:
    """Distinct (borough, ZIP) pairs, null parts kept as members, keyed 1.. by first appearance."""
    members = first_seen_members(clean, ["borough", "zip_code"])
    return sequence_keys(members, "location_key", "_first").select(
        "borough", "zip_code", "location_key"
    )


def _named_dimension(
    members: DataFrame, name_col: str, key_col: str, mode: str, position: str = "_first"
) -> DataFrame:
    _check_mode(mode)
    if mode == "resolve":
        members = members.where(F.col(name_col) != F.lit(UNKNOWN))
    keyed = sequence_keys(members, key_col, position).select(name_col, key_col)
    return unknown_member(members.sparkSession, name_col, key_col).unionByName(keyed)


def dim_street(clean: DataFrame, mode: str = "resolve") -> DataFrame:
    """One street dimension for the on, off and cross roles.

    Names are numbered by first appearance in the stacked sequence: every on-street name in line
    order, then every off-street name, then every cross-street name. One ``posexplode`` keeps the
    stack in a single scan; the role index orders the stack.
    """
    return _named_dimension(street_members(clean), "street_name", "street_key", mode)


def dim_vehicle_type(clean: DataFrame, mode: str = "resolve") -> DataFrame:
    """Distinct first-vehicle types plus the key-0 ``UNKNOWN`` member."""
    members = first_seen_members(clean.where(F.col("vehicle_type").isNotNull()), ["vehicle_type"])
    return _named_dimension(members, "vehicle_type", "vehicle_type_key", mode)


def dim_contributing_factor(clean: DataFrame, mode: str = "resolve") -> DataFrame:
    """Distinct first-vehicle contributing factors plus the key-0 ``UNKNOWN`` member."""
    members = first_seen_members(
        clean.where(F.col("factor_name").isNotNull()).select("line_no", "factor_name"),
        ["factor_name"],
    )
    return _named_dimension(members, "factor_name", "factor_key", mode)


# Member columns of the five dimensions that take one value per line, and their grouping sets.
MEMBER_SETS = {
    "dim_date": ["calendar_date"],
    "dim_time": ["clock_time", "hour", "minute"],
    "dim_location": ["borough", "zip_code"],
    "dim_vehicle_type": ["vehicle_type"],
    "dim_contributing_factor": ["factor_name"],
}
_MEMBER_COLS = [c for cols in MEMBER_SETS.values() for c in cols]


def _set_id(cols: list[str]) -> int:
    """``grouping_id()`` of a grouping set over ``_MEMBER_COLS`` (bit set = column aggregated)."""
    n = len(_MEMBER_COLS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_MEMBER_COLS) if c not in cols)


def line_members(clean: DataFrame) -> DataFrame:
    """First appearance of every member of the five one-value-per-line dimensions, in one pass.

    A single grouping-sets aggregation over the clean table (partial aggregation before the
    shuffle) replaces one scan per dimension. ``_set`` tells the dimensions apart.
    """
    ts = F.col("crash_ts")
    base = clean.select(
        "line_no",
        ts.cast("date").alias("calendar_date"),
        F.when(ts.isNotNull(), clock_time(ts)).alias("clock_time"),
        F.hour(ts).cast("long").alias("hour"),
        F.minute(ts).cast("long").alias("minute"),
        "borough",
        "zip_code",
        "vehicle_type",
        "factor_name",
    )
    return base.groupingSets(list(MEMBER_SETS.values()), *_MEMBER_COLS).agg(
        F.min("line_no").alias("_first"), F.grouping_id().alias("_set")
    )


def street_members(clean: DataFrame) -> DataFrame:
    """First appearance of every street name in the stacked on, off, cross sequence."""
    stacked = clean.select(
        "line_no",
        F.posexplode(F.array(*[F.col(c) for c in STREET_ROLES])).alias("_role", "street_name"),
    ).where(F.col("street_name").isNotNull())
    position = F.col("_role").cast("long") * F.lit(ROLE_STRIDE) + F.col("line_no")
    return stacked.groupBy("street_name").agg(F.min(position).alias("_first"))


def dimensions_from_members(
    lines: DataFrame, streets: DataFrame, mode: str
) -> dict[str, DataFrame]:
    """The six dimensions from precomputed members (``line_members``, ``street_members``)."""

    def members(name: str) -> DataFrame:
        return lines.where(F.col("_set") == _set_id(MEMBER_SETS[name])).select(*MEMBER_SETS[name], "_first")

    d = F.col("calendar_date")
    dates = sequence_keys(members("dim_date"), "date_key", "_first").select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        weekday_name(d).alias("weekday"),
        "date_key",
    )
    times = sequence_keys(members("dim_time"), "time_key", "_first", start=0).select(
        "clock_time", "hour", "minute", "time_key"
    )
    places = sequence_keys(members("dim_location"), "location_key", "_first").select(
        "borough", "zip_code", "location_key"
    )
    vehicles = members("dim_vehicle_type").where(F.col("vehicle_type").isNotNull())
    factors = members("dim_contributing_factor").where(F.col("factor_name").isNotNull())
    return {
        "dim_date": dates,
        "dim_time": times,
        "dim_location": places,
        "dim_street": _named_dimension(streets, "street_name", "street_key", mode),
        "dim_vehicle_type": _named_dimension(vehicles, "vehicle_type", "vehicle_type_key", mode),
        "dim_contributing_factor": _named_dimension(factors, "factor_name", "factor_key", mode),
    }
