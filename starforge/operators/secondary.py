"""Secondary crashes: each crash linked to the latest earlier one close by in time and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
POINT = ["second", "latitude", "longitude"]


def _second(ts: Column) -> Column:
    """Wall-clock seconds since 1970, free of time zones."""
    return F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long")


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in metres (haversine) between two points."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def secondary_crashes(crashes: DataFrame, within_seconds: int = 7200, within_metres: float = 1000.0) -> DataFrame:
    """Every crash that another one preceded by 1 to ``within_seconds`` at most ``within_metres`` away.

    ``crashes`` holds ``collision_id``, ``crash_ts``, ``latitude`` and ``longitude``, all present. The
    primary crash is the latest earlier one, then the nearer, then that with the smaller id.

    Points are dealt to cubes in space (a straight line is never longer than the way along the
    surface, so neither poles nor longitude 180 are special) and to slices of time. A primary point lies in
    one cell and a secondary one looks into the cells within reach. Crashes at one place and time, such as
    those with a placeholder midnight, are one point, so they never meet in pairs.
    """
    placed = crashes.select("collision_id", _second(F.col("crash_ts")).alias("second"), "latitude", "longitude")
    points = placed.groupBy(*POINT).agg(F.min("collision_id").alias("first_id"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    reach = within_metres * 1.000001 + 0.01  # with room for rounding
    axes = {
        "cx": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "cy": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "cz": F.sin(lat) * EARTH_RADIUS_M,
    }
    cell = lambda at: F.floor(at / (2 * reach))
    slot = lambda second: F.floor(second / (2 * within_seconds))
    earlier = points.select("*", *[cell(at).alias(c) for c, at in axes.items()], slot(F.col("second")).alias("ct"))
    later = points.select(*POINT, F.explode(F.sequence(slot(F.col("second") - within_seconds), slot(F.col("second") - 1))).alias("ct"))
    for name, at in axes.items():
        later = later.withColumn(name, F.explode(F.sequence(cell(at - reach), cell(at + reach))))

    same_cell = [F.col(f"e.{c}") == F.col(f"l.{c}") for c in ["cx", "cy", "cz", "ct"]]
    apart = F.col("l.second") - F.col("e.second")
    near = (
        later.alias("l")
        .join(earlier.alias("e"), [*same_cell, apart.between(1, within_seconds)])
        .select(*[f"l.{c}" for c in POINT], apart.alias("seconds_between"), _distance("e", "l").alias("distance_m"), "e.first_id")
        .where(F.col("distance_m") <= within_metres)
    )
    best = near.groupBy(*POINT).agg(F.min(F.struct("seconds_between", "distance_m", "first_id")).alias("primary"))
    return placed.join(best, POINT).select(
        "collision_id",
        F.col("primary.first_id").alias("primary_collision_id"),
        "primary.seconds_between",
        "primary.distance_m",
    )
