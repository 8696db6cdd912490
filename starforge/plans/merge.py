"""Incremental merge of the revision feed into an existing star, without a full rebuild.

Existing surrogate keys never change. Members first seen in the feed are appended after the
largest existing key, numbered by first appearance in feed order (``update_seq``). Facts of
revised crashes are replaced by one fact row built from the crash's latest image (a crash whose
latest image has all counts zero leaves the fact, as the cleaning rules require); new crashes
are appended with collision keys after the largest existing one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.temporal import clock_time, weekday_name
from starforge.operators.fact import fact_collision
from starforge.operators.keys import ROLE_STRIDE, sequence_keys
from starforge.operators.revisions import latest_feed_images
from starforge.plans.star import Star
from starforge.schema import CLEAN_COLUMNS, DIMENSION_TABLES, STAR_TABLES, STREET_ROLES, UNKNOWN
from starforge.session import stage


def _max_key(dim: DataFrame, key: str) -> int:
    v = dim.agg(F.max(key).alias("m")).first()["m"]
    return int(v) if v is not None else 0


def extend_dimension(existing: DataFrame, members: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Append members not yet in ``existing`` (null equal to null), keyed after its largest key."""
    cond = reduce(lambda a, b: a & b, [members[c].eqNullSafe(existing[c]) for c in natural])
    fresh = members.join(existing.select(*natural), cond, "left_anti")
    start = _max_key(existing, key) + 1
    keyed = sequence_keys(fresh, key, "_first", start=start)
    return existing.unionByName(keyed.select(*existing.columns))


def merge_feed(star: Star, images: DataFrame, target: str, run_date: dt.date | None = None) -> Star:
    """Merge feed ``images`` (``revisions.feed_images``) into ``star``; write the result to ``target``."""
    latest = latest_feed_images(images)
    rows = latest.where("has_casualties").select(
        F.col("update_seq").alias("line_no"), *[c for c in CLEAN_COLUMNS if c != "line_no"]
    )
    rows = stage(rows, f"{target}/_staging/revised")
    ts = F.col("crash_ts")

    def firsts(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy(*cols).agg(F.min("line_no").alias("_first"))

    dates = firsts(rows.select("line_no", ts.cast("date").alias("calendar_date")), ["calendar_date"]).select(
        "calendar_date",
        F.year("calendar_date").cast("long").alias("year"),
        F.month("calendar_date").cast("long").alias("month"),
        F.dayofmonth("calendar_date").cast("long").alias("day"),
        weekday_name("calendar_date").alias("weekday"),
        "_first",
    )
    times = firsts(
        rows.select(
            "line_no",
            F.when(ts.isNotNull(), clock_time(ts)).alias("clock_time"),
            F.hour(ts).cast("long").alias("hour"),
            F.minute(ts).cast("long").alias("minute"),
        ),
        ["clock_time", "hour", "minute"],
    )
    places = firsts(rows, ["borough", "zip_code"])
    stacked = rows.select("line_no", F.posexplode(F.array(*[F.col(c) for c in STREET_ROLES])).alias("_r", "street_name"))
    streets = (
        stacked.where(F.col("street_name").isNotNull() & (F.col("street_name") != UNKNOWN))
        .groupBy("street_name")
        .agg(F.min(F.col("_r").cast("long") * F.lit(ROLE_STRIDE) + F.col("line_no")).alias("_first"))
    )
    vehicles = firsts(rows.where(F.col("vehicle_type").isNotNull() & (F.col("vehicle_type") != UNKNOWN)), ["vehicle_type"])
    factors = firsts(
        rows.where(F.col("factor_name").isNotNull() & (F.col("factor_name") != UNKNOWN)).select("line_no", "factor_name"),
        ["factor_name"],
    )
    merged_dims = {
        "dim_date": extend_dimension(star["dim_date"], dates, ["calendar_date"], "date_key"),
        "dim_time": extend_dimension(star["dim_time"], times, ["clock_time"], "time_key"),
        "dim_location": extend_dimension(star["dim_location"], places, ["borough", "zip_code"], "location_key"),
        "dim_street": extend_dimension(star["dim_street"], streets, ["street_name"], "street_key"),
        "dim_vehicle_type": extend_dimension(star["dim_vehicle_type"], vehicles, ["vehicle_type"], "vehicle_type_key"),
        "dim_contributing_factor": extend_dimension(star["dim_contributing_factor"], factors, ["factor_name"], "factor_key"),
    }
    written = {n: stage(merged_dims[n], f"{target}/{n}") for n in DIMENSION_TABLES}
    offset = _max_key(star.fact, "collision_key")
    new_facts = fact_collision(rows, written, "resolve", run_date).withColumn(
        "collision_key", F.col("collision_key") + F.lit(offset)
    )
    kept = star.fact.join(latest.select("collision_id"), "collision_id", "left_anti").select(*star.fact.columns)
    written["fact_collision"] = stage(kept.unionByName(new_facts), f"{target}/fact_collision")
    return Star({n: written[n] for n in STAR_TABLES})
