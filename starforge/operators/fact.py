"""The collision fact: one row per clean line with eight resolved foreign keys."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.temporal import clock_time
from starforge.operators.dimensions import _check_mode
from starforge.operators.keys import sequence_keys
from starforge.operators.lookup import fits_broadcast, lookup_key
from starforge.schema import FACT_COLUMNS, MEASURES, UNKNOWN
from starforge.session import run_concurrently

NAME_KEYS = [
    # (fact column, dimension table, dimension name column, key column, fact key column)
    ("on_street_name", "dim_street", "street_name", "street_key", "on_street_key"),
    ("off_street_name", "dim_street", "street_name", "street_key", "off_street_key"),
    ("cross_street_name", "dim_street", "street_name", "street_key", "cross_street_key"),
    ("vehicle_type", "dim_vehicle_type", "vehicle_type", "vehicle_type_key", "vehicle_type_key"),
    ("factor_name", "dim_contributing_factor", "factor_name", "factor_key", "factor_key"),
]


def ingestion_stamp(run_date: dt.date | None):
    """Midnight of the run day as ``timestamp_ntz``; today's date when ``run_date`` is None."""
    if run_date is None:
        return F.current_date().cast("timestamp_ntz")
    return F.lit(run_date.isoformat()).cast("date").cast("timestamp_ntz")


def _rows_per_line() -> Column:
    """Fact rows of a line where ``UNKNOWN`` matches two members: each such name doubles them."""
    doubled = [F.when(F.col(name) == UNKNOWN, 2).otherwise(1) for name, *_ in NAME_KEYS]
    return reduce(lambda a, b: a * b, doubled)


def _row_of_line() -> Column:
    """Place of a fact row among those of its line, by its keys; key 0 comes before the other match."""
    place = F.lit(0)
    for name, *_, key in NAME_KEYS:
        place = F.when(F.col(name) == UNKNOWN, place * 2 + (F.col(key) > 0).cast("int")).otherwise(place)
    return place


def fact_collision(
    clean: DataFrame,
    dims: dict[str, DataFrame],
    mode: str = "resolve",
    run_date: dt.date | None = None,
) -> DataFrame:
    """Resolve the eight keys of every clean line and number the rows.

    Date, time and location match null to their null member, so those keys are never null. Under
    ``resolve`` a missing or ``UNKNOWN`` name gets key 0 and each line yields exactly one fact row.
    Under ``append`` a missing name gets a null key and ``UNKNOWN`` matches both of its members,
    so a line can yield several rows; keys then order by line, on, off, cross, vehicle, factor.

    Lines are numbered before the lookups, while they are narrow: a line's number of fact rows
    follows from how many of its names are ``UNKNOWN``.
    """
    _check_mode(mode)
    small = run_concurrently({name: (lambda d=dim: fits_broadcast(d)) for name, dim in dims.items()})
    ts = F.col("crash_ts")
    fact = clean.select(
        "line_no",
        "collision_id",
        ts.cast("date").alias("calendar_date"),
        F.when(ts.isNotNull(), clock_time(ts)).alias("clock_time"),
        "borough",
        "zip_code",
        "on_street_name",
        "off_street_name",
        "cross_street_name",
        "vehicle_type",
        "factor_name",
        *MEASURES,
        "latitude",
        "longitude",
    )
    fact = sequence_keys(fact, "collision_key", "line_no", copies=_rows_per_line() if mode == "append" else None)
    fact = lookup_key(
        fact, dims["dim_date"], {"calendar_date": "calendar_date"}, "date_key", null_safe=True, broadcast=small["dim_date"]
    )
    fact = lookup_key(
        fact, dims["dim_time"], {"clock_time": "clock_time"}, "time_key", null_safe=True, broadcast=small["dim_time"]
    )
    fact = lookup_key(
        fact,
        dims["dim_location"],
        {"borough": "borough", "zip_code": "zip_code"},
        "location_key",
        null_safe=True,
        broadcast=small["dim_location"],
    )
    for fact_col, table, name_col, key_col, as_name in NAME_KEYS:
        fact = lookup_key(fact, dims[table], {fact_col: name_col}, key_col, as_name=as_name, broadcast=small[table])
        if mode == "resolve":
            fact = fact.withColumn(as_name, F.coalesce(F.col(as_name), F.lit(0).cast("long")))

    if mode == "append":
        fact = fact.withColumn("collision_key", F.col("collision_key") + _row_of_line())
    return fact.withColumn("ingestion_date", ingestion_stamp(run_date)).select(*FACT_COLUMNS)
