"""A vehicle-level fact beside the collision fact: types and factors of up to five vehicles a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import standard_upper
from starforge.operators.cleaning import any_nonzero, clean_images
from starforge.operators.dimensions import dim_contributing_factor, dim_vehicle_type
from starforge.operators.keys import sequence_keys
from starforge.operators.lookup import lookup_key
from starforge.plans.merge import extend_dimension
from starforge.schema import UNKNOWN
from starforge.session import stage

VEHICLE_CELLS = [
    ("vehicle_type_code1", "contributing_factor_vehicle_1"),
    ("vehicle_type_code2", "contributing_factor_vehicle_2"),
    ("vehicle_type_code_3", "contributing_factor_vehicle_3"),
    ("vehicle_type_code_4", "contributing_factor_vehicle_4"),
    ("vehicle_type_code_5", "contributing_factor_vehicle_5"),
]

# (dimension, name column, key column)
NAMES = [
    ("dim_vehicle_type", "vehicle_type", "vehicle_type_key"),
    ("dim_contributing_factor", "factor_name", "factor_key"),
]


def crash_vehicles(lines: DataFrame) -> DataFrame:
    """One row per vehicle of which a type or a factor is known; ``vehicle_no`` is its place in the line."""
    vehicles = F.array(*[F.struct(standard_upper(t).alias("vehicle_type"), standard_upper(f).alias("factor_name")) for t, f in VEHICLE_CELLS])
    return (
        lines.select("collision_key", "collision_id", F.posexplode(vehicles).alias("place", "vehicle"))
        .where("vehicle.vehicle_type is not null or vehicle.factor_name is not null")
        .select("collision_key", (F.col("place") + 1).cast("long").alias("vehicle_no"), "collision_id", "vehicle.*")
    )


def store_vehicle_fact(raw: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write ``fact_vehicle`` and its two dimensions under ``target`` and return them read back.

    ``raw`` is the extract with all its text columns. Crashes have the keys of the collision fact in
    ``resolve`` mode. The dimensions keep the keys that first vehicles give them; names seen on later
    vehicles only are numbered after those.
    """
    cells = [c for pair in VEHICLE_CELLS for c in pair]
    clean = clean_images(raw, ["line_no", *cells]).where(any_nonzero())
    lines = stage(clean.select("line_no", "collision_id", "vehicle_type", "factor_name", *cells), f"{target}/_staging/lines")
    vehicles = stage(crash_vehicles(sequence_keys(lines, "collision_key", "line_no")), f"{target}/_staging/vehicles")

    tables, fact = {}, vehicles
    for (table, name, key), first_vehicles in zip(NAMES, [dim_vehicle_type(lines), dim_contributing_factor(lines)]):
        existing = stage(first_vehicles, f"{target}/_staging/{table}")
        place = F.col("collision_key") * len(VEHICLE_CELLS) + F.col("vehicle_no")
        seen = vehicles.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(place).alias("_first"))
        tables[table] = stage(extend_dimension(existing, seen, [name], key), f"{target}/{table}")
        fact = lookup_key(fact, tables[table], {name: name}, key).withColumn(key, F.coalesce(key, F.lit(0).cast("long")))
    fact = fact.select("collision_key", "vehicle_no", "collision_id", *[key for _, _, key in NAMES])
    return {**tables, "fact_vehicle": stage(fact, f"{target}/fact_vehicle")}


def named_vehicles(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored vehicle fact with the names that its keys lead to."""
    fact = tables["fact_vehicle"]
    for table, name, key in NAMES:
        fact = lookup_key(fact, tables[table], {key: key}, name)
    return fact.select("collision_key", "vehicle_no", "collision_id", *[F.coalesce(name, F.lit(UNKNOWN)).alias(name) for _, name, _ in NAMES])
