"""Which registered street bore a name on a given day.

Renamed streets keep one history this way: a crash belongs to the street that had its street name on the crash
date, whatever the street is called now. Names and days are looked up once each, in one pass over the days of a
name, so neither a name in a third of all crashes nor one that many streets share forms pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.lookup import fits_broadcast


def bearers(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (distinct ``street_name`` and ``day``) with ``matches``, the number of streets of that name on that day, and ``street_code`` if it is one.

    ``versions`` are those of the street history: each holds from ``valid_from`` until the day before ``valid_to``.
    """
    # Codes are added up along with the number of streets: where that is one, the sum is the street's code.
    code = F.col("street_code").cast("decimal(38,0)")
    begins = versions.select("street_name", F.col("valid_from").alias("day"), F.lit(1).alias("streets"), code.alias("codes"))
    ends = versions.where("valid_to is not null").select("street_name", F.col("valid_to").alias("day"), F.lit(-1).alias("streets"), (-code).alias("codes"))
    questions = asked.select("street_name", "day", F.lit(0).alias("streets"), F.lit(0).cast("decimal(38,0)").alias("codes"), F.lit(True).alias("asked"))
    known = begins.unionByName(ends).withColumn("asked", F.lit(False))
    until = Window.partitionBy("street_name").orderBy("day")
    summed = known.unionByName(questions).select(
        "street_name", "day", "asked", F.sum("streets").over(until).alias("matches"), F.sum("codes").over(until).alias("codes")
    )
    return summed.where("asked").select("street_name", "day", "matches", F.when(F.col("matches") == 1, F.col("codes").cast("long")).alias("street_code"))


def registered_streets(crashes: DataFrame, versions: DataFrame) -> DataFrame:
    """``collision_id``, ``matches``, ``street_code`` and the street's ``current_name`` for every crash with a date and an on-street."""
    named = crashes.where("crash_ts is not null and on_street_name is not null").select(
        "collision_id", F.col("on_street_name").alias("street_name"), F.col("crash_ts").cast("date").alias("day")
    )
    current = versions.where("is_current").select("street_code", F.col("street_name").alias("current_name"))
    found = bearers(versions, named.select("street_name", "day").distinct()).join(F.broadcast(current) if fits_broadcast(current) else current, "street_code", "left")
    placed = named.join(F.broadcast(found) if fits_broadcast(found) else found, ["street_name", "day"])
    return placed.select("collision_id", "matches", "street_code", "current_name")
