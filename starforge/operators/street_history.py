"""A street dimension that keeps renamed and re-spelled streets as dated versions.

The store holds what the register says of each street and day; the versions follow from that. So
late entries find their place, and applying the register in pieces or twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import standard_upper
from starforge.session import stage

# More days than lie between the years 1 and 9999, so that street and day make one number.
DAYS = 4_000_000


def named_days(register: DataFrame) -> DataFrame:
    """The cleaned name that each street's latest entry gives for a day; entries without a name are ignored."""
    entries = register.select("entry_no", "street_code", "effective_on", standard_upper("street_name").alias("street_name"))
    return _latest(entries.where("street_name is not null"))


def _latest(entries: DataFrame) -> DataFrame:
    newest = entries.groupBy("street_code", "effective_on").agg(F.max("entry_no").alias("entry_no"))
    return entries.join(newest, ["street_code", "effective_on", "entry_no"]).dropDuplicates(["street_code", "effective_on"])


def versions(days: DataFrame) -> DataFrame:
    """One row per unbroken run of days with the same name.

    ``street_key`` is made of the street and the version's first day, so a version that later
    entries leave alone keeps its key.
    """
    by_day = Window.partitionBy("street_code").orderBy("effective_on")
    starts = days.withColumn("_before", F.lag("street_name").over(by_day)).where("_before is null or _before <> street_name")
    following = F.lead("effective_on").over(by_day)
    key = F.col("street_code") * DAYS + F.datediff("effective_on", F.lit("0001-01-01").cast("date")) + 1
    return starts.select(
        "street_code",
        F.row_number().over(by_day).cast("long").alias("version"),
        "street_name",
        F.col("effective_on").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        key.cast("long").alias("street_key"),
    )


def apply_register(register: DataFrame, target: str, previous: str | None = None) -> DataFrame:
    """Store the history at ``target``: that at ``previous``, if any, with the entries of ``register`` applied."""
    days = named_days(register)
    if previous:
        days = _latest(days.unionByName(register.sparkSession.read.parquet(f"{previous}/days")))
    stored = stage(days, f"{target}/days")
    return stage(versions(stored), f"{target}/dim_street_history")
