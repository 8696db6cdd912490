"""Distinct values in any period, answered from stored daily summaries.

Each day has one sketch of its values, and sketches merge: a value seen on several days of a period counts
once. Blocks of 2, 4, 8, ... days have merged sketches of their own, so that a period is put together from a
few blocks and not from all its days. Estimates have a standard error below 1%; small counts are near exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8%, and at most 16 KiB a sketch.
PRECISION = 14
# The largest blocks hold 2 ** 9 days; longer periods take several of them.
LEVELS = 10


def _day(date: Column | str) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def daily_summaries(rows: DataFrame, date: str, value: str) -> DataFrame:
    """``level``, ``block`` and ``sketch``: one row per day (level 0) and per larger block with any row; rows without a date don't count."""
    dated = rows.where(F.col(date).isNotNull()).select(_day(date).alias("day"), F.col(value).alias("value"))
    daily = dated.groupBy("day").agg(F.hll_sketch_agg("value", F.lit(PRECISION)).alias("sketch"))
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("day") / 2**k).alias("block")) for k in range(LEVELS)]))
    blocks = daily.select(levels.alias("at"), "sketch")
    return blocks.groupBy("at.level", "at.block").agg(F.hll_union_agg("sketch").alias("sketch"))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that hold the days from ``first`` to ``last`` and no others."""
    none = F.array().cast("array<struct<level:int,block:bigint>>")
    parts = []
    for k in range(LEVELS):
        start, end = F.ceil(first / 2**k), F.floor((last + 1) / 2**k)
        block = lambda b: F.array(F.struct(F.lit(k).alias("level"), b.alias("block")))
        if k == LEVELS - 1:
            whole = F.transform(F.sequence(start, end - 1), lambda b: F.struct(F.lit(k).alias("level"), b.alias("block")))
            parts.append(F.when(start < end, whole).otherwise(none))
        else:
            # Odd blocks at either end aren't part of a larger block within the period.
            parts.append(F.when((start < end) & (start % 2 != 0), block(start)).otherwise(none))
            parts.append(F.when((start < end) & (end % 2 != 0), block(end - 1)).otherwise(none))
    return F.concat(*parts)


def distinct_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (distinct pairs of the dates ``first_day`` and ``last_day``, both included) with ``distinct_values``, 0 where there are none."""
    asked = periods.select("first_day", "last_day", F.explode_outer(_blocks(_day("first_day"), _day("last_day"))).alias("at"))
    met = asked.select("first_day", "last_day", "at.level", "at.block").join(summaries, ["level", "block"], "left")
    merged = met.groupBy("first_day", "last_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("distinct_values"))


def trailing_periods(summaries: DataFrame, days: int) -> DataFrame:
    """For each day from the first to the last one summarized, the period of ``days`` days that ends with it."""
    span = summaries.where("level = 0").agg(F.min("block").alias("lo"), F.max("block").alias("hi")).first()
    calendar = summaries.sparkSession.range(span["lo"] or 0, (span["hi"] + 1) if span["hi"] is not None else 0)
    last = F.date_from_unix_date(F.col("id").cast("int"))
    return calendar.select(F.date_sub(last, days - 1).alias("first_day"), last.alias("last_day"))
