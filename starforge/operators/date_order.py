"""Dates of CSV files that write either the month or the day first.

``4/5/2021`` alone doesn't tell which it is, but ``4/25/2021`` does. All slash dates of a file together decide
its order; a file whose dates speak for both orders alike, or for none, is reported as undecided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.temporal import US_DATE, crash_date_parts
from starforge.functions.text import scrub_missing, strip_text
from starforge.operators.lookup import fits_broadcast

MONTH_FIRST, DAY_FIRST, UNDECIDED = "month first", "day first", "undecided"


def _date(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def both_readings(text: Column) -> tuple[Column, Column]:
    """The date that a stripped cell names with the month first and with the day first; the two differ for slash dates only."""
    year, month, day = crash_date_parts(text, stripped=True)
    return _date(year, month, day), F.when(text.rlike(US_DATE), _date(year, day, month)).otherwise(_date(year, month, day))


def file_date_orders(records: DataFrame) -> DataFrame:
    """``file_name``, ``date_order`` and how many dates are real in one order only, for every file with records."""
    by_month, by_day = both_readings(strip_text(scrub_missing("crash_date")))
    counted = records.select("file_name", by_month.alias("by_month"), by_day.alias("by_day")).groupBy("file_name").agg(
        F.count_if(F.col("by_month").isNotNull() & F.col("by_day").isNull()).alias("month_first_dates"),
        F.count_if(F.col("by_day").isNotNull() & F.col("by_month").isNull()).alias("day_first_dates"),
    )
    more = F.col("month_first_dates") - F.col("day_first_dates")
    order = F.when(more > 0, MONTH_FIRST).when(more < 0, DAY_FIRST).otherwise(UNDECIDED)
    return counted.select("file_name", order.alias("date_order"), "month_first_dates", "day_first_dates")


def dated_records(records: DataFrame) -> DataFrame:
    """``records`` with the ``date_order`` of their file and the ``calendar_date`` that ``crash_date`` names in it.

    Slash dates of undecided files have no date. ISO dates mean the same in every file.
    """
    orders = file_date_orders(records).select("file_name", "date_order")
    placed = records.join(F.broadcast(orders) if fits_broadcast(orders) else orders, "file_name")
    text = strip_text(scrub_missing("crash_date"))
    by_month, by_day = both_readings(text)
    order = F.col("date_order")
    date = F.when((order == MONTH_FIRST) | ~text.rlike(US_DATE), by_month).when(order == DAY_FIRST, by_day)
    return placed.withColumn("calendar_date", date)
