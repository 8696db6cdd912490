"""Distinct values of any period against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from starforge.operators.periods import daily_summaries, distinct_in_periods, trailing_periods
from starforge.plans.analytics_jobs import clean_table, streets_any_period

START = dt.date(1968, 11, 3)


def day(k: int) -> dt.date:
    return START + dt.timedelta(days=k)


def test_periods_of_any_length(spark):
    # Made-up values over 1,500 days around 1970, with days without rows, nulls and repeated rows.
    chosen = random.Random(5)
    rows = [(day(k), f"v{chosen.randrange(5000)}") for k in range(1500) if k % 7 for _ in range(chosen.randrange(1, 9))]
    rows += rows[:500] + [(day(3), None), (day(7), None), (None, "undated")]
    summaries = daily_summaries(spark.createDataFrame(rows, "day date, value string"), "day", "value").cache()
    asked = {tuple(sorted((chosen.randrange(-50, 1600), chosen.randrange(-50, 1600)))) for _ in range(150)} | {(0, 0), (1, 1), (7, 7), (-9, -2), (-600, 2500)}
    periods = spark.createDataFrame([(day(a), day(b)) for a, b in asked], "first_day date, last_day date")
    found = {(r.first_day, r.last_day): r.distinct_values for r in distinct_in_periods(summaries, periods).collect()}
    assert len(found) == len(asked)
    for a, b in asked:
        exact = len({v for d, v in rows if d and v and day(a) <= d <= day(b)})
        assert abs(found[day(a), day(b)] - exact) <= 0.04 * exact


def test_without_rows(spark):
    summaries = daily_summaries(spark.createDataFrame([], "day date, value string"), "day", "value")
    assert distinct_in_periods(summaries, trailing_periods(summaries, 365)).isEmpty()


def test_streets_of_the_year_before_each_day(spark, data_root):
    data = f"{data_root}/sf0.01"
    rows = [(r.crash_ts.date(), r.on_street_name) for r in clean_table(spark, data).where("crash_ts is not null").select("crash_ts", "on_street_name").collect()]
    found = {r.calendar_date: r.distinct_streets for r in streets_any_period(spark, data).collect()}
    first, last = min(d for d, _ in rows), max(d for d, _ in rows)
    assert len(found) == (last - first).days + 1 and min(found) == first and max(found) == last
    for end in random.Random(1).sample(sorted(found), 40) + [first, last]:
        exact = len({s for d, s in rows if s and end - dt.timedelta(days=364) <= d <= end})
        assert abs(found[end] - exact) <= 0.05 * exact
