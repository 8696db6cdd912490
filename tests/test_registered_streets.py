"""Crashes tied to the street that bore their street name on the crash date."""

from __future__ import annotations

import datetime as dt

from starforge.operators.registered_streets import registered_streets

CRASH = "collision_id long, crash_ts timestamp_ntz, on_street_name string"
VERSION = "street_code long, street_name string, valid_from date, valid_to date, is_current boolean"


def test_renamed_and_shared_names(spark):
    # Made-up streets: 7 is renamed from ELM to OAK, and 8 takes the name ELM for a while.
    d = dt.date
    versions = [(7, "ELM", d(2020, 1, 1), d(2021, 1, 1), False), (7, "OAK", d(2021, 1, 1), None, True)]
    versions += [(8, "ELM", d(2020, 6, 1), d(2022, 1, 1), False), (8, "ASH", d(2022, 1, 1), None, True)]
    at = lambda *day: dt.datetime(*day, 23, 59)
    asked = [("ELM", at(2019, 12, 31)), ("ELM", at(2020, 1, 1)), ("ELM", at(2020, 6, 1)), ("ELM", at(2021, 1, 1)), ("ELM", at(2022, 1, 1)), ("OAK", at(2025, 1, 1)), ("FIR", at(2021, 1, 1)), ("ELM", at(2021, 1, 1))]
    crashes = [(k, ts, name) for k, (name, ts) in enumerate(asked)] + [(90, None, "ELM"), (91, at(2021, 1, 1), None)]
    found = registered_streets(spark.createDataFrame(crashes, CRASH), spark.createDataFrame(versions, VERSION)).collect()
    want = [(0, None, None), (1, 7, "OAK"), (2, None, None), (1, 8, "ASH"), (0, None, None), (1, 7, "OAK"), (0, None, None), (1, 8, "ASH")]
    assert sorted(tuple(r) for r in found) == [(k, *w) for k, w in enumerate(want)]
