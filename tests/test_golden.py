"""The ten-line golden extract: dimensions, facts in both unknown-member modes, and the export."""

from __future__ import annotations

import datetime as dt

from starforge.operators.cleaning import clean_collisions
from starforge.plans.export import casualty_export
from starforge.plans.star import build_star, refresh_star
from tests.fixtures import csv_extract

RUN = dt.date(2025, 1, 1)


def _members(df, name_col, key_col):
    return {r[key_col]: r[name_col] for r in df.collect()}


def test_golden_dimensions(spark):
    clean = clean_collisions(csv_extract(spark))
    assert sorted(r.line_no for r in clean.collect()) == [1, 6, 7, 9, 10]
    star = build_star(clean, "resolve", RUN)
    dates = {r.date_key: (r.calendar_date, r.weekday) for r in star["dim_date"].collect()}
    assert dates == {
        1: (dt.date(2021, 9, 11), "Saturday"),
        2: (dt.date(2021, 3, 14), "Sunday"),
        3: (None, None),
        4: (dt.date(2020, 2, 29), "Saturday"),
    }
    assert _members(star["dim_time"], "clock_time", "time_key") == {
        0: "02:39:00", 1: "02:30:00", 2: None, 3: "23:59:00", 4: "00:00:00"
    }
    locations = {r.location_key: (r.borough, r.zip_code) for r in star["dim_location"].collect()}
    assert locations == {
        1: ("Brooklyn", "11208"), 2: ("Staten Island", "10301"), 3: (None, None), 4: ("O'Neil-Park", "00083")
    }
    assert _members(star["dim_street"], "street_name", "street_key") == {
        0: "UNKNOWN", 1: "MAIN ST", 2: "2 AVE", 3: "PARK PL", 4: "OAK LN", 5: "5 ELM ST, REAR"
    }
    assert _members(star["dim_vehicle_type"], "vehicle_type", "vehicle_type_key") == {0: "UNKNOWN", 1: "SEDAN", 2: "BIKE"}
    assert _members(star["dim_contributing_factor"], "factor_name", "factor_key") == {
        0: "UNKNOWN", 1: "UNSAFE SPEED", 2: "UNSPECIFIED"
    }


def _fact_prefix(star):
    cols = [
        "collision_key", "collision_id", "vehicle_type_key", "factor_key", "date_key", "time_key",
        "location_key", "on_street_key", "cross_street_key", "off_street_key",
        "number_of_persons_injured", "number_of_persons_killed",
    ]
    return [tuple(r) for r in star.fact.select(*cols).orderBy("collision_key").collect()]


def test_golden_fact_resolve(spark):
    star = build_star(clean_collisions(csv_extract(spark)), "resolve", RUN)
    assert _fact_prefix(star) == [
        (1, 101, 1, 1, 1, 0, 1, 1, 0, 2, 2, 0),
        (2, 106, 0, 0, 2, 1, 2, 2, 5, 1, 2, 2),
        (3, 107, 2, 1, 3, 2, 3, 0, 0, 4, 1, 0),
        (4, 109, 0, 2, 1, 3, 1, 3, 0, 0, 1, -1),
        (5, 101, 1, 2, 4, 4, 4, 1, 0, 0, 0, 0),
    ]
    assert {r.ingestion_date for r in star.fact.collect()} == {dt.datetime(2025, 1, 1)}


def test_golden_fact_append(spark):
    star = build_star(clean_collisions(csv_extract(spark)), "append", RUN)
    assert _fact_prefix(star) == [
        (1, 101, 1, 1, 1, 0, 1, 1, None, 2, 2, 0),
        (2, 106, None, None, 2, 1, 2, 2, 5, 1, 2, 2),
        (3, 107, 2, 1, 3, 2, 3, None, None, 4, 1, 0),
        (4, 109, 0, 2, 1, 3, 1, 3, None, None, 1, -1),
        (5, 109, 3, 2, 1, 3, 1, 3, None, None, 1, -1),
        (6, 101, 1, 2, 4, 4, 4, 1, None, None, 0, 0),
    ]


def test_golden_export_and_empty_export(spark, tmp_path):
    star = refresh_star(csv_extract(spark), str(tmp_path / "wh"), "resolve", RUN)
    result = casualty_export(star, str(tmp_path / "export"), 200)
    rows = sorted((tuple(r) for r in result.rows.collect()), key=str)
    expected = [
        (dt.date(2021, 9, 11), "Brooklyn", "11208", 2, 0),
        (dt.date(2021, 3, 14), "Staten Island", "10301", 2, 2),
        (None, None, None, 1, 0),
        (dt.date(2021, 9, 11), "Brooklyn", "11208", 1, -1),
        (dt.date(2020, 2, 29), "O'Neil-Park", "00083", 0, 0),
    ]
    assert rows == sorted(expected, key=str)
    assert result.rows_written == 5
    before = sorted(p.name for p in (tmp_path / "export").iterdir())
    empty = casualty_export(star, str(tmp_path / "export"), 0)
    assert empty.rows is None and not empty.written
    assert sorted(p.name for p in (tmp_path / "export").iterdir()) == before


def test_bad_limits_are_rejected(spark, tmp_path):
    import pytest

    star = build_star(clean_collisions(csv_extract(spark)), "resolve", RUN)
    for bad in (-1, 2.5, "10", True):
        with pytest.raises(ValueError):
            casualty_export(star, str(tmp_path / "x"), bad)


def test_keys_do_not_depend_on_partitioning(spark):
    a = build_star(clean_collisions(csv_extract(spark, partitions=1)), "resolve", RUN)
    b = build_star(clean_collisions(csv_extract(spark, partitions=7)), "resolve", RUN)
    for name in a.tables:
        assert sorted(map(tuple, a[name].collect()), key=str) == sorted(map(tuple, b[name].collect()), key=str)


def test_second_load_replaces_first(spark, tmp_path):
    target = str(tmp_path / "wh")
    refresh_star(csv_extract(spark), target, "resolve", RUN)
    only_first = csv_extract(spark).where("line_no = 1")
    star = refresh_star(only_first, target, "resolve", RUN)
    assert star.fact.count() == 1
    assert spark.read.parquet(f"{target}/fact_collision").count() == 1
    assert spark.read.parquet(f"{target}/dim_date").count() == 1


def test_missing_column_is_named(spark):
    import pytest

    from starforge.sources.tables import MissingColumnError, extract_text

    df = csv_extract(spark).drop("latitude")
    with pytest.raises(MissingColumnError, match="latitude"):
        extract_text(df)
