"""Scalar rules: missing tokens, stripping, case, numbers, rounding and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import numbers as N
from starforge.functions import temporal as TM
from starforge.functions import text as TX
from tests.fixtures import text_column


def _apply(spark, values, fn):
    df = text_column(spark, values).select("line_no", fn(F.col("s")).alias("v"))
    return [r.v for r in df.orderBy("line_no").collect()]


def test_whitespace_set_matches_python_strip():
    python_ws = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    assert TX.WHITESPACE == python_ws


def test_ids_parse_exactly(spark):
    got = _apply(spark, ["12", "12.0", "1e3", "9007199254740993", "4.000123e6", " 7 "], N.parse_whole_long)
    assert got == [12, 12, 1000, 9007199254740993, 4000123, 7]


def test_bad_ids_are_null(spark):
    got = _apply(spark, ["abc", "1d", "12.5", "1e19", "CR-48213", "inf", "NaN", "0x1p3", "", None, "N/A"], N.parse_whole_long)
    assert got == [None] * 11


def test_counts_round_half_even_and_fill_zero(spark):
    got = _apply(spark, ["0.5", "1.5", "2.5", "-1", " 3 ", None, "x", "NaN", "1d", "1,000", "inf", "1e30"], N.clean_count)
    assert got == [0, 2, 2, -1, 3, 0, 0, 0, 0, 0, 0, 0]


def test_coordinates_keep_zero_and_out_of_range(spark):
    got = _apply(spark, ["0.0", "4137.1", "x", "inf", "NaN", "-80.5", None], N.parse_double)
    assert got == [0.0, 4137.1, None, None, None, -80.5, None]


def test_upper_case_names(spark):
    got = _apply(spark, ["\tmain st ", " nan ", "  ", "NAN", " N/A ", "N/A", "straße", "Unknown"], TX.standard_upper)
    assert got == ["MAIN ST", None, None, "NAN", "N/A", None, "STRASSE", "UNKNOWN"]


def test_title_case_follows_letters(spark):
    got = _apply(spark, ["STATEN ISLAND", "o'neil-park", "3RD AVE", "KING'S-WHARF", "ÉCOLE du-parc"], TX.standard_title)
    assert got == ["Staten Island", "O'Neil-Park", "3Rd Ave", "King'S-Wharf", "École Du-Parc"]


def test_missing_tokens_exact(spark):
    got = _apply(spark, ["#N/A", "NULL", "null", "Null", " NA", "NA", "", "-nan", "<NA>"], TX.scrub_missing)
    assert got == [None, None, None, "Null", " NA", None, None, None, None]


def test_timestamps(spark):
    rows = [
        ("2021-09-11", "2:39"),
        ("09/11/2021", "2:39"),
        ("2021-09-11T00:00:00.000", "02:39:00"),
        ("2021-02-30", "2:39"),
        ("2021-09-11", "25:61"),
        ("2021-09-11", " "),
        ("2021-09-11", "2"),
        ("2021-03-14", "2:30"),
        ("13/45/2022", "1:00"),
        ("unknown", "1:00"),
    ]
    df = spark.createDataFrame(rows, "d string, t string").select(TM.crash_timestamp("d", "t").alias("ts"))
    got = [r.ts for r in df.collect()]
    ts = dt.datetime(2021, 9, 11, 2, 39)
    assert got == [ts, ts, ts, None, None, None, None, dt.datetime(2021, 3, 14, 2, 30), None, None]


def test_clock_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14", "2:30")], "d string, t string").select(
        TM.clock_time(TM.crash_timestamp("d", "t")).alias("c"), TM.weekday_name(TM.crash_timestamp("d", "t")).alias("w")
    )
    row = df.first()
    assert (row.c, row.w) == ("02:30:00", "Sunday")
