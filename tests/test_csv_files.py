"""CSV file loading against the standard-library CSV reader; CSV refresh invariance."""

from __future__ import annotations

import csv
import io

import pandas as pd
from starforge.plans.export import CSV_READ_OPTIONS, csv_round_trip
from starforge.schema import USED_COLUMNS


def _expected_records(data_root):
    files = pd.read_parquet(f"{data_root}/sf0.01/crash_csv_files.parquet")
    out = []
    for name, text in zip(files.file_name, files.file_text):
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = rows[0]
        if any(c not in header for c in USED_COLUMNS):
            continue
        pos = {h: i for i, h in reversed(list(enumerate(header)))}
        for no, cells in enumerate(rows[1:], 1):
            out.append((name, no, *[(cells[pos[c]] or None) if pos[c] < len(cells) else None for c in USED_COLUMNS]))
    return out


def test_csv_round_trip_keeps_awkward_names(spark, tmp_path):
    from pyspark.sql import types as T

    # Made-up street names with quotes, commas, line breaks and non-Latin letters.
    names = ['5 ELM ST, REAR', 'THE "LONG" ROAD', "LINE\nBREAK AVE", "ÑANDÚ PLAZA", "ШОССЕ", " LEADING", "TRAILING "]
    schema = T.StructType([T.StructField("street_name", T.StringType()), T.StructField("street_key", T.LongType())])
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)
    back = csv_round_trip(df, str(tmp_path / "dim"), schema)
    assert sorted(map(tuple, back.collect())) == sorted((n, i) for i, n in enumerate(names))
    assert CSV_READ_OPTIONS["multiLine"] == "true"
