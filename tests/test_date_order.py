"""The order of month and day in CSV files, found from made-up dates."""

from __future__ import annotations

import datetime as dt

from starforge.operators.date_order import dated_records, file_date_orders

FILES = {
    "us.csv": ["4/25/2021", "4/5/2021", "2021-03-02", None, "13/13/2021", "2/29/2021"],
    "eu.csv": ["25/4/2021", "4/5/2021", " 30/01/2020 ", "2/13/2021", "2021-03-02T00:00:00", "nan"],
    "tie.csv": ["25/4/2021", "4/25/2021", "4/5/2021", "2021-12-31"],
    "none.csv": ["3/3/2021", "text", "2021-02-30"],
}
D = dt.date
WANT = {
    "us.csv": ("month first", [D(2021, 4, 25), D(2021, 4, 5), D(2021, 3, 2), None, None, None]),
    "eu.csv": ("day first", [D(2021, 4, 25), D(2021, 5, 4), D(2020, 1, 30), None, D(2021, 3, 2), None]),
    "tie.csv": ("undecided", [None, None, None, D(2021, 12, 31)]),
    "none.csv": ("undecided", [None, None, None]),
}


def test_each_file_is_read_in_its_own_order(spark):
    rows = [(name, k, text) for name, dates in FILES.items() for k, text in enumerate(dates)]
    records = spark.createDataFrame(rows, "file_name string, record_no long, crash_date string").repartition(5)
    found = {(r.file_name, r.record_no): (r.date_order, r.calendar_date) for r in dated_records(records).collect()}
    assert found == {(name, k): (order, date) for name, (order, dates) in WANT.items() for k, date in enumerate(dates)}
    evidence = {r.file_name: (r.month_first_dates, r.day_first_dates) for r in file_date_orders(records).collect()}
    assert evidence == {"us.csv": (1, 0), "eu.csv": (1, 2), "tie.csv": (1, 1), "none.csv": (0, 0)}
    assert dated_records(records.limit(0)).isEmpty()
