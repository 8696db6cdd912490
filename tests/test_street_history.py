"""Street versions against a plain walk over the register, at once, in pieces and twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.functions.text import standard_upper
from starforge.operators.street_history import apply_register
from starforge.sources.tables import read_table


def test_versions_equal_a_plain_walk(spark, data_root, tmp_path):
    register = read_table(spark, f"{data_root}/sf0.01", "street_register")
    names: dict = {}
    for r in register.withColumn("name", standard_upper("street_name")).where("name is not null").orderBy("entry_no").collect():
        names.setdefault(r["street_code"], {})[r["effective_on"]] = r["name"]
    want = []
    for street, days in names.items():
        runs = []
        for day in sorted(days):
            if not runs or runs[-1][0] != days[day]:
                runs.append((days[day], day))
        for k, (name, day) in enumerate(runs):
            want.append((street, k + 1, name, day, runs[k + 1][1] if k + 1 < len(runs) else None, k + 1 == len(runs)))
    whole = apply_register(register, f"{tmp_path}/whole")
    rows = sorted(map(tuple, whole.collect()))
    assert [r[:6] for r in rows] == sorted(want)
    assert len({r[6] for r in rows}) == len(rows) and all(r[6] > 0 for r in rows)
    apply_register(register.where(F.col("entry_no") % 2 == 0), f"{tmp_path}/one")
    apply_register(register.where(F.col("entry_no") % 2 == 1), f"{tmp_path}/two", f"{tmp_path}/one")
    again = apply_register(register, f"{tmp_path}/three", f"{tmp_path}/two")
    assert sorted(map(tuple, again.collect())) == rows
