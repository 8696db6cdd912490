"""Secondary crashes equal a comparison of all pairs, also at the poles and at longitude 180."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from starforge.operators.secondary import secondary_crashes
from starforge.plans.analytics_jobs import secondary_crash_links
from starforge.plans.sql import SECONDARY_CRASH_LINKS_SQL
from tests.compare import duckdb_rows


def _metres(a, b) -> float:
    (p, q), (r, s) = [tuple(map(math.radians, x[2:])) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def _same(found: dict, wanted: dict) -> None:
    assert found.keys() == wanted.keys()
    for crash, (primary, seconds, metres) in wanted.items():
        assert found[crash][:2] == (primary, seconds)
        assert found[crash][2] == pytest.approx(metres, abs=1e-3)


def test_equals_all_pairs(spark):
    # Made-up crashes around four centres over two days, with copies of some places and times.
    rng = random.Random(5)
    rows = []
    for lat, lon in [(40.7, -73.9), (10.0, 180.0), (89.9895, 20.0), (-0.001, 0.001)]:
        spread = 180 if lat > 80 else 0.01
        for _ in range(60):
            when = dt.datetime(2023, 12, 31, 21) + dt.timedelta(minutes=15 * rng.randrange(48))
            east = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            rows.append((len(rows), when, lat + rng.uniform(-0.01, 0.01), east))
    rows += [(1000 + r[0], *r[1:]) for r in rows[::3]]
    crashes = spark.createDataFrame(rows, "collision_id long, crash_ts timestamp_ntz, latitude double, longitude double")
    wanted = {}
    for b in rows:
        near = [(int((b[1] - a[1]).total_seconds()), _metres(a, b), a[0]) for a in rows]
        near = [n for n in near if 1 <= n[0] <= 7200 and n[1] <= 1000]
        if near:
            first = min(near)
            wanted[b[0]] = (first[2], first[0], first[1])
    assert len(wanted) > 100
    _same({r[0]: tuple(r[1:]) for r in secondary_crashes(crashes.repartition(5)).collect()}, wanted)
    assert secondary_crashes(crashes.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, folder):
    _, rows = duckdb_rows(f"{data_root}/{folder}", SECONDARY_CRASH_LINKS_SQL)
    _same({r[0]: tuple(r[1:]) for r in secondary_crash_links(spark, f"{data_root}/{folder}").collect()}, {r[0]: r[1:] for r in rows})
