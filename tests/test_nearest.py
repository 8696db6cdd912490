"""The nearest row with a value against a comparison with all rows."""

from __future__ import annotations

import math
import random
from pathlib import Path

from starforge.operators.nearest import nearest_known
from starforge.session import shared_root


def distance(a, b) -> float:
    lat, to_lat = math.radians(a[0]), math.radians(b[0])
    across = math.radians(b[1] - a[1])
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin(across / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_equals_comparing_all_rows(spark):
    # Made-up places: a dense town, a few far away, around a pole and on both sides of longitude 180; many shared.
    chosen = random.Random(2)
    town = [(41 + chosen.randint(0, 400) / 10_000, -80 + chosen.randint(0, 400) / 10_000) for _ in range(500)]
    far = [(chosen.uniform(-90, 90), chosen.uniform(-180, 180)) for _ in range(60)] + [(89.99, x) for x in (-170.0, 10.0, 100.0)]
    edge = [(5.0, 179.9999), (5.0, -179.9999), (5.0001, 180.0), (5.0001, -180.0), (90.0, 0.0), (90.0, 77.0), (0.0, 12.5)]
    rows = [(k, *chosen.choice(town if k % 9 else far + edge), f"{k % 97:05}" if chosen.random() < 0.6 else None) for k in range(1500)]
    rows += [(2000, None, 1.0, None), (2001, 0.0, 0.0, None), (2002, 91.0, 1.0, "odd"), (2003, 41.0, -181.0, None), (2004, float("nan"), 1.0, None)]
    got = {r.line_no: r for r in nearest_known(spark.createDataFrame(rows, "line_no long, latitude double, longitude double, zip_code string"), "zip_code").collect()}
    known = [r for r in rows if r[3] and r[0] < 2000]
    wanted = [r for r in rows if r[3] is None and r[0] < 2000]
    assert set(got) == {r[0] for r in wanted}
    for line, lat, lon, _ in wanted:
        apart = [(distance((lat, lon), k[1:3]), k) for k in known]
        least = min(apart)[0]
        first = min(k for d, k in apart if d < least + 0.001)
        row = got[line]
        assert (row.source_line_no, row.zip_code) == (first[0], first[3]) and abs(row.distance_m - least) < 0.0011


def test_without_any_value(spark):
    rows = [(1, 41.0, -80.0, None), (2, 42.0, -80.0, None)]
    assert nearest_known(spark.createDataFrame(rows, "line_no long, latitude double, longitude double, zip_code string"), "zip_code").isEmpty()


def test_stores_little_more_than_its_rows(spark):
    # Made-up places in one town, a third of them without a value.
    chosen = random.Random(3)
    rows = [(k, chosen.uniform(41, 41.3), chosen.uniform(-80.4, -80), None if k % 3 == 0 else f"{k % 50:05}") for k in range(20_000)]
    folder = Path(shared_root(spark).removeprefix("file:")) / "starforge"
    before = set(folder.glob("nearest-*"))
    found = nearest_known(spark.createDataFrame(rows, "line_no long, latitude double, longitude double, zip_code string"), "zip_code")
    assert found.count() == 6667
    (run,) = set(folder.glob("nearest-*")) - before
    size = lambda part: sum(f.stat().st_size for f in part.rglob("*.parquet") if f.is_file())
    assert size(run) < 4 * size(run / "rows")
