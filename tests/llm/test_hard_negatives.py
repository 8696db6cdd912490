"""Hard negatives against a ranking of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, row string, place int"


def ranked_by_hand(rows: list[tuple]) -> list[tuple]:
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = np.zeros((len(usable), 6), object)
    for k, r in enumerate(usable):
        whole[k, : len(r[2])] = [int(np.floor(256 * float(x))) for x in r[2]]
    found = []
    for k, (anchor, label, *_) in enumerate(usable):
        if anchor % 5:
            continue
        order = sorted(range(len(usable)), key=lambda j: (-int(whole[j] @ whole[k]), usable[j][0]))
        score = lambda j: int(whole[j] @ whole[k])
        for p in [j for j in order if usable[j][1] == label and j != k][:5]:
            suited = [j for j in order if usable[j][1] != label and 50 * score(p) <= 100 * score(j) <= 95 * score(p)]
            found += [(anchor, usable[p][0], r + 1, usable[j][0], score(p), score(j)) for r, j in enumerate(suited[:3])]
    return sorted(found)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "clashing", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))


def test_equals_a_ranking_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 6))
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[i % 3] + rng.normal(size=6) / 4]) for i in range(900)]
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(40)]  # ties
    rows += [(2000, None, [1.0]), (2005, 1, None), (2010, 1, [1.0, None]), (2015, 2, [float("nan")]), (2020, 2, [float("inf")])]
    rows += [(2025, 3, [0.5, 0.25]), (2030, 3, []), (2035, 3, [0.0] * 6), (None, 1, [1.0] * 6)]
    monkeypatch.setattr(H, "TILE_COMPONENTS", 256 * 6)  # several tiles for one label
    assert mined(spark, rows) == ranked_by_hand(rows)


def test_empty_table_gives_nothing(spark):
    assert mined(spark, []) == []


def test_scores_are_exact_up_to_64_bits():
    rng = np.random.default_rng(4)
    for width, most in [(1, 2**30), (64, 2**27), (700, 2**25), (3, 5)]:
        a, b = (rng.integers(-most, most, size=(9, width)).astype("i4") for _ in range(2))
        bound = int(max((x.astype(object) ** 2).sum(axis=1).max() for x in (a, b)))
        primes = H.residue_primes(width, bound)
        found = H.exact_scores(H.residues(a, primes), H.residues(b, primes), primes)
        assert (found == a.astype(object) @ b.astype(object).T).all()


def test_bounds_of_a_share_hold_for_any_sign():
    scores = np.array([-(2**61), -301, -1, 0, 1, 7, 199, 2**61 + 3])
    low, high = H.share_bounds(scores, 50, 95)
    assert low.tolist() == [-(-50 * int(s) // 100) for s in scores] and high.tolist() == [95 * int(s) // 100 for s in scores]
