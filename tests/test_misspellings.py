"""Misspelled names against a comparison of all pairs."""

from __future__ import annotations

import random

from starforge.operators.misspellings import canonical_names


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def compared_with_all(counts: dict[str, int], times: int) -> dict[str, tuple[str, int]]:
    digits = lambda s: [c for c in s if c in "0123456789"]
    best = {}
    for a, n in counts.items():
        above = [(-m, b) for b, m in counts.items() if m >= times * n and one_edit_apart(a, b) and digits(a) == digits(b)]
        if above:
            best[a] = min(above)[1]
    found = {}
    for a, b in best.items():
        while b in best:
            b = best[b]
        found[a] = (b, counts[a])
    return found


def test_equals_comparing_all_pairs(spark):
    # Made-up names of few letters, so that many are one edit apart; frequencies span three steps.
    chosen = random.Random(5)
    names = {"".join(chosen.choice("AB5É𝄞 ") for _ in range(chosen.randint(1, 5))) for _ in range(250)} | {"", "L" * 250, "L" * 249 + "M"}
    counts = {name: chosen.choice([1, 1, 2, 3, 4, 9, 12, 40]) for name in sorted(names)}
    counts["L" * 250] = 30
    rows = [(name,) for name, n in counts.items() for _ in range(n)] + [(None,)] * 50
    got = canonical_names(spark.createDataFrame(rows, "street_name string"), times=3)
    want = compared_with_all(counts, 3)
    assert {r.street_name: (r.canonical_name, r.occurrences) for r in got.collect()} == want and len(want) > 50
    # Names that lead on to others are followed to the end.
    assert not {canonical for canonical, _ in want.values()} & set(want)


def test_no_names(spark):
    assert canonical_names(spark.createDataFrame([(None,)], "street_name string")).collect() == []
