"""Graph, sketch and model jobs against brute-force answers and their stated error bounds."""

from __future__ import annotations

import math

import numpy as np

from starforge.operators import graph as G
from starforge.plans import analytics_jobs as A
from starforge.plans import model_jobs as M
from starforge.plans.jobs import clean_table


def _graph(spark, d):
    clean = clean_table(spark, d)
    nodes = [r.street_name for r in G.street_nodes(clean).collect()]
    edges = [(r.a, r.b, r.weight) for r in G.street_edges(clean).collect()]
    return nodes, edges


def test_components_match_union_find(spark, data_root):
    d = f"{data_root}/sf0.001"
    nodes, edges = _graph(spark, d)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.street_name: (r.component, r.component_size) for r in M.street_network_components(spark, d).collect()}
    assert got == want


def test_centrality_matches_power_iteration(spark, data_root):
    d = f"{data_root}/sf0.001"
    nodes, edges = _graph(spark, d)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = s[out == 0].sum()
        flow = (s / np.where(out == 0, 1, out)) @ w
        s = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
    got = {r.street_name: r.score for r in M.street_centrality_rank(spark, d).collect()}
    for name, i in idx.items():
        assert math.isclose(got[name], s[i], rel_tol=1e-6)


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = clean_table(spark, d)
    from pyspark.sql import functions as F

    exact = {
        r.borough: r.n
        for r in clean.where("borough IS NOT NULL").groupBy("borough").agg(F.countDistinct("on_street_name").alias("n")).collect()
    }
    for r in A.approx_distinct_streets_by_borough(spark, d).collect():
        assert abs(r.distinct_streets - exact[r.borough]) <= 0.05 * exact[r.borough]


def test_quantiles_within_rank_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = clean_table(spark, d).where("borough IS NOT NULL").toPandas()
    for r in A.approx_injury_quantiles(spark, d).collect():
        vals = np.sort(clean[clean.borough == r.borough].number_of_persons_injured.to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            pos = np.nonzero(vals == v)[0] + 1
            assert len(pos) and pos.min() - 0.01 * n <= target <= pos.max() + 0.01 * n


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = clean_table(spark, d).toPandas()
    total = len(clean)
    counts = clean.on_street_name.value_counts()
    got = {r.street_name: r.estimated_count for r in A.heavy_hitter_streets_approx(spark, d).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.005 * total:
            assert s not in got
    for s, e in got.items():
        assert abs(e - counts[s]) <= 0.002 * total


def test_sample_is_reproducible_and_sized(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = A.stratified_crash_sample(spark, d)
    b = A.stratified_crash_sample(spark, d)
    assert sorted(r.line_no for r in a.collect()) == sorted(r.line_no for r in b.collect())
    clean = clean_table(spark, d)
    sizes = {r.borough: r["count"] for r in clean.groupBy("borough").count().collect()}
    taken = {r.borough: r["count"] for r in a.groupBy("borough").count().collect()}
    for borough, n in sizes.items():
        k = taken.get(borough, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_borough_inference_accuracy(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = M.missing_borough_inference(spark, d).toPandas()
    test = got[got.known_borough.notna()]
    assert (test.known_borough == test.predicted_borough).mean() >= 0.75
    assert got.predicted_borough.notna().all()


def test_fatality_model_outputs_probabilities(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = M.fatality_risk_model(spark, d).toPandas()
    assert got.fatal_probability.between(0, 1).all()
    assert (got.line_no % 5 == 0).all()
    share = got.label.mean()
    assert abs(got.fatal_probability.mean() - share) <= 0.3 * share + 0.01
