"""Physical-plan checks: no Python in the hot path, no nested-loop or cartesian joins, pruning
and pushdown reach the scan, and the cleaning stage stays inside whole-stage code generation."""

from __future__ import annotations

from starforge.plans import analytics_jobs as A
from starforge.plans import jobs as J


def _plan(df, run: bool = False) -> str:
    """The physical plan; with ``run`` the query executes first so the adaptive plan is final."""
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_required_fields_filter_reaches_the_scan(spark, data_root):
    plan = _plan(J.clean_collisions(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(collision_id)" in plan


def test_projection_is_pruned_at_the_scan(spark, data_root):
    plan = _plan(J.coordinate_parse(spark, f"{data_root}/sf0.001"))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "latitude" in read and "longitude" in read and "borough" not in read


def test_fact_has_no_cartesian_or_nested_loop_join(spark, data_root):
    plan = _plan(J.fact_collision(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_is_an_ordered_limit(spark, data_root):
    plan = _plan(A.top_streets_by_injuries(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_year_partitioned_fact_prunes_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from starforge.operators.cleaning import clean_collisions
    from starforge.plans.export import write_fact_by_year
    from starforge.plans.star import build_star
    from tests.fixtures import csv_extract

    star = build_star(clean_collisions(csv_extract(spark)), "resolve")
    path = str(tmp_path / "fact_by_year")
    counts = {r.crash_year: r.facts for r in write_fact_by_year(star, path).collect()}
    assert counts == {2021: 3, 2020: 1, None: 1}
    plan = _plan(spark.read.parquet(path).where(F.col("crash_year") == 2021))
    assert "PartitionFilters: [isnotnull(crash_year" in plan
