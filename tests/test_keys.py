"""Gap-free keys: the bucketed numbering equals a global row_number over the same order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.keys import sequence_keys


def _global(df, order, start):
    return {r.id: r.k for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order)) + start - 1).collect()}


def test_bucketed_numbering_matches_global_row_number(spark):
    # Positions with gaps and a dense run, spread over several partitions.
    ids = list(range(0, 300, 3)) + list(range(1000, 1050)) + [5000, 7777, 123456]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    for bits in (0, 3, 5, 20):
        got = {r.id: r.k for r in sequence_keys(df, "k", "id", bucket_bits=bits).collect()}
        assert got == _global(df, ["id"], 1)


def test_ties_broken_by_full_order_and_start(spark):
    rows = [(i // 3, i % 3, i) for i in range(60)]
    df = spark.createDataFrame(rows, "pos long, sub long, id long").repartition(4)
    got = {r.id: r.k for r in sequence_keys(df, "k", "pos", order=["pos", "sub"], start=0, bucket_bits=2).collect()}
    assert got == _global(df, ["pos", "sub"], 0)


def test_distant_negative_positions_and_empty_input(spark):
    ids = [-(1 << 59), -5, -1, 0, 1, *range(10, 30), 1 << 60, (1 << 62) + 3]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    got = {r.id: r.k for r in sequence_keys(df, "k", "id", bucket_bits=2).collect()}
    assert got == {i: k for k, i in enumerate(ids, 1)}
    empty = sequence_keys(df.limit(0), "k", "id")
    assert empty.count() == 0 and "k" in empty.columns


def test_rows_that_take_several_numbers(spark):
    df = spark.createDataFrame([(i, 1 + i % 3) for i in range(50)], "id long, n int").repartition(4)
    got = {r.id: r.k for r in sequence_keys(df, "k", "id", bucket_bits=3, copies=F.col("n")).collect()}
    assert got == {i: 1 + sum(1 + j % 3 for j in range(i)) for i in range(50)}


def test_ordered_positions_split_a_hot_key(spark, tmp_path):
    from starforge.operators.keys import ordered_positions

    # Made-up rows: one key holds half of all rows, the rest are spread over many keys.
    rows = [(0, i) for i in range(500)] + [(k, j) for k in range(1, 101) for j in range(5)]
    df = spark.createDataFrame(rows, "k long, t long").repartition(7)
    got = ordered_positions(df, ["k", "t"], str(tmp_path / "o"))
    want = _global(df.withColumn("id", F.struct("k", "t")), ["k", "t"], 0)
    assert {(r.k, r.t): r._pos for r in got.collect()} == {(i.k, i.t): v for i, v in want.items()}
