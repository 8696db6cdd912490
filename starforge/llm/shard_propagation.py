"""Shards of equal row counts that keep equal texts together.

Documents with the same text are linked. Starting from shards chosen by hash, linked documents
move, round by round, to the shard that holds most of their copies, as far as that shard has room;
each move leaves fewer linked pairs cut. Documents without copies make way for them and
even out the sizes at the end, so that row counts differ by one at most.

Nulls and odd rows: a null text has no bytes and no links; a null document id is an ordinary row;
repeated rows are documents linked with each other; other columns are ignored; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import ordered_positions
from starforge.session import run_folder, stage


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), shard + 1).cast("long")


def _per_shard(df: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in df.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, shards: int, capacity: int, folder: str) -> DataFrame:
    """Move the rows of ``linked`` (``row``, ``link``, ``shard``) until no move cuts fewer links."""
    current, rounds = stage(linked, f"{folder}/round-0"), 0
    while True:
        sizes = _per_shard(current, shards)
        room = [max(0, capacity - n) for n in sizes]
        tally = current.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        # The copies of a text lie in as many shards as there are at most.
        first = Window.partitionBy("link").orderBy(F.desc("n"), "shard")
        best = (
            tally.where(_by_shard(room, F.col("shard")) > 0)
            .withColumn("_k", F.row_number().over(first))
            .where("_k = 1")
            .select("link", F.col("shard").alias("to"), F.col("n").alias("most"))
        )
        moves = tally.join(best, "link").where("most > n or (most = n and to < shard)").select("link", "shard", "to", "n")
        moves = stage(moves, f"{folder}/moves-{rounds}")
        wanted = {r["to"]: r["n"] for r in moves.groupBy("to").agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            return current
        # Where more rows want in than there is room for, a share of them chosen by hash moves.
        share = [min(1.0, room[s] / wanted[s]) if s in wanted else 0.0 for s in range(shards)]
        drawn = F.pmod(F.xxhash64("row", F.lit(rounds)), F.lit(1_000_000)) / 1_000_000
        allowed = F.element_at(F.array(*[F.lit(float(x)) for x in share]), F.col("to") + 1)
        goes = F.col("to").isNotNull() & (drawn < allowed)
        rounds += 1
        moved = current.join(moves.drop("n"), ["link", "shard"], "left").select(
            "row", "link", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard"), goes.alias("moved")
        )
        moved = stage(moved, f"{folder}/round-{rounds}")
        current = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return current


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (bytes and one), ``text_crc32``, ``link``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps; copies lie next to each other.
    """
    folder = run_folder(documents.sparkSession, "shards")
    text = F.col("text").cast("string")
    rows = stage(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            F.when(text.isNotNull(), F.xxhash64(text)).alias("link"),
            F.monotonically_increasing_id().alias("row"),
        ),
        f"{folder}/rows",
    )
    by_hash = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    copied = rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("link")
    total = rows.count()
    linked = propagate(rows.join(copied, "link").select("row", "link", by_hash), shards, total // shards, folder)
    placed = rows.join(linked.select("row", F.col("shard").alias("_moved")), "row", "left").withColumn("_alone", F.col("_moved").isNull())
    placed = placed.withColumn("shard", F.coalesce("_moved", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))).drop("_moved")
    ordered = ordered_positions(placed, ["shard", "_alone", "link", "row"], f"{folder}/ordered", name="_pos")

    # Rows beyond a shard's quota (those without copies come last) fill the gaps of the others.
    held = _per_shard(placed, shards)
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    over, free = [max(0, h - q) for h, q in zip(held, quota)], [max(0, q - h) for h, q in zip(held, quota)]
    before = lambda counts: [sum(counts[:s]) for s in range(shards)]
    place = F.col("_pos") - _by_shard(before(held), F.col("shard"))
    spare = F.col("_place") - _by_shard(quota, F.col("shard")) + _by_shard(before(over), F.col("shard"))
    gaps = before(free)
    target = F.lit(0)
    for s in range(shards):
        if free[s]:
            target = F.when(F.col("_spare") >= gaps[s], F.lit(s)).otherwise(target)
    settled = ordered.withColumn("_place", place).withColumn("_spare", F.when(F.col("_place") >= _by_shard(quota, F.col("shard")), spare))
    settled = settled.withColumn("_target", F.when(F.col("_spare").isNotNull(), target))
    gap_slot = _by_shard(held, F.col("_target")) + F.col("_spare") - _by_shard(gaps, F.col("_target"))
    return settled.select(
        "doc_id", "size", "text_crc32", "link", F.coalesce("_target", "shard").cast("int").alias("shard"), F.coalesce(gap_slot, F.col("_place")).alias("slot")
    )
