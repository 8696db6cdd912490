"""Similarity join of documents on word shingles by parity sketches.

A document is the set of its distinct word shingles. XOR-ing the hashes of a set's members gives a
sketch in which shared members cancel out: the sketches of two sets differ only by their symmetric
difference. Two sets of Jaccard similarity t or more differ in at most D = (1-t)/(1+t) * (a+b)
members, so if shingles are dealt to more than D blocks, some blocks hold no difference and their
sketches are equal. Documents are therefore joined on block sketches within bands of set size.

* ``SKETCHED_BLOCKS`` block sketches are kept per band. A pair at the very threshold agrees on
  a third of them, so it escapes all of them with a probability under one in a thousand million.
* A second sketch of 1024 bits, one parity bit per hashed shingle, bounds the difference of a pair
  from below and turns most chance partners away before their texts are fetched.
* What is left is verified on the full shingle sets.

Copies are one node from the start. A block that many nodes share isn't expanded into pairs:
some of its members lead it. A node is compared with a few leaders of its blocks; those found
connected need no comparison among themselves. Nodes still apart then meet other leaders, for as long as
that connects any. Only then are all members of a block that are in different components compared.

Nulls and odd rows: null texts and texts without words have an empty set and link with nothing;
repeated rows and ids are ordinary documents; a null id is reported as null and gives no
component its name unless all its members' ids are null; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.shingles import mixed, multipliers, remembered_words, shingle_hashes
from starforge.operators.components import component_labels
from starforge.session import run_folder, stage

SKETCHED_BLOCKS = 64
BAND_RATIO = 1.6
BIT_WORDS = 16  # 64-bit words of the bit sketch
BITS = [f"s{i}" for i in range(BIT_WORDS)]
LEADER_ORDERS = 12
COMPARED_LEADERS = 12  # per node
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Threshold:
    """Link when ``100 * intersection >= percent * union``."""

    percent: int

    def differences(self, total: int) -> int:
        """The most members in which two linked sets of ``total`` members together may differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def bands(self, n: int) -> list[tuple[int, int]]:
        """``(band, blocks)`` for a set of ``n`` members: its own band and that of larger partners."""
        own, widest = (int(np.log(x) / np.log(BAND_RATIO) + 1e-9) for x in (n, n * 100 // self.percent))
        found = []
        for band in range(own, widest + 1):
            most = self.differences(2 * int(BAND_RATIO ** (band + 1) + 1e-6))
            if most:
                found.append((band, most + 2 + most // 5))
        return found


def block_sketches(members: np.ndarray, threshold: Threshold) -> np.ndarray:
    """The keys on which a set meets its partners; blocks of one member only count in small sets."""
    keys = []
    for band, blocks in threshold.bands(len(members)):
        least = 1 if blocks < 8 else 2
        for seed in range(max(1, min(8, SKETCHED_BLOCKS // blocks))):
            factor = multipliers(1, 1000 + seed)[0]
            block = ((members * factor) >> np.uint64(32)) % np.uint64(blocks)
            if blocks > SKETCHED_BLOCKS:
                kept = block < SKETCHED_BLOCKS
                block, own = block[kept], members[kept]
            else:
                own = members
            if not len(own):
                continue
            order = np.argsort(block, kind="stable")
            block = block[order]
            first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            parity = np.bitwise_xor.reduceat(own[order], first)
            full = np.diff(np.r_[first, len(block)]) >= least
            place = (block[first] + np.uint64((band << 20) + (seed << 12))) * np.uint64(0x9E3779B97F4A7C15)
            keys.append(mixed(parity + place)[full])
    return np.concatenate(keys) if keys else members[:0]


def bit_sketch(members: np.ndarray) -> np.ndarray:
    """Parity of the number of members hashed to each of the sketch's bits."""
    spots = (members >> np.uint64(20)) % np.uint64(64 * BIT_WORDS)
    parity = np.bincount(spots.astype("i8"), minlength=64 * BIT_WORDS) & 1
    return np.packbits(parity.astype("u1"), bitorder="little").view("<i8")


def sketches(documents: DataFrame, shingle_words: int, threshold: Threshold) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``node`` (hash of the set), ``keys`` and the bit sketch."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with remembered_words():
            for batch in batches:
                sizes, nodes, keys, bits = [], [], [], []
                for text in batch.column("text").to_pylist():
                    members = np.unique(shingle_hashes(text, shingle_words))
                    sizes.append(len(members))
                    nodes.append(int(mixed(members).sum(dtype="u8").view("i8")) if len(members) else None)
                    keys.append(block_sketches(members, threshold).view("i8") if len(members) else None)
                    bits.append(bit_sketch(members))
                flat = np.array(bits, "i8").reshape(-1, BIT_WORDS)
                columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(c) for c in flat.T], ["doc_id", "n", "node", "keys", *BITS])

    schema = "doc_id long, n long, node long, keys array<long>, " + ", ".join(f"{b} long" for b in BITS)
    return _texts(documents).mapInArrow(sketch, schema)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def _near(threshold: Threshold) -> Column:
    """Whether sizes and bit sketches of ``x`` and ``y`` allow a link."""
    apart = reduce(lambda p, q: p + q, [F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in BITS])
    total = F.col("x.n") + F.col("y.n")
    return (
        (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * threshold.percent)
        & (apart * (100 + threshold.percent) <= total * (100 - threshold.percent))
    )


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, shingle_words: int, threshold: Threshold, folder: str) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that really link, by their full shingle sets."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with remembered_words():
            for batch in batches:
                sets = [np.unique(shingle_hashes(text, shingle_words)) for text in batch.column("text").to_pylist()]
                ids = [int(mixed(s).sum(dtype="u8").view("i8")) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([s.view("i8") for s in sets], pa.list_(pa.int64()))], ["node", "members"]
                )

    pairs = stage(pairs, f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Stored, so that Spark knows its size: where few texts are wanted, the others needn't be shuffled.
    one_each = stage(nodes.join(wanted, "node").select(F.col("least_id").alias("_id")).distinct(), f"{folder}/wanted")
    texts = _texts(documents).withColumn("_id", F.coalesce("doc_id", F.lit(NO_ID))).join(one_each, "_id", "left_semi")
    sets = texts.select("text").mapInArrow(collect, "node long, members array<long>").dropDuplicates(["node"])
    sets = stage(sets.join(wanted, "node", "left_semi"), f"{folder}/sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("p")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("members").alias("q")), "b"
    )
    shared = F.size(F.array_intersect("p", "q")).cast("long")
    linked = both.select("a", "b", shared.alias("_i"), (F.size("p") + F.size("q")).alias("_t"))
    return stage(linked.where(F.col("_i") * 100 >= (F.col("_t") - F.col("_i")) * threshold.percent).select("a", "b"), f"{folder}/links")


def _led(blocks: DataFrame) -> DataFrame:
    """``key, node, lead, other``: the blocks that several nodes share, each with two leaders.

    They are the least and the greatest node after a mask. Many masks take turns, so that a poorly connected leader
    doesn't hold up a group.
    """
    mask = F.xxhash64(F.pmod("key", F.lit(LEADER_ORDERS)))
    masked = blocks.withColumn("_m", F.col("node").bitwiseXOR(mask))
    shared = masked.groupBy("key").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi")).where("_lo < _hi")
    shared = shared.select("key", F.col("_lo").bitwiseXOR(mask).alias("lead"), F.col("_hi").bitwiseXOR(mask).alias("other"))
    return blocks.join(shared, "key").distinct()


def _led_by_linked(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """The same for blocks with links among their nodes: the two nodes with the most links lead, in two orders of equals."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("_n"))
    ranked = blocks.select("key", "node").join(degrees, "node", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    best = [F.max_by("node", F.col("_n") * (1 << 32) + F.pmod(F.xxhash64("node", "key", F.lit(i)), F.lit(1 << 32))) for i in range(2)]
    return blocks.select("key", "node").join(ranked.groupBy("key").agg(best[0].alias("lead"), best[1].alias("other")), "key")


def similarity_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark, threshold = documents.sparkSession, Threshold(percent)
    folder = run_folder(spark, "parity-join")
    docs = stage(sketches(documents, shingle_words, threshold), f"{folder}/sketches")
    nodes = stage(
        docs.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("least_id"), F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), *[F.first(b).alias(b) for b in BITS]),
        f"{folder}/nodes",
    )

    sketch = ["n", *BITS]

    def side(name: str, column: str) -> DataFrame:
        return nodes.select(F.col("node").alias(column), *sketch).alias(name)

    def with_component(rows: DataFrame, of: str, name: str) -> DataFrame:
        found = labels.select(F.col("node").alias(of), F.col("component").alias("_c"))
        return rows.join(found, of, "left").withColumn(name, F.coalesce("_c", of)).drop("_c")

    # In a group of near copies almost every block has other leaders, so a node is compared with the few that it shares
    # most blocks with. One link to the group is enough; those that missed it meet other leaders in the next turn.
    blocks = docs.select("node", F.explode("keys").alias("key"))
    links = labels = compared = None
    for turn in count():
        blocks = stage(_led_by_linked(blocks, links) if turn else _led(blocks), f"{folder}/blocks-{turn}")
        leads = blocks.select("node", F.explode(F.array("lead", "other")).alias("lead")).where("node <> lead")
        leads = leads.groupBy("node", "lead").agg(F.count(F.lit(1)).alias("blocks"))
        if turn:
            leads = with_component(with_component(leads, "node", "c"), "lead", "l").where("c <> l")
        ranked = leads.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("blocks", "lead")), False).alias("leads"))
        closest = ranked.select("node", F.explode(F.slice("leads.lead", 1, COMPARED_LEADERS)).alias("lead"))
        to_lead = closest.select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct()
        near = to_lead.join(side("x", "a"), "a").join(side("y", "b"), "b").where(_near(threshold)).select("a", "b")
        near = stage(near.join(compared, ["a", "b"], "left_anti") if turn else near, f"{folder}/near-{turn}")
        compared = compared.unionByName(near) if turn else near
        if turn and near.isEmpty():
            break
        more = _verified(near, nodes, documents, shingle_words, threshold, f"{folder}/first" + (f"-{turn}" if turn else ""))
        if turn and more.isEmpty():
            break
        links = links.unionByName(more) if turn else more
        labels = component_labels(links)
        # What shares a block but isn't connected yet: members outside their leader's component with all others.
        marked = with_component(with_component(blocks, "node", "c"), "lead", "main").select("key", "node", "c", "main")
        split = marked.where("c <> main").select("key").distinct()
        blocks = open_blocks = stage(marked.join(split, "key", "left_semi"), f"{folder}/open-{turn}")

    open_blocks = stage(open_blocks.join(nodes.select("node", *sketch), "node"), f"{folder}/open")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.c") != F.col("y.c"))
    once = (F.col("y.c") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    crossing = (
        open_blocks.where("c <> main").alias("x").join(open_blocks.alias("y"), apart & once & _near(threshold))
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
        .distinct()
        .join(compared, ["a", "b"], "left_anti")
    )
    more = _verified(crossing, nodes, documents, shingle_words, threshold, f"{folder}/second")
    labels = component_labels(links.unionByName(more))

    named = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(least, "component").select("node", "component_id")
    return docs.join(names, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
