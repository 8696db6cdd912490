"""Near-duplicate vectors by cosine, comparing tiles of vectors along principal axes.

Vectors are scaled to unit length and turned to their principal axes, so that the leading
dimensions hold most of what sets them apart. Two tiles are compared on those first: what the
other dimensions could add is at most the product of the two suffix norms, and a pair stops there
if it can't reach the threshold any more. The rest are settled in double precision. Tiles follow
the first axis, and tiles too far apart on it never meet. Equal vectors are compared once.

The axes come from at most ``fit_rows`` vectors; any turn gives the same links, so that bound
affects speed only.

Nulls and odd rows: vectors that are null, empty, zero or hold null or non-finite components
link with nothing; a shorter vector counts as padded with zeros; repeated rows are vectors of their
own; a null id is reported as null; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import component_labels
from starforge.session import run_folder, stage

BLOCK_ROWS = 512
EXACT_PAIRS = 100_000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``: the scaled vector as 64-bit floats, null where it can't link."""

    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column("embedding"):
                x = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], "f8")
                peak = np.abs(x).max() if len(x) else 0.0
                if not (np.isfinite(peak) and peak > 0):
                    units.append(None)
                    continue
                x = x / peak  # so that squares neither overflow nor vanish
                units.append((x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["vec_id", "unit"])

    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return narrow.mapInArrow(scale, "vec_id long, unit binary")


def principal_axes(units: DataFrame, width: int, fit_rows: int) -> np.ndarray:
    """Axes by falling variance, from the ``fit_rows`` vectors with the least hashes."""
    sample = units.orderBy("node").limit(fit_rows).select("unit").toPandas()["unit"]
    rows = padded(sample, width)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1].copy()


def padded(units: Iterable[bytes], width: int) -> np.ndarray:
    units = list(units)
    if all(len(u) == 8 * width for u in units):
        return np.frombuffer(b"".join(units), "f8").reshape(-1, width)
    return np.frombuffer(b"".join(u.ljust(8 * width, b"\0") for u in units), "f8").reshape(-1, width)


def linked_rows(x: np.ndarray, y: np.ndarray, threshold: float, leading: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``x`` and ``y`` with cosine >= threshold; in one tile each pair once."""

    def bound(v: np.ndarray) -> np.ndarray:
        # The suffix norm as a last dimension: the product is then the greatest possible cosine.
        return np.c_[v[:, :leading], np.linalg.norm(v[:, leading:], axis=1)].astype("f4")

    most_x, most_y = bound(x), bound(y).T.copy()
    for a in range(0, len(x), BLOCK_ROWS):
        b = a if same else 0
        reach = most_x[a : a + BLOCK_ROWS] @ most_y[:, b:]
        i, j = np.divmod(np.flatnonzero(reach.ravel() >= threshold - 1e-5), reach.shape[1])
        i, j = i + a, j + b
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), EXACT_PAIRS):
            p, q = i[k : k + EXACT_PAIRS], j[k : k + EXACT_PAIRS]
            near = np.einsum("ij,ij->i", x[p], y[q]) >= threshold
            if near.any():
                yield p[near], q[near]


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the trees that the links ``i``-``j`` connect; each root is its tree's least index."""
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def vector_components(
    vectors: DataFrame, threshold: float = 0.95, leading: int = 16, tile_rows: int = 8192, fit_rows: int = 20_000
) -> DataFrame:
    """``vec_id``, ``n_links`` (others linked directly), ``component_id`` and ``kept``."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    rows = stage(unit_vectors(vectors).withColumn("node", F.xxhash64("unit")), f"{folder}/units")
    rows = rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.col("node")))
    nodes = stage(
        rows.where("node is not null").groupBy("node", "unit").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id")),
        f"{folder}/nodes",
    )
    count, size = nodes.agg(F.count(F.lit(1)), F.max(F.length("unit"))).first()
    width = (size or 8) // 8
    leading = min(leading, width)
    axes = principal_axes(nodes, width, fit_rows) if count else np.eye(width)

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = padded(batch.column("unit").to_pylist(), width) @ axes
            columns = [batch.column("node"), batch.column("copies"), pa.array([v.tobytes() for v in turned], pa.binary()), pa.array(turned[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "unit", "lead"])

    turned = stage(nodes.select("node", "copies", "unit").mapInArrow(turn, "node long, copies long, unit binary, lead double"), f"{folder}/turned")
    tiles = max(1, math.ceil(count / tile_rows))
    cuts = np.array(turned.approxQuantile("lead", [k / tiles for k in range(1, tiles)], 0.1 / tiles) if tiles > 1 else [])
    # Unit vectors linked by their cosine are no farther apart than this on any axis.
    gap = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.r_[-np.inf, cuts], np.r_[cuts, np.inf]
        for batch in batches:
            tile = np.searchsorted(cuts, batch.column("lead").to_numpy(), side="right")
            first = np.searchsorted(cuts, low[tile] - gap, side="left")
            last = np.searchsorted(cuts, high[tile] + gap, side="right")
            columns = [batch.column(c) for c in ("node", "copies", "unit")] + [pa.array(c.astype("i4")) for c in (tile, first, last)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "unit", "tile", "first", "last"])

    def compare(table: pa.Table) -> pa.Table:
        p, tile = table.column("p")[0].as_py(), table.column("tile").to_numpy()
        same = p == table.column("q")[0].as_py()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        data = padded(table.column("unit").to_pylist(), width)
        xs, ys = np.flatnonzero(tile == p), np.flatnonzero(tile != p)
        ys = xs if same else ys
        links, root = np.zeros(len(node), "i8"), np.arange(len(node))
        for i, j in linked_rows(data[xs], data[ys], threshold, leading, same):
            i, j = xs[i], ys[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = join_roots(root, i, j)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    placed = turned.mapInArrow(place, "node long, copies long, unit binary, tile int, first int, last int")
    dealt = placed.withColumn("other", F.explode(F.sequence("first", "last"))).select(
        F.least("tile", "other").alias("p"), F.greatest("tile", "other").alias("q"), "tile", "node", "copies", "unit"
    )
    found = stage(dealt.groupBy("p", "q").applyInArrow(compare, "node long, links long, root long"), f"{folder}/found")
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "copies", "vec_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = named.join(least, "component").join(links, "node", "left")
    known = known.select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")
    )
