"""Hard negatives for every anchor among labelled vectors, by exact integer scores.

Components are scaled to integers. A residue number system gives their inner products exactly at the speed
of 32-bit matrix products: each vector is reduced modulo a few small primes, the matrices of residues
are multiplied one prime at a time, and Chinese remaindering puts the signed scores together. The primes are
chosen so that no partial sum leaves the range in which 32-bit floats are exact, and so many are taken that
their product covers the greatest score that the vectors' norms allow.

Anchors and rows meet in pairs of tiles. A tile keeps the few best rows of each anchor, and a window over
these picks the final ones: first the positives, then the negatives that suit each positive's score. Tiles
follow a hash of the label, so that positives are looked for in the anchor's own part of the table only.

Nulls and odd rows: a row with a null id, label or vector, or with a null or non-finite component, takes no part,
nor does one so long that scores would overflow 64 bits (integer norm of 2**31 or more). A shorter vector counts
as padded with zeros. Repeated rows are rows of their own. Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import run_folder, stage

LABEL_BUCKETS = 64
TILE_COMPONENTS = 1 << 20
BLOCK_SCORES = 1 << 21
# Inner products run over at most this many dimensions at a time.
SUMMED_DIMENSIONS = 256
EXACT_FLOAT = 1 << 23
NO_SCORE = np.iinfo("i8").min


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``squares`` (the squared norm) and ``whole``: floor(scale * x) as 32-bit integers."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, squares = [], []
            for vector in batch.column("embedding"):
                x = np.array(vector.values.to_numpy(zero_copy_only=False), "f8")
                with np.errstate(over="ignore", invalid="ignore"):
                    x = np.floor(scale * x)
                    norm = float(x @ x)
                fits = norm < 2.0**62  # false for nan as well
                whole.append(x.astype("<i4").tobytes() if fits else None)
                squares.append(norm if fits else None)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(squares, pa.float64()), pa.array(whole, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "squares", "whole"])

    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    narrow = narrow.where("vec_id is not null and label is not null and embedding is not null")
    return narrow.mapInArrow(convert, "vec_id long, label string, squares double, whole binary").where("whole is not null")


def residue_primes(width: int, greatest: int) -> list[int]:
    """Primes whose product covers scores of either sign up to ``greatest``, small enough for exact 32-bit sums."""
    # At least 8 dimensions, so that the product of two residues is exact as well.
    p, product, primes = 2 * math.isqrt(EXACT_FLOAT // min(max(width, 8), SUMMED_DIMENSIONS)), 1, []
    while product <= 4 * greatest + 4:
        if all(p % k for k in range(2, math.isqrt(p) + 1)):
            primes.append(p)
            product *= p
        p -= 1
    return primes


def reduced(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p`` with the least absolute value."""
    return x - x.dtype.type(p) * np.rint(x * x.dtype.type(1 / p))


def residues(whole: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [reduced(whole.astype("f8"), p).astype("f4") for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows behind the residues ``a`` with all behind ``b``, as 64-bit integers."""
    digits: list[np.ndarray] = []
    score, place = np.zeros((len(a[0]), len(b[0])), "i8"), 1
    for k, p in enumerate(primes):
        digit = np.zeros(score.shape, "f4")
        for c in range(0, a[k].shape[1], SUMMED_DIMENSIONS):
            part = slice(c, c + SUMMED_DIMENSIONS)
            digit = reduced(digit + reduced(a[k][:, part] @ b[k][:, part].T, p), p)
        # The next digit of the score in the mixed base of the primes so far.
        for earlier, q in zip(digits, primes):
            digit = reduced((digit - earlier) * np.float32(pow(q, -1, p)), p)
        digits.append(digit)
        score += digit.astype("i8") * np.int64(place)
        place *= p
    return score


def best_columns(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row indices, columns and scores of each row's ``k`` best, ties by column; ``scores`` is used up."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        score = scores[rows, column]
        found = score != NO_SCORE
        yield rows[found], column[found], score[found]
        scores[rows, column] = NO_SCORE


def share_bounds(score: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest integers from ``least`` to ``most`` percent of ``score``, without overflow."""
    hundreds, rest = np.divmod(score, 100)
    return least * hundreds - (-least * rest) // 100, most * hundreds + most * rest // 100


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its first ``positives`` rows of the same label.

    ``vectors`` hold ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. Higher scores
    come first, ties by smaller id. A negative scores from ``least`` to ``most`` percent of the positive's score.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    folder = run_folder(vectors.sparkSession, "hard-negatives")
    bucket = F.pmod(F.xxhash64("label"), F.lit(LABEL_BUCKETS)).cast("int")
    keyed = integer_vectors(vectors, scale).select("*", F.monotonically_increasing_id().alias("row"), bucket.alias("bucket"), is_anchor.alias("anchor"))
    rows = stage(keyed, f"{folder}/rows")
    sizes = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max("squares").alias("squares"), F.max(F.length("whole")).alias("bytes")
    ).collect()  # a row per bucket
    width = max([1, *[s.bytes // 4 for s in sizes]])
    primes = residue_primes(width, math.ceil(max([0.0, *[s.squares for s in sizes]])))
    tile_rows = max(256, TILE_COMPONENTS // width)

    def tiles(counts: dict[int, int]) -> tuple[list[int], int]:
        """The first tile of each bucket and of the one after the last, and how many there are."""
        first = [0]
        for b in range(LABEL_BUCKETS):
            first.append(first[-1] + math.ceil(counts.get(b, 0) / tile_rows))
        return first, first[-1]

    row_first, row_tiles = tiles({s.bucket: s.rows for s in sizes})
    anchor_first, anchor_tiles = tiles({s.bucket: s.anchors for s in sizes})

    def at(first: list[int], offset: int = 0) -> Column:
        return F.get(F.array(*map(F.lit, first)), F.col("bucket") + offset)

    def dealt(table: DataFrame, own: list[int], own_name: str, others: Column, other_name: str) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side that it meets."""
        part = F.pmod(F.xxhash64("row"), at(own, 1) - at(own)).cast("int")
        # Renamed, since both sides stem from one table, which Spark couldn't tell apart.
        copied = [F.col(c).alias(c) for c in table.columns if c != "bucket"]
        return table.select(*copied, (at(own) + part).alias(own_name), F.explode(others).alias(other_name))

    def matrix(table: pa.Table) -> np.ndarray:
        whole = table.column("whole").to_pylist()
        return np.frombuffer(b"".join(w.ljust(4 * width, b"\0") for w in whole), "<i4").reshape(-1, width)

    def blocks(anchors: pa.Table, others: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Scores of a few anchors at a time with all others, and where the labels are the same."""
        right, labels = residues(matrix(others), primes), np.array(others.column("label").to_pylist(), object)
        left, own = residues(matrix(anchors), primes), np.array(anchors.column("label").to_pylist(), object)
        codes = {label: k for k, label in enumerate(set(labels))}
        labels, own = np.array([codes[x] for x in labels]), np.array([codes.get(x, -1) for x in own])
        step = max(1, BLOCK_SCORES // len(labels))
        for k in range(0, len(own), step):
            some = slice(k, k + step)
            yield some, exact_scores([r[some] for r in left], right, primes), own[some, None] == labels

    def find_positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("vec_id")
        found = []
        if anchors.num_rows and others.num_rows:
            row, other = anchors.column("row").to_numpy(), others.column("row").to_numpy()
            ids = others.column("vec_id").to_numpy()
            for some, scores, same in blocks(anchors, others):
                scores[~same | (row[some, None] == other)] = NO_SCORE
                found += [(row[some][i], ids[j], score) for i, j, score in best_columns(scores, positives)]
        return table_of(found, ["row", "positive_id", "positive_score"])

    def find_negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("vec_id")
        found = []
        if anchors.num_rows and others.num_rows:
            row, ids = anchors.column("row").to_numpy(), others.column("vec_id").to_numpy()
            wanted = anchors.column("positive_scores").to_pylist()
            for some, scores, same in blocks(anchors, others):
                scores[same] = NO_SCORE
                for place in range(positives):
                    has = np.array([k for k, s in enumerate(wanted[some]) if len(s) > place], "i8")
                    low, high = share_bounds(np.array([wanted[some][k][place] for k in has], "i8"), least, most)
                    suited = np.where(scores[has] <= high[:, None], scores[has], NO_SCORE)
                    for i, j, score in best_columns(suited, negatives):
                        i, j, score = (x[score >= low[i]] for x in (i, j, score))
                        found.append((row[some][has[i]], np.full(len(i), place + 1), ids[j], score))
        return table_of(found, ["row", "place", "negative_id", "negative_score"])

    def first_of(found: DataFrame, keys: list[str], name: str, k: int, place: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn(place, F.row_number().over(order)).where(F.col(place) <= k)

    def met(anchors: DataFrame, others: DataFrame) -> tuple:
        return anchors.groupBy("p", "q").cogroup(others.groupBy("p", "q"))

    columns = rows.select("row", "vec_id", "label", "whole", "bucket")
    anchors = rows.where("anchor").select(*columns.columns)
    own_rows, own_anchors = F.sequence(at(row_first), at(row_first, 1) - 1), F.sequence(at(anchor_first), at(anchor_first, 1) - 1)
    with_anchors = F.when(at(anchor_first, 1) > at(anchor_first), own_anchors)
    near = met(dealt(anchors, anchor_first, "p", own_rows, "q"), dealt(columns, row_first, "q", with_anchors, "p")).applyInArrow(
        find_positives, "row long, positive_id long, positive_score long"
    )
    chosen = stage(first_of(near, ["row"], "positive", positives, "place"), f"{folder}/positives")
    scores = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("s"))
    scored = anchors.join(scores.select("row", F.col("s.positive_score").alias("positive_scores")), "row")
    every_row, every_anchor = F.sequence(F.lit(0), F.lit(max(row_tiles, 1) - 1)), F.sequence(F.lit(0), F.lit(max(anchor_tiles, 1) - 1))
    far = met(dealt(scored, anchor_first, "p", every_row, "q"), dealt(columns, row_first, "q", every_anchor, "p")).applyInArrow(
        find_negatives, "row long, place int, negative_id long, negative_score long"
    )
    mined = first_of(far, ["row", "place"], "negative", negatives, "rank")
    named = chosen.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return mined.join(named, ["row", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def table_of(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """The parts' columns one below the other, as longs but for the small ``place``."""
    columns = zip(*parts) if parts else [[] for _ in names]
    return pa.table({n: pa.array(np.concatenate([np.empty(0, "i8"), *c]), pa.int32() if n == "place" else pa.int64()) for n, c in zip(names, columns)})
