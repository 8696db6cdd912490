"""SimHash fingerprints of whole texts and search among them.

Pairs of neighbouring words are hashed to 128 bits; each votes for or against every bit with the
logarithm of its count as weight, and the majority sets the bit. Texts that share most of their
pairs get fingerprints that differ in few bits.

To find all fingerprints within a Hamming radius r, the bits are cut into r + 1 blocks: two
fingerprints within the radius agree on one whole block at least. One table per block, keyed by
it, finds them by equality joins. Only distinct fingerprints are compared.

``edited_fingerprints`` also measures how far a fingerprint moves when a text is edited: the last
quarter of a text gives way to the start of the text that follows in order of document id.

Nulls and odd rows: a null text counts as empty; an empty text has the fingerprint of all zeros; a
null document id sorts first; repeated rows and ids each keep a row of their own, ordered by text;
a single document is followed by itself; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.shingles import mixed, shingle_hashes
from starforge.session import run_folder, stage

BITS = 128
TERM_WORDS = 2
SLICE = 1 << 15

# Changing one word of a text of 200 words or more moved at most this many bits in 95% of cases measured.
RADIUS = 7


def simhash(text: str) -> np.ndarray:
    """The fingerprint's bytes."""
    terms, counts = np.unique(shingle_hashes(text.encode(), TERM_WORDS), return_counts=True)
    if not len(terms):
        return np.zeros(BITS // 8, "u1")
    hashes = np.stack([terms, mixed(terms + np.uint64(0x9E3779B97F4A7C15))], axis=1)
    weights = (1 + np.log(counts)).astype("f4")
    # A term's votes take 512 bytes, so those of a long text are added up in slices.
    slices = [slice(k, k + SLICE) for k in range(0, len(terms), SLICE)]
    votes = sum(weights[s] @ np.unpackbits(hashes[s].view("u1").reshape(-1, BITS // 8), axis=1).astype("f4") for s in slices)
    return np.packbits(votes * 2 > weights.sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bits."""
    return 1 - int(np.bitwise_count(a ^ b).sum()) / BITS


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the next."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


ROW = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
ROW_NAMES = [c.split()[0] for c in ROW.split(", ")]


def _row(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    other = edited(text, following)
    changed = simhash(other)
    sha = hashlib.sha256(other.encode()).hexdigest()
    return doc_id, len(text), sha, own.tobytes().hex(), changed.tobytes().hex(), likeness(own, changed), likeness(own, next_own)


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited text, and their likeness; one row per document.

    Texts are sorted by ranges of the id, and a task compares neighbours as they pass. Only the
    first and last text of each range are kept to be matched across ranges afterwards.
    """
    spark = documents.sparkSession

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                now = (doc_id, text, simhash(text))
                if before is None:
                    first = text
                else:
                    rows.append((*_row(*before, text, now[2]), None, None, None))
                before = now
            yield _batch(rows)
        if before is not None:
            yield _batch([(before[0], *[None] * 6, part, first, before[1])])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.string()]
        columns = list(zip(*rows)) if rows else [[] for _ in types]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*ROW_NAMES, "part", "first", "last"])

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*_row(i, a, simhash(a), b, simhash(b)), None, None, None) for i, a, b in zip(*(c.to_pylist() for c in batch.columns))]
            yield _batch(rows).select(ROW_NAMES)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    folder = run_folder(spark, "fingerprints")
    walked = stage(ordered.mapInArrow(walk, f"{ROW}, part int, first string, last string"), f"{folder}/rows")

    # One row per range of ids from here on, however many documents there are.
    ends = walked.where("part is not null")
    order = Window.orderBy("part")
    follows = ends.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy(F.lit(0)))).alias("next"))
    across = ends.join(follows, "part").join(ends.select(F.col("part").alias("next"), F.col("first").alias("_following")), "next")
    closed = stage(across.select("doc_id", "last", "_following").mapInArrow(close, ROW), f"{folder}/ends")
    return walked.where("part is null").select(*ROW_NAMES).unionByName(closed)


def _halves(fingerprint: Column) -> list[Column]:
    """The two halves of a hexadecimal fingerprint as signed numbers."""
    return [F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("long").alias(name) for at, name in ((1, "high"), (17, "low"))]


def _tables(fingerprint: Column, blocks: list[tuple[int, int]], agreeing: int) -> Column:
    """For each choice of ``agreeing`` blocks, a key made of them and the number of the last one."""
    digits = [F.substring(fingerprint, a + 1, b - a) for a, b in blocks]
    chosen = combinations(range(len(blocks)), agreeing)
    return F.array(*[F.struct(F.xxhash64(F.lit(n), *[digits[k] for k in c]).alias("key"), F.lit(c[-1]).alias("last")) for n, c in enumerate(chosen)])


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS, agreeing: int = 1) -> DataFrame:
    """Every fingerprint of ``known`` within ``radius`` bits of one of ``queries``: ``query``, ``distance`` and the columns of ``known``.

    Both tables hold distinct values in ``fingerprint``, so a text with many copies is compared once; what
    belongs to a fingerprint stands in other columns of ``known`` or is joined afterwards. The bits are cut into ``radius +
    agreeing`` blocks, of which at least ``agreeing`` are equal in two fingerprints within the radius. Two instead of one
    make longer keys, which meet fewer strangers but take more tables. Null fingerprints are never found.
    """
    digits, n = BITS // 4, radius + agreeing
    cuts = [digits * k // n for k in range(n + 1)]
    blocks = list(zip(cuts, cuts[1:]))
    others = [c for c in known.columns if c != "fingerprint"]

    def keyed(table: DataFrame, columns: list[str]) -> DataFrame:
        at = F.explode(_tables(F.col("fingerprint"), blocks, agreeing)).alias("at")
        filled = table.where(F.col("fingerprint").isNotNull())
        return filled.select(F.struct(*_halves(F.col("fingerprint"))).alias("bits"), at, *columns).select("at.*", "bits.*", *columns)

    left = keyed(queries, []).select("key", "last", F.col("high").alias("_high"), F.col("low").alias("_low"))
    met = left.join(keyed(known, others).drop("last"), "key")
    high, low = F.col("high").bitwiseXOR(F.col("_high")), F.col("low").bitwiseXOR(F.col("_low"))

    def equal(a: int, b: int) -> Column:
        masks = [int("".join("f" if a <= k < b else "0" for k in half), 16) for half in (range(16), range(16, 32))]
        signed = [m - 2**64 if m >= 2**63 else m for m in masks]
        return (high.bitwiseAND(F.lit(signed[0]).cast("long")) == 0) & (low.bitwiseAND(F.lit(signed[1]).cast("long")) == 0)

    # Two fingerprints can meet in several tables; only the first one counts.
    earlier = sum((F.when((F.col("last") > k) & equal(*b), 1).otherwise(0) for k, b in enumerate(blocks)), F.lit(0))
    distance = F.bit_count(high) + F.bit_count(low)
    near = met.where((distance <= radius) & (earlier == agreeing - 1))
    text = lambda a, b: F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))
    return near.select(text("_high", "_low").alias("query"), text("high", "low").alias("fingerprint"), distance.alias("distance"), *others)


def count_near(rows: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """``rows`` with ``n_near``: for those that are ``asked`` for, how many other rows have a fingerprint within ``radius`` bits; else null."""
    chosen = F.coalesce(asked, F.lit(False))
    known = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    near = within_radius(rows.where(chosen).select("fingerprint").distinct(), known, radius)
    counts = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near"))
    answered = rows.where(chosen).join(counts, "fingerprint", "left").select(*rows.columns, "n_near")
    return answered.unionByName(rows.where(~chosen).withColumn("n_near", F.lit(None).cast("long")))
