"""How far each source's wording departs from the other sources and from its whole language.

Texts are read as bytes: one translate table lowers A-Z and blanks everything that is no letter, a split
gives the terms, and a counter per document gives their frequencies. Each task adds these up by language and
source, so that little more than distinct terms is shuffled. Only terms found in enough documents of a
language are kept.

A term's share in a source is smoothed and scaled to whole numbers: p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))
with N occurrences of V kept terms. Two shares differ by floor((p - q)**2 / (p + q)). All of this is exact, so results
don't depend on how the work is split. Kept terms are dealt to buckets of bounded size; a bucket gives partial
sums for each pair of sources and its own most telling terms.

Nulls and odd rows: null texts, languages and sources count as empty ones, repeated rows as documents of their own.
Long texts are split in slices. Sources without terms still get their pairs. Other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import run_folder, stage

LETTERS = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))
SLICE_BYTES = 1 << 20
# Terms that a task adds up before it hands them on.
HELD_TERMS = 400_000
BUCKET_CELLS = 1 << 20
SCALE = 1000  # to the third power


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded size."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: partial sums over the documents that a task reads."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, docs) in held.items():
                n = len(counts)
                columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string())]
                columns += [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
                columns += [pa.array([docs[t] for t in counts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])
            held.clear()

        size = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                found: Counter = Counter()
                for terms in text_terms(text.as_py()):
                    found.update(terms)
                counts, docs = held[lang, source]
                size -= len(counts)
                counts.update(found)
                docs.update(found.keys())
                size += len(counts)
                if size > HELD_TERMS:
                    yield from hand_on()
                    size = 0
        yield from hand_on()

    filled = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(count, "lang string, source string, term string, count long, docs long")


def scaled_shares(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    whole = total + 2 * terms
    share, rest = np.zeros(np.broadcast_shapes(np.shape(count), np.shape(whole)), "i8"), count + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * SCALE, whole)
        share = share * SCALE + digits
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergence(documents: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources by how far they are, summed over all kept terms. Part ``term`` ranks
    the ``top_terms`` terms that the source uses more than its language as a whole. Ties go by the item's bytes.
    """
    folder = run_folder(documents.sparkSession, "divergence")
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    # Dealt by term, so that the sums by source and those over the language share one shuffle.
    counts = term_counts(documents).repartition("lang", "term").groupBy("lang", "source", "term")
    of_term = Window.partitionBy("lang", "term")
    kept = (
        counts.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("lang_docs", F.sum("docs").over(of_term))
        .withColumn("lang_count", F.sum("count").over(of_term))
        .withColumn("leads", (F.col("source") == F.min("source").over(of_term)).cast("long"))
        .where(F.col("lang_docs") >= least_docs)
    )
    kept = stage(kept.drop("docs", "lang_docs"), f"{folder}/kept")
    own = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.sum("leads").alias("leads"))
    sources = groups.join(own, ["lang", "source"], "left").fillna(0, ["total", "leads"])
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("leads").alias("terms"), F.count(F.lit(1)).alias("sources"))
    sources = stage(sources.drop("leads").join(langs, "lang"), f"{folder}/sources")
    cells = sources.agg(F.max(F.col("terms") * F.col("sources"))).first()[0] or 0
    buckets = math.ceil((cells + 1) / BUCKET_CELLS)

    def compare(groups: pa.Table, found: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names, total = groups.column("source").to_pylist(), groups.column("total").to_numpy()
        terms, lang_total = groups.column("terms")[0].as_py(), groups.column("lang_total")[0].as_py()
        values, codes = np.empty(0, object), np.empty(0, "i8")
        if found.num_rows:
            encoded = found.column("term").combine_chunks().dictionary_encode()
            values, codes = np.array(encoded.dictionary.to_pylist(), object), encoded.indices.to_numpy()
        count, whole = np.zeros((len(names), len(values)), "i8"), np.zeros(len(values), "i8")
        place = {name: k for k, name in enumerate(names)}
        count[[place[s] for s in found.column("source").to_pylist()], codes] = found.column("count").to_numpy()
        whole[codes] = found.column("lang_count").to_numpy()
        # By bytes, which is the order of code points, so that the first of equal values comes first.
        order = np.argsort(values, kind="stable")
        values, count, whole = values[order], count[:, order], whole[order]
        share, usual = (scaled_shares(c, t, terms) if terms else c for c, t in ((count, total[:, None]), (whole, lang_total)))
        rows = []
        for k, name in enumerate(names):
            apart = difference(share, share[k]).sum(axis=1) if terms else np.zeros(len(names), "i8")
            rows += [(name, "pair", other, int(v)) for other, v in zip(names, apart) if other != name]
            telling = np.flatnonzero((count[k] > 0) & (share[k] > usual))
            value = difference(share[k][telling], usual[telling])
            first = np.argsort(-value, kind="stable")[:top_terms]
            rows += [(name, "term", values[t], int(v)) for t, v in zip(telling[first], value[first])]
        columns = list(zip(*rows)) or [[], [], [], []]
        lang = pa.array([groups.column("lang")[0].as_py()] * len(rows), pa.string())
        text = [pa.array(c, pa.string()) for c in columns[:3]]
        return pa.table([lang, *text, pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])

    left = sources.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    right = kept.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))
    partial = left.groupBy("lang", "bucket").cogroup(right.groupBy("lang", "bucket")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long"
    )
    # Terms lie in one bucket each; pairs add up over the buckets.
    summed = partial.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
