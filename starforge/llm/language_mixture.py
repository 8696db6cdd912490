"""Languages of a text as a mixture, fitted by expectation-maximisation.

Every learned language is a distribution over hashed three-byte sequences of lower-cased letters.
A text is taken as drawn from several of them in unknown proportions. Expectation-maximisation
finds the proportions; a language stays in the set only if it raises the log-likelihood by more
than its penalty of half the logarithm of the text's length.

These proportions say which learned language fits best, not whether any does. For that a text can be
explained once more with a background that gives every sequence the same likelihood: noise and
languages never learned from fall to the background.

Nulls and odd rows: a text that is null or has no letter is ``und`` with score 0; so are all texts
if no row has a language to learn from; rows without a language aren't learned from but are
predicted; repeated rows count as often as they occur; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

GRAM_BUCKETS = 1 << 16
# Proportions have settled when none moves by more than this in a round.
SETTLED = 1e-4
SMOOTHING = 0.5
UNKNOWN = "und"

# Bytes as the model sees them: letters in lower case, other ASCII as a space.
SEEN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], "u4")


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of a whole text's three-byte sequences."""
    seen = SEEN[np.frombuffer(b" " + (text or "").encode() + b" ", "u1")]
    grams = (seen[:-2] << 16) + (seen[1:-1] << 8) + seen[2:]
    grams = grams[grams != 0x202020]
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(16), minlength=GRAM_BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets].astype("f8")


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[bucket, language]``."""

    languages: list[str]
    likelihood: np.ndarray

    def proportions(self, likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """The mixture of the given columns that best explains the counts, and its log-likelihood."""
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        total = counts.sum()
        moved = 1.0
        while moved > SETTLED:
            before, share = share, share * (likelihood.T @ (counts / (likelihood @ share))) / total
            moved = np.abs(share - before).max()
        return share, float(counts @ np.log(likelihood @ share))

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The text's languages and their shares, largest first; nothing without letters."""
        if not text or not self.languages or not has_letter(text):
            return []
        buckets, counts = gram_counts(text)
        likelihood = self.likelihood[buckets]
        share, most = self.proportions(likelihood, counts)
        order, penalty = np.argsort(-share, kind="stable"), 0.5 * np.log(max(2.0, counts.sum()))
        chosen, shares = order[:1], np.ones(1)
        best = float(counts @ np.log(likelihood[:, order[0]])) - penalty
        for k in range(2, len(order) + 1):
            if most - k * penalty <= best:  # not even all languages together explain enough more
                break
            wider, fit = self.proportions(likelihood[:, order[:k]], counts)
            if fit - k * penalty <= best:
                break
            chosen, shares, best = order[:k], wider, fit - k * penalty
        return sorted(((self.languages[i], float(min(1.0, s))) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))

    def known_share(self, text: str | None) -> float:
        """The share of the text that the learned languages explain better than the background does."""
        if not text or not self.languages or not has_letter(text):
            return 0.0
        buckets, counts = gram_counts(text)
        background = np.full((len(buckets), 1), 1 / GRAM_BUCKETS)
        shares, _ = self.proportions(np.hstack([self.likelihood[buckets], background]), counts)
        return float(shares[:-1].sum())


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the sequences of every labelled text; a table of languages by buckets reaches the caller."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                buckets, counts = gram_counts(words)
                totals.setdefault(language, np.zeros(GRAM_BUCKETS, "i8"))[buckets] += counts.astype("i8")
        for language, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "bucket", "n"])

    labelled = documents.where(F.col(lang).isNotNull()).select(F.col(text).cast("string"), F.col(lang).cast("string"))
    counts = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((GRAM_BUCKETS, len(languages)), SMOOTHING)
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[own["bucket"], k] += own["n"]
    return LanguageModel(languages, table / table.sum(axis=0, keepdims=True) if languages else table)


def detect_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and ``languages`` (the whole set)."""
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "languages")]
    schema = documents.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("languages", ArrayType(StringType()))

    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.mixture(words) for words in batch.column(text).to_pylist()]
            columns = [
                pa.array([m[0][0] if m else UNKNOWN for m in found], pa.string()),
                pa.array([m[0][1] if m else 0.0 for m in found], pa.float64()),
                pa.array([[name for name, _ in m] for m in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, [*kept, "lang_pred", "score", "languages"])

    return documents.select(*kept).mapInArrow(detect, schema)


def known_texts(documents: DataFrame, model: LanguageModel, least: float, least_main: float = 0.0, text: str = "text") -> DataFrame:
    """The documents of which the learned languages explain at least the share ``least``.

    The main language must make up at least ``least_main`` of what they explain. Columns stay as they are.
    """

    def known(words: str | None) -> bool:
        return model.known_share(words) >= least and model.mixture(words)[0][1] >= least_main

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(words) for words in batch.column(text).to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
