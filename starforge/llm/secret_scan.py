"""Secrets in texts: fixed patterns, and credential formats learned as probabilistic automata.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. What
they find serves as labelled credentials: their shapes (which class each character belongs to)
form a prefix tree with counts, whose states are merged where their continuations are statistically
compatible. The resulting automaton gives the likelihood of a format. Every other unbroken word that
holds letters and digits is then scored against the automata and reported as ``format`` if it
fits a learned format far better than ordinary text does. What stands behind an equals sign is scored
without the name before it. A word with dots is scored as a whole and, if that doesn't fit, part by part.
No word shorter than all learned credentials of a kind fits their format.

The automata are learned from at most ``LEARNED_SHAPES`` distinct shapes per kind and ``LEARNED_LENGTH`` characters each, those with the
least hashes, weighted by how often they occur in all texts. Secrets themselves are never stored: only positions and shapes are.

Nulls and odd rows: a null or empty text has no secrets; repeated rows and ids each keep a row of
their own; an empty table gives an empty result; without any labelled credential only the patterns
apply.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import run_folder, stage

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "format")
LEAST_ASSIGNED = 8

# Other words that may be credentials: unbroken, with letters and digits. An equals sign ends a name,
# and belongs to the word only as padding at its end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_@.-])[A-Za-z0-9+/_.-]{%d,}(?<!\.)(?:={1,2}(?![A-Za-z0-9+/_=.-]))?(?![A-Za-z0-9+/_@-])" % LEAST_ASSIGNED)
PART = re.compile(r"[^.]+")

LEARNED_SHAPES = 2000
LEARNED_LENGTH = 1024
MERGE_CONFIDENCE = 0.05
LEAST_GAIN = 1.0  # nats per character by which a format must beat ordinary words

# Classes of characters in a shape: digits, a-f, g-z, A-F, G-Z, dots and other signs.
SHAPE = str.maketrans(
    {c: k for k, chars in {"9": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "F": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ", "-": "+/_=-", ".": "."}.items() for c in chars}
)
# Log-probability of each class in ordinary words, per character of the class in question.
ORDINARY = {"9": math.log(0.01), "f": math.log(0.30), "z": math.log(0.62), "F": math.log(0.02), "Z": math.log(0.04), "-": math.log(0.01), ".": math.log(0.01)}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of what the fixed patterns find, leftmost first."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton learned by merging compatible states of a prefix tree."""

    def __init__(self, shapes: dict[str, int]) -> None:
        self.least = min(map(len, shapes))
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]  # of each continuation, "" for the end
        for shape, n in sorted(shapes.items()):
            state = 0
            for c in shape:
                self.count[state][c] = self.count[state].get(c, 0) + n
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][""] = self.count[state].get("", 0) + n
        self._merge_states()

    def _differ(self, a: int, b: int) -> bool:
        """Hoeffding's test on every continuation of both states, followed through the tree of ``b``."""
        todo = [(a, b)]
        while todo:
            p, q = todo.pop()
            n, m = sum(self.count[p].values()), sum(self.count[q].values())
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_CONFIDENCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[p].get(c, 0) / n - self.count[q].get(c, 0) / m) > bound for c in self.count[p].keys() | self.count[q].keys()):
                return True
            todo += [(self.next[p][c], self.next[q][c]) for c in self.next[p].keys() & self.next[q].keys()]
        return False

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            p, q = todo.pop()
            for c, n in self.count[q].items():
                self.count[p][c] = self.count[p].get(c, 0) + n
            for c, state in self.next[q].items():
                if c in self.next[p]:
                    todo.append((self.next[p][c], state))
                else:
                    self.next[p][c] = state

    def _merge_states(self) -> None:
        """Settle states in order of their distance from the start; a state joins the first settled one it resembles."""
        settled, k = [0], 0
        known = {0}
        while k < len(settled):
            state = settled[k]
            for c in sorted(self.next[state]):
                child = self.next[state][c]
                if child in known:
                    continue
                like = next((s for s in settled if not self._differ(s, child)), None)
                if like is None:
                    settled.append(child)
                    known.add(child)
                else:
                    self.next[state][c] = like
                    self._fold(like, child)
                    k = -1  # folding may have given earlier states new continuations
                    break
            k += 1
        self.settled = settled

    def gain(self, shape: str) -> float:
        """Mean log-likelihood per character above that of ordinary words; minus infinity if impossible."""
        if len(shape) < self.least:
            return -math.inf
        state, total = 0, 0.0
        for c in [*shape, ""]:
            n = self.count[state].get(c, 0)
            if not n:
                return -math.inf
            total += math.log(n / sum(self.count[state].values())) - ORDINARY.get(c, 0.0)
            state = self.next[state].get(c, state)
        return total / len(shape)


def credential(text: str, start: int, kind: int, end: int) -> str:
    """The secret itself within a finding: for an assignment, what is assigned."""
    return ASSIGN.match(text, start, end).group(1) if kind == 0 else text[start:end]


def scan_text(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind number, end, shape)`` of base findings and of other candidates."""
    found = base_spans(text)
    # Sorted by start, with the farthest end so far, so that one search tells whether a span is free.
    starts = sorted(a for a, _, _ in found)
    reach = list(accumulate((b for _, _, b in sorted(found)), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or reach[before - 1] <= start

    for m in CANDIDATE.finditer(text):
        # Where a pattern has found one part of a dotted word, the other parts are left to score.
        spans = [m.span()] if free(*m.span()) else [p.span() for p in PART.finditer(text, *m.span()) if free(*p.span())]
        for start, end in spans:
            word = text[start:end]
            if any(map(str.isdigit, word)) and any(map(str.isalpha, word)):
                found.append((start, 3, end))
    return sorted((a, k, b, credential(text, a, k, b).translate(SHAPE)) for a, k, b in found)


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the findings and candidates of every whole text."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("shape", pa.string())]))
    names = ("start", "kind", "end", "shape")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in scan_text(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, spans_type)], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(find, "doc_id long, spans array<struct<start:int,kind:int,end:int,shape:string>>")


def learn_formats(scanned: DataFrame) -> list[Automaton]:
    """One automaton per kind of labelled credential that occurs."""
    labelled = scanned.select(F.explode("spans").alias("s")).select("s.kind", "s.shape").where((F.col("kind") < 3) & (F.length("shape") <= LEARNED_LENGTH))
    shapes = labelled.groupBy("kind", "shape").agg(F.count(F.lit(1)).alias("n"))
    automata = []
    for kind in range(3):
        sample = shapes.where(F.col("kind") == kind).orderBy(F.xxhash64("shape"), "shape").limit(LEARNED_SHAPES).collect()
        if sample:
            automata.append(Automaton({r["shape"]: r["n"] for r in sample}))
    return automata


def fitting_parts(start: int, shape: str, automata: list[Automaton]) -> list[tuple[int, int]]:
    """``(start, end)`` of the word itself if it fits a learned format, else of its fitting parts between dots."""
    fits = lambda part: any(a.gain(part) >= LEAST_GAIN for a in automata)
    if fits(shape):
        return [(start, start + len(shape))]
    return [(start + m.start(), start + m.end()) for m in PART.finditer(shape) if m.group() != shape and fits(m.group())]


def secret_spans(spans: Iterable[dict], automata: list[Automaton]) -> list[tuple[int, int, int]]:
    """Base findings, and the candidates that fit a learned format."""
    found = []
    for s in spans:
        if s["kind"] < 3:
            found.append((s["start"], s["kind"], s["end"]))
        else:
            found += [(a, 3, b) for a, b in fitting_parts(s["start"], s["shape"], automata)]
    return found


def listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document the number of findings by kind, a digest of the base ones, and all spans.

    Spans count code points, end exclusive, ordered by start, then by kind.
    """
    scanned = stage(scan(documents), f"{run_folder(documents.sparkSession, 'secrets')}/scanned")
    automata = learn_formats(scanned)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(s, automata) for s in batch.column("spans").to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in f) for f in found], pa.int64()) for kind in range(4)]
            base = [hashlib.sha256(listed(s for s in f if s[1] < 3).encode()).hexdigest() for f in found]
            columns = [batch.column("doc_id"), *counts, pa.array(base, pa.string()), pa.array([listed(f) for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "n_format", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_format long, base_sha256 string, spans string"
    return scanned.mapInArrow(report, schema)


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; other columns stay."""
    automata = learn_formats(stage(scan(documents), f"{run_folder(documents.sparkSession, 'redaction')}/scanned"))

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if not text:
                return text
            # A shape is as long as its secret, which ends the finding: the name before it stays.
            found = (dict(start=b - len(s), kind=k, end=b, shape=s) for _, k, b, s in scan_text(text))
            spans = sorted(secret_spans(found, automata))
            parts, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join(parts) + text[at:]

        return texts.map(clean)

    return documents.withColumn("text", redact(F.col("text")))
