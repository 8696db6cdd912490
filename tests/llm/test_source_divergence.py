"""Wording of sources against counts by hand."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from starforge.llm import source_divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, count long, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(term: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


def by_hand(rows: list[tuple], least_docs: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = Counter(map(lowered, TERM.findall(text or "")))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(found.keys())
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for g, s in counts if g == lang]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        p = {s: share(counts[lang, s]) for s in sources}
        usual = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(difference(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-difference(p[s][t], usual[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:10]):
                result |= {(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(ranked)}
    return result


def test_equals_counts_by_hand(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ["Kal", "été", "mOr", "İx", "日本"] for b in ["", "a", "É", "zz", "\u0085"]]
    text = lambda k: rng.choice([" ", "-", "7", "\x00"]).join(rng.choices(words, range(1, 26), k=k))
    rows = [(text(rng.randrange(60)), rng.choice(["aa", "bb", None]), rng.choice(["x", "y", "ß", "", None])) for _ in range(200)]
    rows += [(None, "aa", "silent"), ("", "cc", "x"), ("1 2 3", "cc", "y"), (text(50_000), "aa", "x"), rows[0], rows[0]]
    table = spark.createDataFrame([(1, *r, 5, "clashing") for r in rows], SCHEMA).repartition(3)
    expected = by_hand(rows, 10)
    for cells, sliced, held in (1 << 20, 1 << 20, 400_000), (8, 1000, 20):
        monkeypatch.setattr(D, "BUCKET_CELLS", cells)
        monkeypatch.setattr(D, "SLICE_BYTES", sliced)
        monkeypatch.setattr(D, "HELD_TERMS", held)
        found = [tuple(r) for r in D.source_divergence(table).select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_empty_table_gives_nothing(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_counts_do_not_overflow():
    count, total, terms = 3 * 10**14, 9 * 10**14, 10**8
    assert D.scaled_shares(count, total, terms) == 1 + 10**9 * (count + 2) // (total + 2 * terms)
