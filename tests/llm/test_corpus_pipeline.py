"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_noise_and_unlearned_languages_go(spark):
    # All texts are made up for the test: syllables of two invented languages, random letters, and a third language.
    rng = random.Random(5)
    parts = {"aa": ["kal", "mor", "tin", "sel"], "bb": ["ösch", "ung", "brü", "hei"], "cc": ["wzy", "prz", "ścią", "dźw"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40))
    clean = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(200, text("aa"), None), (201, text("aa") + " " + text("bb"), None)]
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=n)) for n in (40, 300, 3000)]
    strange = [(300 + i, t, None) for i, t in enumerate([*noise, text("cc"), "все люди рождаются свободными и равными", None, "12 ..."])]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(clean + strange, SCHEMA), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in clean]


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"word{rng.randrange(10_000)}" for _ in range(60))
    repeated, unnamed, mixed, alone, other = (text() for _ in range(5))
    rows = [(7, repeated), (7, repeated), (7, repeated + " more"), (None, unnamed), (None, unnamed), (None, mixed), (4, mixed), (3, mixed), (None, alone), (7, other)]
    table = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.one_of_near_duplicates(spark, table, "").collect()
    found = sorted((r["doc_id"] or 0, r["text"].removesuffix(" more")) for r in kept)
    assert found == sorted([(7, repeated), (0, unnamed), (3, mixed), (0, alone), (7, other)])


def test_all_stages_on_odd_and_on_no_rows(spark):
    # Made-up texts; the columns "score" and "_row" could clash with names that a stage works with.
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["kalmor", "tinsel", "moral", "lintel"]) + rng.choice(["", "s", "ka"]) for _ in range(n))
    rows = [(i, text(30), "aa", 0.5, "x") for i in range(60)] + [(None, text(20), None, None, None), (3, None, "aa", 1.0, "y"), (4, "", "aa", 1.0, "y"), (5, text(20_000), "aa", 1.0, "y")]
    schema = f"{SCHEMA}, score double, _row string"
    for some in rows, []:
        docs = table = spark.createDataFrame(some, schema)
        for name, apply in corpus_pipeline.STAGES[:-1]:
            docs = apply(spark, docs, "")
            assert docs.schema.simpleString() == table.schema.simpleString(), name
        kept = docs.collect()
        assert {(r.score, r._row) for r in kept} <= {(r[3], r[4]) for r in some}
        assert len(kept) == max(0, len(some) - 2)
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        assert len({(p.doc_id, p.doc_tokens) for p in pieces}) <= len(kept) and bool(pieces) == bool(kept)


def test_without_labelled_texts_all_stay(spark):
    table = spark.createDataFrame([(i, f"some text {i}", None) for i in range(5)], SCHEMA)
    assert corpus_pipeline.known_language(spark, table, "").count() == 5
