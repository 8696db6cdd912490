"""Letters, marks and signs outside ASCII, where shortcuts could go wrong."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from starforge.llm import language_mixture, license_scan
from starforge.llm.vocabulary import WordIds

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_ids_equal_those_of_the_library():
    rng = random.Random(11)
    table, library = WordIds(FILE), Tokenizer.from_file(FILE)
    pieces = ["İ", "AK", "partİ", "ß", "é", "é", "ǅ", "ŉ", "ﬁ", "Σ", "ς", "日本", "̇", "½", "'s", "İ,", ".", ",", "!", " ", " ", " ", " ", "\x1d", "7", "-", "🙂", "‍"]
    texts = ["AK PARTİSİ, ANKARA", "PARTİ."] + ["".join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(4000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x370, 0x2100)])) for _ in range(12)) for _ in range(2000)]
    for text in texts:
        ids = [int.from_bytes(table.of_text(text, 2)[k : k + 4], "little") for k in range(0, len(table.of_text(text, 2)), 4)]
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2], text


@pytest.mark.parametrize("text", ["½ ²", "①", "12 ...", "_", "", None])
def test_signs_are_in_no_language(spark, text):
    labelled = spark.createDataFrame([("some words of a language", "aa"), ("autres mots", "bb")], "text string, lang string")
    assert language_mixture.learn_languages(labelled).mixture(text) == []


def test_each_creative_commons_license_has_its_label(spark):
    named = {"": "cc-by", "-ShareAlike": "cc-by-sa", "-NoDerivatives": "cc-by-nd", "-NonCommercial": "cc-by-nc"}
    named |= {"-NonCommercial-ShareAlike": "cc-by-nc-sa", "-NonCommercial-NoDerivatives": "cc-by-nc-nd"}
    long = [(f"Some text. This work is licensed under a Creative Commons Attribution{k} 4.0 International License. More text.", v) for k, v in named.items()]
    short = [(f"Licensed under {v.upper().replace('CC-', 'CC ')} 4.0.", v) for v in named.values()]
    rows = [(i, text) for i, (text, _) in enumerate(long + short)]
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: label for i, (_, label) in enumerate(long + short)}
