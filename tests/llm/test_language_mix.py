import random

import numpy as np

from tests.conftest import data_dir
from tractwise.llm import language_mix as lm

SCHEMA = "doc_id long, text string, lang string, score string"
#: Made-up languages: each joins its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "und", "er"], "cc": ["ção", "é", "nh", "os"]}


def made_up(lang, words, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_shares_of_mixed_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(lang, 60, rng), lang, None) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(900, None, "aa", None), (901, "stray", None, None)]
    model = lm.LanguageModel.fit(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    for lang in model.languages:
        assert model.proportions(made_up(lang, 40, rng)) == {lang: 1.0}
    mixed = model.proportions(made_up("aa", 300, rng) + " " + made_up("bb", 100, rng))
    assert set(mixed) == {"aa", "bb"} and abs(sum(mixed.values()) - 1) < 1e-9 and 0.6 < mixed["aa"] < 0.85

    odd = [(1, None, "aa", "x"), (2, "", None, "x"), (3, "12 34 !", None, "x"), (4, "lo" * 900_000, None, "x"), (5, "漢字", None, "x")]
    found = lm.identify_languages(spark.createDataFrame(odd + odd[3:4], SCHEMA), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in found.collect()]
    assert got[:4] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "aa", 1.0)] and got[5] == got[3]
    assert got[4][1] in model.languages
    nothing = lm.LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    assert {r["lang_pred"] for r in lm.identify_languages(spark.createDataFrame(odd, SCHEMA), nothing).collect()} == {"und"}


def test_trigrams_of_long_texts_are_counted_across_chunks(monkeypatch):
    text = "Abc déf, ghi!  " * 50
    whole = lm.trigram_counts(text)
    monkeypatch.setattr(lm, "CHUNK_BYTES", 7)
    assert np.array_equal(lm.trigram_counts(text), whole) and whole.sum() > 300


def test_held_out_accuracy(spark):
    found = lm.document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(docs, "doc_id").where("held_out and lang is not null and length(text) > 20").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    assert len(rows) > 150 and right >= 0.97 * len(rows)
