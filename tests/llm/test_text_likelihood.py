import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tractwise.llm import text_likelihood as tl
from tractwise.llm.gated_network import HIDDEN, GatedModel


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check_base(rows, texts, train):
    counts = Counter(t for i in train for t in tokens(texts[i]))
    total = sum(counts.values())
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_gradients_match_differences():
    model = GatedModel(11, seed=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(1)
    words, targets, h = rng.integers(0, 11, (5, 3)), rng.integers(0, 11, (5, 3)), rng.standard_normal((3, HIDDEN))
    grads, _, _ = model.gradients(words, targets, h)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        values = []
        for step in (1e-5, -2e-5):
            w[at] += step
            values.append(model.gradients(words, targets, h)[1])
        w[at] += 1e-5
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-4)


def test_scores_are_carried_probabilities():
    model = GatedModel(7, seed=2)
    one = [np.array([w]) for w in range(7)]
    assert (10 ** model.score(one)).sum() == pytest.approx(1, rel=1e-5)
    long = np.arange(100) % 7
    h, last, total = np.zeros((1, HIDDEN), np.float32), np.array([0]), 0.0
    for w in long:
        h, _ = model._step(last, h)
        last = np.array([w])
        total += model._predict(h, last)[0][0] / math.log(10)
    assert model.score([one[3], long, one[2]])[1] == pytest.approx(total, rel=1e-4)


def test_lanes_read_every_sequence_whole():
    sequences = [np.arange(n) + 100 * n for n in (1, 40, 3, 16, 17, 90, 2)]
    read = {i: [] for i in range(3)}
    for lanes, words, inside in GatedModel(7)._windows(sequences, 3):
        for row, i in enumerate(lanes):
            read[i] += words[1:, row][inside[:, row]].tolist()
    together = ["".join(f"{w}," for w in words) for words in read.values()]
    assert sum(map(len, read.values())) == sum(map(len, sequences))
    assert all(any("".join(f"{w}," for w in s) in lane for lane in together) for s in sequences)


def test_ends_of_long_texts_are_learned(spark):
    # Made-up texts: only their ends show that "d" follows "c".
    texts = ["a b " * 1100 + "c d " * 900] * 64 + ["c d " * 50]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    last = tl.text_likelihoods(frame, F.col("doc_id") < 64).where("doc_id = 64").first()
    assert last["score"] > 0.7 * last["base_score"]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(tl, "COMMON", 3)
    monkeypatch.setattr(tl, "VOCABULARY", 2)
    texts = {1: "A a a b B c", 2: None, 3: "", 4: "a b é É new d d", 5: "c d " * 3000, 6: " \t"}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, word string")
    rows = tl.text_likelihoods(frame, F.col("doc_id") < 4).collect()
    check_base(rows, texts, [1, 2, 3])
    assert len(rows) == 6 and all(r["score"] < 0 for r in rows)
    untrained = tl.text_likelihoods(frame, F.lit(False)).collect()
    assert {r["n_known"] for r in untrained} == {0} and all(math.isfinite(r["score"]) for r in untrained)
    assert tl.text_likelihoods(frame.limit(0), F.lit(True)).count() == 0


def test_network_predicts_held_out_texts_better_than_frequencies(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = tl.document_likelihoods(spark, data_dir("sf0.01")).collect()
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    check_base(rows, texts, texts.keys() - held)
    assert {r["doc_id"] for r in rows if r["held_out"]} == held
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_texts_are_numbered_once_and_whole(spark):
    texts = ["a b a", None, "a new " * 3000, "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = np.sort(tl.word_hashes("a b"))
    table = tl.WordTable(known, np.array([5, 3]), 10, 3)
    rows = {r["doc_id"]: r for r in tl._numbered_texts(docs, F.col("doc_id") < 3, table).collect()}
    read = {i: np.frombuffer(r["sequence"], table.dtype).tolist() for i, r in rows.items()}
    assert [len(read[i]) for i in range(4)] == [rows[i]["n_tokens"] for i in range(4)] == [4, 1, 6001, 2]
    assert read[0][0] == read[0][2] == read[2][0] == read[2][-3] and read[2][1] == 1 and read[1] == [0]
    assert len(rows[2]["tail"]) == 3000
    assert all(rows[i]["turn"] in range(tl.ROUNDS) for i in range(3)) and rows[3]["turn"] is None
