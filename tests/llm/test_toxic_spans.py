"""Toxic spans: probabilities against all labellings, and accuracy on texts kept from learning."""

import itertools
import random

import numpy as np
import pytest

from tractwise.llm.toxic_spans import ToxicField, labelled_texts, tag_toxic_spans

#: Texts and insults of these tests are made up.
PLAIN = [f"{a}{b}" for a in ("lor", "mip", "tas", "quen", "dév") for b in ("em", "um", "ola", "ient", "é", "ar")]
INSULTS = ["grobian", "grobiane", "schuft", "näppel"]


def made_text(rng, toxic):
    words = rng.choices(PLAIN, k=rng.randint(5, 80))
    for _ in range(rng.randint(1, 4) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(w.upper() if rng.random() < 0.1 else w for w in words) + "."


@pytest.fixture(scope="module")
def field():
    rng = random.Random(3)
    toxic = np.array([i % 4 == 0 for i in range(600)], np.int64)
    return ToxicField.fit([made_text(rng, t) for t in toxic], toxic)


def test_word_chances_equal_the_sum_over_all_labellings(field):
    rng = random.Random(5)
    plain, stay = field.weights[-2:]
    for _ in range(20):
        own = [rng.choice([None, rng.uniform(-3, 12)]) for _ in range(9)]
        own[rng.randrange(9)] = 4.0
        total, toxic = 0.0, np.zeros(9)
        for labels in itertools.product((0, 1), repeat=9):
            weight = np.exp(sum(plain + (x or 0) for x, y in zip(own, labels) if y) + stay * sum(a * b for a, b in zip(labels, labels[1:])))
            total += weight
            toxic += weight * np.array(labels)
        marked = [i for i, x in enumerate(own) if x is not None]
        odds = np.exp([own[i] + plain for i in marked])
        found = field.chances(odds, np.diff([-1, *marked, 9]) - 1)
        assert np.allclose(found, (toxic / total)[marked], atol=1e-9)


def test_texts_kept_from_learning_are_told_apart(field):
    rng = random.Random(8)
    labels = [i % 2 for i in range(300)]
    scores = [s for s, _ in field.tag([made_text(rng, y) for y in labels])]
    assert sum((s >= 0.5) == bool(y) for s, y in zip(scores, labels)) >= 295


def test_spans_are_the_insults_in_characters(field):
    text = "Dévé lorem — mipum NÄPPEL schuft, tasar\tİ grobian!"
    (_, spans), = field.tag([text])
    assert [text[s["start"] : s["end"]] for s in spans] == ["NÄPPEL schuft", "grobian"]


def test_odd_rows_each_give_a_row(spark, field):
    rows = [(1, None), (2, ""), (3, "123 \n ..."), (None, "schuft"), (4, "schuft"), (4, "schuft"), (5, "lorem " * 200_000 + "schuft schuft")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    found = {(r["doc_id"], len(r["spans"])) for r in tag_toxic_spans(docs, field).collect()}
    assert found == {(1, 0), (2, 0), (3, 0), (None, 1), (4, 1), (5, 1)}
    assert tag_toxic_spans(docs, field).count() == len(rows)
    assert tag_toxic_spans(docs.limit(0), field).collect() == []


def test_labels_may_be_missing_repeated_or_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, None), (None, "x"), (2, "c d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 0, 1), (2, 1, None), (2, 1, 1), (3, 1, 1), (None, 1, 1), (9, 0, 0)], "doc_id long, toxic int, quality int")
    texts, toxic = labelled_texts(docs, labels)
    assert (texts, toxic.tolist()) == (["a b", "c d"], [0, 1])
    texts, toxic = labelled_texts(docs, labels.where("toxic = 1"))
    assert [s for s, _ in ToxicField.fit(texts, toxic).tag(["c d", None])] == [0.0, 0.0]
    texts, toxic = labelled_texts(docs, labels.limit(0))
    assert ToxicField.fit(texts, toxic).tag([""]) == [(0.0, [])]
