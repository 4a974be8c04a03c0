import random

import numpy as np
import pytest

from tractwise.llm import similar_sets as ss
from tractwise.llm.components import connected_components
from tractwise.sources.stored import ScratchTables

SCHEMA = "doc_id long, text string, set_id string, key string"


def brute_force(docs):
    sets = {}
    for i, text in docs:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
        w = [x for x in w.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k : k + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return words


@pytest.mark.parametrize("boundary", [None, 12])
def test_equals_brute_force(spark, monkeypatch, boundary):
    if boundary:
        monkeypatch.setattr(ss, "pair_boundary", lambda counts: boundary)
        monkeypatch.setattr(ss, "LIST_ROWS", 5)
    # Made-up texts: families of copies with more and more edits, a passage that many share, short texts.
    rng = random.Random(7)
    passage = [f"p{k}" for k in range(40)]
    docs = [None, "", " \n", "One two", "one  TWO", "one two three four five", "one two three four six", "é x", "É x"]
    for family in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([8, 15, 40, 150]))]
        docs += [" ".join(edited(base, e, rng)) for e in (0, 0, 1, 1, 2, 3, 4, 6, 9)]
        docs.append(" ".join(base[: len(base) // 2] + passage + base[len(base) // 2 :]))
    docs += [" ".join([*passage, f"tail{k}", "end"]) for k in range(30)]
    rows = list(enumerate(docs))
    rng.shuffle(rows)
    got = ss.similar_documents(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(5, "a b c d e f", None, None)] * 2 + [(3, "A b c d e f", None, None)], SCHEMA)
    assert sorted(tuple(r) for r in ss.similar_documents(frame).collect()) == [(3, 2, 3), (5, 2, 3), (5, 2, 3)]
    assert ss.similar_documents(frame.limit(0)).count() == 0


def test_pairs_are_enumerated_where_lists_are_long():
    even = np.full(1000, 3)
    assert ss.pair_boundary(even) == 4 and ss.pair_boundary(np.zeros(4)) == 0
    assert ss.pair_boundary(np.concatenate([np.zeros(900), np.full(100, 60)])) > 100


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 90)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), ScratchTables()).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(41)} | {100: 90, 95: 90, 90: 90}


def test_a_row_without_id_takes_no_links_from_its_text(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words, "x1"]), " ".join([*words, "x1", "x2"])]
    rows = [(7, texts[0]), (8, texts[1]), (9, texts[2]), (None, texts[1]), (None, "a text that no other row has at all")]
    found = ss.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (8, 7), (9, 7)]
