import hashlib
import random
import re

import pytest

from tractwise.llm import decontamination as d

SCHEMA = "doc_id long, text string, items string"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, size):
    out = {}
    for doc_id, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for i in range(max(1, len(v) - size + 1)) if v else ():
                window = v[i : i + size]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(found), digest, bool(hit))
    return out


@pytest.mark.parametrize("windows_per_pass", [50_000, 5])
def test_equals_brute_force(spark, tmp_path, monkeypatch, windows_per_pass):
    # Made-up words over a tiny alphabet, so that windows overlap, repeat and nearly match.
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(1, some(6)), (10, some(5)), (2, "A b"), (3, None), (4, "?!"), (5, some(4)), (1, some(4))]
    docs = [(i, some(rng.randrange(0, 60)), "x") for i in range(80)] + [(80, None, "x"), (81, "", "x"), (82, "É a b", "x")]
    got = d.benchmark_passages(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), 4, windows_per_pass
    ).collect()
    want = brute_force(docs, items, 4)
    texts = {i: t for i, t, _ in docs}
    for r in got:
        n_hit = sum(h["end"] - h["first"] for h in r["hits"])
        digest = hashlib.sha256(",".join(r["items"]).encode()).hexdigest()
        assert (r["n_words"], n_hit, len(r["items"]), digest, n_hit > 0) == want[r["doc_id"]]
        for h, s in zip(r["hits"], r["spans"], strict=True):
            assert words(texts[r["doc_id"]][s["first"] : s["end"]]) == words(texts[r["doc_id"]])[h["first"] : h["end"]]
    assert len(got) == len(docs) and any(w[4] for w in want.values()) and not all(w[4] for w in want.values())


def test_filter_keeps_clean_documents_and_survives_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Intro. {item.upper()}!", None), (2, "one two three", None), (3, None, None), (4, item[4:], None)]
    frame, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = d.without_benchmark_passages(frame, items)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {2, 3}
    assert d.without_benchmark_passages(frame, items.limit(0)).count() == 4
    assert d.benchmark_passages(frame.limit(0), items).count() == 0
