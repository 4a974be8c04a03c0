import random

import numpy as np

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_decides(spark, tmp_path):
    # Made-up texts in one made-up language; some are copies, one holds the benchmark item.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(rng.randrange(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    item, boiler = line(12), line(9)
    body = line(120)
    texts = {0: body, 1: body, 2: body.replace(body.split()[60], "edited", 1), 3: f"{line(30)}\n{item}", 4: f"{boiler}\n{line(30)}",
             5: f"{line(30)}\n{boiler}", 6: None, 7: "123 ... 456", 8: line(3000), 9: line(1)}
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    after = {}
    for name, stage in cp.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        after[name] = docs.collect()
        assert name == "packing" or docs.columns == before.columns
    ids = lambda name: {r["doc_id"] for r in after[name]}
    assert ids("language_id") == set(texts) - {6, 7}
    assert {r["text"] for r in after["line_dedup"] if r["doc_id"] == 5} == {texts[5].split("\n")[0]}
    assert ids("near_duplicates") == {0, 3, 4, 5, 8, 9}
    assert ids("decontamination") == ids("packing") == {0, 4, 5, 8, 9}
    assert all(len(r["ids"]) == 4 * r["length"] and r["offset"] + r["length"] <= 2048 for r in after["packing"])
    assert np.frombuffer(after["packing"][0]["ids"], "<u4").max() < 50257
    assert cp.run(spark, str(tmp_path)).count() == len(after["packing"])
