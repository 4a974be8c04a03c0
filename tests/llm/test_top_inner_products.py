import math
import random

import pytest

from tractwise.llm import top_inner_products as t

SCHEMA = "vec_id long, vector array<float>, score string"


def brute_force(queries, rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(256, 64, 1024), (7, 3, 5)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, value in zip(("BLOCK_ROWS", "BLOCKS_PER_SLAB", "QUERIES_PER_GROUP"), sizes):
        monkeypatch.setattr(t, name, value)
    rng = random.Random(6)
    # Few distinct values, so that scores tie often; some rows repeat a vector.
    rows = [(i, [rng.choice([-1.5, -0.01, 0.0, 0.5, 2.0]) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[4][1]) for i in range(300, 330)]
    rows += [(400, None), (420, []), (440, [1.0, None]), (460, [float("nan")]), (480, [float("inf")]), (500, [1.0]), (None, [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = t.top_inner_products(frame.where("vec_id % 20 = 0"), frame, k=9)
    assert sorted(map(tuple, got.collect())) == brute_force([i for i, _ in rows if i is not None and i % 20 == 0], rows, 9)


def test_few_or_no_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0], None), (1, [3e7], None), (2, [-3e7], None)], SCHEMA)
    assert [r["vec_id"] for r in t.top_inner_products(frame.where("vec_id = 0"), frame).orderBy("rank").collect()] == [1, 2]
    assert t.top_inner_products(frame.limit(0), frame).count() == 0
    assert t.top_inner_products(frame, frame.limit(0)).count() == 0
