"""Correlations from merged blocks against NumPy."""

import random

import numpy as np
import pytest

from tractwise.operators.comoments import block_of, correlation_pairs, merged


def test_correlations_equal_numpy_at_a_large_offset(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(4000):
        x = rng.gauss(0, 1)
        rows.append((1e8 + x, None if rng.random() < 0.3 else 1e8 - x + rng.gauss(0, 2), rng.choice([None, 5, 6, 9]), 0.1, None))
    df = spark.createDataFrame(rows, "a double, b double, c int, same double, none double").repartition(9)
    names = df.columns
    found = {(r["a"], r["b"]): (r["n"], r["r"]) for r in correlation_pairs(df, [(p, q) for p in names for q in names]).collect()}
    values = {c: np.array([np.nan if r[i] is None else r[i] for r in rows], float) for i, c in enumerate(names)}
    for p in names:
        for q in names:
            both = ~np.isnan(values[p]) & ~np.isnan(values[q])
            n, r = found[p, q]
            assert n == both.sum() and found[q, p] == (n, r)
            if "same" in (p, q) or "none" in (p, q):
                assert r is None
            else:
                assert r == pytest.approx(np.corrcoef(values[p][both], values[q][both])[0, 1], abs=1e-7)
    hub = {r["b"]: r["r"] for r in correlation_pairs(df, [("b", c) for c in names]).collect()}
    assert hub == {c: pytest.approx(found["b", c][1]) if found["b", c][1] is not None else None for c in names}


def test_blocks_merge_in_any_order():
    rng = np.random.default_rng(2)
    x = rng.normal(1e6, 1, (60, 3))
    has = rng.random((60, 3)) < 0.7
    parts = [block_of(x[i:j], x[i:j], has[i:j], has[i:j]) for i, j in ((0, 1), (1, 30), (30, 30), (30, 60))]
    whole = block_of(x, x, has, has)
    for order in ((0, 1, 2, 3), (3, 1, 0, 2)):
        total = parts[order[0]]
        for i in order[1:]:
            total = merged(total, parts[i])
        assert np.allclose(total, whole, rtol=1e-9, atol=1e-6)


def test_an_empty_table_has_no_correlations(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert [tuple(r) for r in correlation_pairs(df, [("a", "b")]).collect()] == [("a", "b", 0, None)]
