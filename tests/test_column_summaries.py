"""Column summaries against NumPy, whatever the number of passes."""

import math
import random

import numpy as np
import pytest

from tractwise.operators.column_summaries import from_sortable, sortable, summarise_columns

PROBS = {"q25": 0.25, "q50": 0.5, "q90": 0.9}


def test_numbers_sort_like_their_doubles():
    x = np.array([-np.inf, -1e300, -2.5, -5e-324, -0.0, 0.0, 5e-324, 1.0, 1.0000000000000002, 7e11, np.inf, np.nan])
    found = sortable(x)
    assert (np.diff(found.astype(object)) >= 0).all() and found[4] == found[5]
    assert all(from_sortable(int(n)) == v or math.isnan(v) for n, v in zip(found, x))


@pytest.mark.parametrize("small_run", [0, 10, 1_000_000])
def test_summaries_equal_numpy(spark, small_run):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, 1e8 + rng.random(), rng.gauss(0, 3), 2.0]), rng.choice([None, 7, 7, rng.randint(-50, 50)]), None)
        for _ in range(3000)
    ]
    df = spark.createDataFrame(rows + [("c", None, 4, None)], "g string, x double, y int, z double").repartition(7)
    found = {(r["g"], r["column_name"]): r for r in summarise_columns(df, ["x", "y", "z"], PROBS, ["g"], small_run)}
    assert len(found) == 12
    for (group, column), r in found.items():
        own = np.array([row["xyz".index(column) + 1] for row in [*rows, ("c", None, 4, None)] if row[0] == group], object)
        own = np.array([v for v in own if v is not None], float)
        assert r["n"] == len(own)
        if not len(own):
            assert r["mean"] is r["std"] is r["min"] is r["q50"] is None
            continue
        assert (r["min"], r["max"]) == (own.min(), own.max())
        assert r["mean"] == pytest.approx(own.mean(), rel=1e-12)
        assert r["std"] is None if len(own) == 1 else r["std"] == pytest.approx(own.std(ddof=1), rel=1e-9)
        for name, p in PROBS.items():
            assert r[name] == pytest.approx(np.quantile(own, p), rel=1e-12)


def test_infinite_values_and_empty_tables(spark):
    df = spark.createDataFrame([(math.inf,), (1.0,), (2.0,), (-math.inf,), (3.0,)], "x double")
    (r,) = summarise_columns(df, ["x"], {"low": 0.0, "q50": 0.5, "high": 1.0})
    assert (r["low"], r["q50"], r["high"], r["max"]) == (-math.inf, 2.0, math.inf, math.inf)
    (r,) = summarise_columns(df.limit(0), ["x"], PROBS)
    assert (r["n"], r["q50"]) == (0, None)


def test_many_groups_are_left_to_the_stacked_way(spark):
    assert summarise_columns(spark.range(1001), ["id"], PROBS, ["id"]) is None
