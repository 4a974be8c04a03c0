"""Unit checks of generic operators on small made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from tractwise.functions.arith import ieee_divide
from tractwise.functions.labels import bin_index, bin_label
from tractwise.operators.clean import cap_infinite, fill_constant, half_even
from tractwise.operators.distributions import histogram
from tractwise.operators.features import one_hot
from tractwise.operators.outliers import upper_outlier_columns
from tractwise.operators.quantiles import exact_quantiles
from tractwise.operators.ranking import declared_codes, dense_codes, encode_column
from tractwise.operators.relational import duplicate_rows, exclude_rows, filter_date_range, head_rows, sort_rows


def test_quartiles_and_fence(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert (q["q1"], q["m"], q["q3"]) == (1.75, 2.5, 4.75)
    out = [r["x_outliers"] for r in upper_outlier_columns(df, ["x"], 1.5).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert out == [0.0, 0.0, 0.0, 0.75, None]


def test_cap_infinite_and_division(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 0.0), (None, 1.0), (0.0, 0.0), (-1.0, 0.0)], "a double, b double")
    ratio = df.select(ieee_divide(F.col("a"), F.col("b")).alias("r"))
    assert [r.r for r in ratio.collect()] == [1.0, 2.0, float("inf"), None, None, float("-inf")]
    capped = [r.r for r in cap_infinite(ratio, ["r"]).collect()]
    assert capped == [1.0, 2.0, 2.0, None, None, float("-inf")]


def test_bins_and_codes(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (9.0,), (10.0,), (None,)], "x double")
    got = df.select(bin_index(F.col("x"), [0, 3, 9]).alias("i"), bin_label(F.col("x"), [0, 3, 9]).alias("l")).collect()
    assert [(r.i, r.l) for r in got] == [(None, None), (0, "(0, 3]"), (1, "(3, 9]"), (None, None), (None, None)]
    nums = spark.createDataFrame([(2,), (10,), (None,)], "v int")
    coded = encode_column(nums, "v", dense_codes(nums, "v"), name="c").orderBy(F.col("v").asc_nulls_last()).collect()
    assert [r.c for r in coded] == [0, 1, -1]
    levels = spark.createDataFrame([("Lunch",), ("Dinner",), ("Brunch",), (None,)], "t string")
    assert [r.c for r in levels.select(declared_codes(F.col("t"), ["Lunch", "Dinner"]).alias("c")).collect()] == [0, 1, -1, -1]


def test_duplicates_and_exclusion(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "x int")
    assert sorted(duplicate_rows(df).collect(), key=lambda r: (r.x is None, r.x)) == [(1,), (1,), (None,)]
    keyed = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    bad = spark.createDataFrame([(2,)], "k int")
    assert [r.k for r in exclude_rows(keyed, bad, ["k"]).orderBy("k").collect()] == [1, 3]


def test_sort_head_and_date_range(spark):
    df = spark.createDataFrame(
        [(1, None, datetime.date(2016, 12, 31)), (2, 5.0, datetime.date(2017, 1, 1)), (3, 1.0, datetime.date(2017, 12, 31)), (4, 1.0, datetime.date(2018, 1, 1))],
        "k int, v double, d date",
    )
    assert [r.k for r in sort_rows(df, "v", ["k"]).collect()] == [3, 4, 2, 1]
    assert [r.k for r in head_rows(df, ["k"], 2).collect()] == [1, 2]
    assert sorted(r.k for r in filter_date_range(df, "d", "2017-01-01", "2017-12-31").collect()) == [2, 3]


def test_one_hot_and_fill(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    out = one_hot(df, "c").orderBy(F.col("c").asc_nulls_last()).collect()
    assert [(r.c_a, r.c_b) for r in out] == [(1, 0), (0, 1), (0, 0)]
    assert [r.f for r in df.select(fill_constant(F.col("c"), "None").alias("f")).collect()] == ["a", "b", "None"]
    assert half_even(2.5) == 2 and half_even(3.5) == 4


def test_grouped_histogram_zero_fills_every_group(spark):
    df = spark.createDataFrame([("g1", 1.0), ("g1", 2.0), ("g2", 10.0), (None, 5.0), ("g3", None)], "g string, x double")
    rows = histogram(df, ["x"], bins=3, by=["g"]).collect()
    assert len(rows) == 4 * 3
    assert sum(r.n for r in rows) == 4
    assert {r.g for r in rows} == {"g1", "g2", "g3", None}


def test_per_split_caps_and_codes(spark):
    from tractwise.operators.ranking import codes_per_group

    inf = float("inf")
    df = spark.createDataFrame(
        [("train", 1.0, "b"), ("train", inf, "a"), ("test", 5.0, "c"), ("test", inf, "b"), ("test", None, None)],
        "split string, r double, cat string",
    )
    capped = {(row.split, row.cat): row.r for row in cap_infinite(df, ["r"], by=["split"]).collect()}
    assert capped[("train", "a")] == 1.0 and capped[("test", "b")] == 5.0 and capped[("test", None)] is None
    coded = {(row.split, row.r): row.cat for row in codes_per_group(df, "cat", ["split"]).collect()}
    assert coded[("train", 1.0)] == 1 and coded[("train", inf)] == 0
    assert coded[("test", 5.0)] == 1 and coded[("test", inf)] == 0 and coded[("test", None)] == -1
