"""Stored segment models and the k-means fits behind them."""

import numpy as np
import pytest
from tractwise.plans import customers
from tractwise.plans.pipelines import parcel_location_elbow_curve


def points_in_groups(n=900, seed=3):
    rng = np.random.default_rng(seed)
    return np.round(rng.normal(0, 1, (n, 2)) + rng.integers(0, 4, (n, 1)) * np.array([4.0, -3.0]), 1)


def test_new_customers_fall_into_the_nearest_segment(spark, sf001):
    path = customers.train_segments(spark, sf001)
    known = customers.customer_segments(spark, sf001, path).collect()
    new = customers.new_customer_segments(spark, sf001, path).collect()
    complete = customers.clean_customers(customers._raw(spark, sf001)).select("customer_id").collect()
    assert sorted(r["customer_id"] for r in [*known, *new]) == sorted(r["customer_id"] for r in complete)
    assert {r["split"] for r in new} == {"validate", "test"}

    columns = ["age", "annual_income", "spending_score", "gender_female", "gender_male"]
    x = np.array([[r[c] for c in columns] for r in known], float)
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    mean[3:], deviation[3:] = 0, 1
    labels = np.array([r["cluster"] for r in known])
    centers = np.array([((x - mean) / deviation)[labels == j].mean(axis=0) for j in range(4)])
    rows = customers.with_gender_indicators(customers.clean_customers(customers._raw(spark, sf001))).collect()
    values = {r["customer_id"]: (np.array([r[c] for c in columns], float) - mean) / deviation for r in rows}
    for r in new:
        distance = ((values[r["customer_id"]] - centers) ** 2).sum(axis=1)
        assert distance[r["cluster"]] <= distance.min() + 1e-9


def test_location_elbow_curve_starts_at_the_total_variance(spark, sf0001):
    curve = {r["k"]: r["inertia"] for r in parcel_location_elbow_curve(spark, sf0001, restarts=2).collect()}
    n = spark.read.parquet(f"{sf0001}/properties.parquet").na.drop(subset=["latitude", "longitude"]).count()
    assert curve[1] == pytest.approx(2 * n)
    assert all(0 <= v <= curve[1] for v in curve.values()) and sorted(curve) == list(range(1, 12))
