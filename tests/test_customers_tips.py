import pytest
from pyspark.sql import functions as F
from tractwise.plans import customers


def _check_fixed_point(points, features, labels):
    import numpy as np

    x = np.array(points, dtype=float)
    lab = np.array(labels)
    means = np.array([x[lab == j].mean(axis=0) for j in sorted(set(labels))])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert (own <= d.min(axis=1) + 1e-9).all()
    return means


def test_customer_segments_laws(spark, sf001):
    seg = customers.customer_segments(spark, sf001)
    rows = seg.collect()
    assert {r["cluster"] for r in rows} == {0, 1, 2, 3}
    import numpy as np

    data = np.array([[r["age"], r["annual_income"], r["spending_score"], r["gender_female"], r["gender_male"]] for r in rows], dtype=float)
    z = data.copy()
    z[:, :3] = (data[:, :3] - data[:, :3].mean(axis=0)) / data[:, :3].std(axis=0)
    means = _check_fixed_point(z, None, [r["cluster"] for r in rows])
    assert list(means[:, 0]) == sorted(means[:, 0])
    assert len(rows) == len({r["customer_id"] for r in rows})


def test_elbow_curve_k1_closed_form_and_monotone_start(spark, sf001):
    curve = {r["k"]: r["inertia"] for r in customers.customer_elbow_curve(spark, sf001, restarts=1).collect()}
    assert sorted(curve) == list(range(1, 12))
    assert all(curve[k] <= curve[1] + 1e-6 for k in curve)
    # k = 1 equals n times the sum of the five population variances: 3 standardised columns
    # contribute n each, plus the two indicator variances.
    base = customers.clean_customers(customers._raw(spark, sf001))
    n = base.count()
    f = base.filter(F.col("gender") == "Female").count() / n
    expected = n * (3 + 2 * f * (1 - f))
    assert curve[1] == pytest.approx(expected, rel=1e-9)


def test_parcel_location_clusters_laws(spark, sf001):
    import numpy as np

    from tractwise.plans.pipelines import parcel_location_clusters

    rows = parcel_location_clusters(spark, sf001).collect()
    x = np.array([[r["latitude"], r["longitude"]] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = [r["cluster"] for r in rows]
    assert set(labels) == {0, 1, 2}
    means = _check_fixed_point(z, None, labels)
    assert list(means[:, 1]) == sorted(means[:, 1])


def test_modes_pick_smallest_on_ties(spark):
    from tractwise.operators.clean import train_modes

    df = spark.createDataFrame([(3, "train"), (3, "train"), (1, "train"), (1, "train"), (2, "train"), (9, "test")], "x int, split string")
    assert train_modes(df, ["x"])["x"] == 1
