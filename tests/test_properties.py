"""Brute-force checks and properties for jobs whose results no single SQL statement states."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import duckdb_connection
from tractwise.functions.split import split_column
from tractwise.operators import clean, inference
from tractwise.plans import customers, exploration, features, parcels, pipelines
from tractwise.plans.extract import LATEST_SALE_SNAPSHOT_SQL
from tractwise.plans.pipelines import numeric_matrix
from tractwise.sources.schemas import PROPERTIES

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _text(v, is_float):
    if v is None:
        return None
    if is_float:
        text = np.format_float_positional(v, unique=True, trim="-")
        return text if "." in text else text + ".0"
    return str(v)


def test_top_values_brute_force(spark, sf001):
    pdf = duckdb_connection(sf001).execute("SELECT * FROM properties").df()
    got = {(r["column_name"], r["rank"]): (r["value"], r["n"]) for r in parcels.top_values(spark, sf001).collect()}
    for f in PROPERTIES.fields:
        is_float = f.dataType.typeName() == "double"
        values = [None if (isinstance(v, float) and math.isnan(v)) or v is None or v is pd_na() else v for v in pdf[f.name].tolist()]
        counts = Counter(_text(v if not is_float or v is None else float(v), is_float) if v is not None else None for v in values)
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:10]
        for rank, (value, n) in enumerate(ordered, start=1):
            assert got[(f.name, rank)] == (value, n), (f.name, rank)


def pd_na():
    import pandas as pd

    return pd.NA


def test_approx_distinct_within_bound(spark, sf001):
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_connection(sf001)
        .execute("SELECT regionidzip, count(*), count(DISTINCT parcelid) FROM properties GROUP BY 1")
        .fetchall()
    }
    for r in features.approx_distinct_parcels_per_zip(spark, sf001).collect():
        n_rows, distinct = exact[r["regionidzip"]]
        assert r["n_rows"] == n_rows
        assert abs(r["approx_parcels"] - distinct) <= max(0.05 * distinct, 2)
        assert r["approx_parcels"] <= n_rows


def _groups(base, where, group_sql):
    sql = f"SELECT {group_sql} AS g, logerror FROM ({LATEST_SALE_SNAPSHOT_SQL}) WHERE {where}"
    rows = duckdb_connection(base).execute(sql).fetchall()
    a = np.array([v for g, v in rows if g == 1])
    b = np.array([v for g, v in rows if g == 2])
    return a, b


@pytest.mark.parametrize(
    "query,group_sql",
    [
        (exploration.bedroom_compare_means, "CASE WHEN bedroomcnt <= 3 THEN 1 WHEN bedroomcnt > 3 THEN 2 END"),
        (
            exploration.square_feet_compare_means,
            "CASE WHEN calculatedfinishedsquarefeet > 0 AND calculatedfinishedsquarefeet <= 4200 THEN 1 "
            "WHEN calculatedfinishedsquarefeet > 4200 AND calculatedfinishedsquarefeet <= 10000 THEN 2 END",
        ),
    ],
)
def test_compare_means_against_numpy(spark, sf001, query, group_sql):
    a, b = _groups(sf001, "fips = 6059", group_sql)
    row = query(spark, sf001).first()
    assert (row["n1"], row["n2"]) == (len(a), len(b))
    if len(a) < 2 or len(b) < 2:
        assert row["t"] is None
        return
    va, vb = a.var(ddof=1), b.var(ddof=1)
    if row["equal_var"]:
        dof = len(a) + len(b) - 2
        t = (a.mean() - b.mean()) / math.sqrt(((len(a) - 1) * va + (len(b) - 1) * vb) / dof * (1 / len(a) + 1 / len(b)))
    else:
        t = (a.mean() - b.mean()) / math.sqrt(va / len(a) + vb / len(b))
    assert row["t"] == pytest.approx(t, rel=1e-9)


def test_modeling_dataset_invariants(spark, sf001):
    df = pipelines.modeling_dataset(spark, sf001)
    rows = df.collect()
    keys = [(r["id"], r["prediction_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r["split"] for r in rows} <= {"train", "validate", "test"}
    for c in ["age", "taxrate", "acres", "bed_bath_ratio"]:
        assert c in df.columns
    assert all(r["LA"] + r["Orange"] + r["Ventura"] <= 1 for r in rows)


def test_model_matrix_is_scaled_from_train(spark, sf001):
    df = pipelines.model_matrix(spark, sf001)
    features_ = [c for c in df.columns if c not in ("id", "prediction_id", "split")]
    train = df.filter(F.col("split") == "train").agg(*[F.min(c).alias(f"lo_{c}") for c in features_], *[F.max(c).alias(f"hi_{c}") for c in features_]).first()
    for c in features_:
        lo, hi = train[f"lo_{c}"], train[f"hi_{c}"]
        if lo is None:
            continue
        assert lo == pytest.approx(0.0, abs=1e-12)
        assert hi == pytest.approx(1.0, abs=1e-12) or hi == pytest.approx(0.0, abs=1e-12)


def test_exploration_dataset_fills_gaps(spark, sf001):
    df = pipelines.exploration_dataset(spark, sf001)
    for c in [c for c in ["buildingqualitytypeid", "regionidzip", "yearbuilt", "taxamount", "calculatedfinishedsquarefeet"] if c in df.columns]:
        assert df.filter(F.col(c).isNull()).count() == 0, c


def test_cluster_profile_matches_segments(spark, sf001):
    seg = customers.customer_segments(spark, sf001).collect()
    prof = {r["cluster"]: r for r in customers.cluster_profile(spark, sf001).collect()}
    assert sum(r["size"] for r in prof.values()) == len(seg)
    for k, r in prof.items():
        members = [s for s in seg if s["cluster"] == k]
        assert r["size"] == len(members)
        assert r["age"] == pytest.approx(np.mean([m["age"] for m in members]), rel=1e-9)


def test_scaling_comparison_has_both_variants(spark, sf001):
    rows = customers.scaling_comparison(spark, sf001).collect()
    assert {r["variant"] for r in rows} == {"scaled", "raw"}
    n = sum(r["size"] for r in rows if r["variant"] == "raw")
    assert n == sum(r["size"] for r in rows if r["variant"] == "scaled")


def test_prepare_customers_brute_force(spark, sf001):
    pdf = duckdb_connection(sf001).execute("SELECT * FROM mall_customers").df()
    data = [c for c in pdf.columns if c != "customer_id"]
    thresh = round(0.5 * len(pdf))
    kept = [c for c in data if pdf[c].notna().sum() >= thresh]
    need = round(0.75 * len(kept))
    expected = pdf[pdf[kept].notna().sum(axis=1) >= need].dropna(subset=kept)
    got = customers.prepare_customers(spark, sf001)
    assert got.columns == ["customer_id", *kept]
    assert got.count() == len(expected)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=60, unique=True), st.integers(1, 7))
def test_split_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    label = split_column(["k"], 123, 0.2, 0.24)
    a = dict(df.select("k", label.alias("s")).collect())
    b = dict(df.repartition(parts).select("k", label.alias("s")).collect())
    assert a == b


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=4, max_size=30),
    st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=10),
)
def test_changing_test_rows_changes_no_fitted_value(spark, train_values, test_values):
    def build(tests):
        rows = [(float(v) if v is not None else None, "train") for v in train_values] + [(float(v), "test") for v in tests]
        return spark.createDataFrame(rows, "x double, split string")

    m1 = clean.train_medians(build(test_values), ["x"])
    m2 = clean.train_medians(build([v + 1.0 for v in test_values]), ["x"])
    assert m1 == m2
    present = [v for v in train_values if v is not None]
    if present:
        assert m1["x"] == pytest.approx(float(np.median(present)), rel=1e-12, abs=1e-9)


@SETTINGS
@given(
    st.lists(st.floats(-100, 100, allow_nan=False), min_size=2, max_size=25),
    st.lists(st.floats(-100, 100, allow_nan=False), min_size=2, max_size=25),
)
def test_two_group_anova_f_is_student_t_squared(spark, a, b):
    rows = [(float(v), 1) for v in a] + [(float(v), 2) for v in b]
    df = spark.createDataFrame(rows, "x double, g int")
    t = inference.two_sample_t_test(df, "x", F.col("g"), 1, 2, equal_var=True).first()["t"]
    f = inference.one_way_anova(df, "x", "g").first()["f"]
    if t is None or f is None:
        return
    assert f == pytest.approx(t * t, rel=1e-6, abs=1e-9)


def test_customer_profile_sections(spark, sf001):
    rows = customers.customer_profile(spark, sf001).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"shape", "info", "describe", "missing", "row_missing", "top_values", "completeness"}
    shape = {r["metric"]: r["value"] for r in rows if r["section"] == "shape"}
    n = duckdb_connection(sf001).execute("SELECT count(*) FROM mall_customers").fetchone()[0]
    assert shape == {"rows": n, "columns": 5}
    assert sum(r["value"] for r in rows if r["section"] == "row_missing") == n


def test_parcel_profile_report_agrees_with_parts(spark, sf001):
    rows = parcels.profile_table(spark, sf001).collect()
    info = {r["column_name"]: (r["value"], r["text"]) for r in rows if r["section"] == "info"}
    assert len(info) == 59 and info["id"][1] == "long"
    ranks = [r for r in rows if r["section"] == "top_values" and r["column_name"] == "fips"]
    assert ranks and all(r["metric"].startswith("rank_") for r in ranks)
    means = {r["column_name"]: r["value"] for r in rows if r["section"] == "describe" and r["metric"] == "mean"}
    expected = duckdb_connection(sf001).execute("SELECT avg(taxamount) FROM properties").fetchone()[0]
    assert means["taxamount"] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("column", ["taxvaluedollarcnt", "roomcnt", "latitude", "yearbuilt"])
def test_exact_quantiles_with_narrowed_brackets(spark, sf001, column):
    from tractwise.operators.quantiles import exact_quantiles
    from tractwise.sources.tables import Tables

    probs = {"q1": 0.25, "m": 0.5, "q3": 0.75, "p90": 0.9}
    df = Tables(spark, sf001).properties
    got = {
        r["fips"]: (r["n"], r["q1"], r["m"], r["q3"], r["p90"])
        for r in exact_quantiles(df, column, probs, by=["fips"], accuracy=50, candidate_limit=60).collect()
    }
    sql = (
        f"SELECT fips, count({column}), quantile_cont({column}, 0.25), quantile_cont({column}, 0.5), "
        f"quantile_cont({column}, 0.75), quantile_cont({column}, 0.9) FROM properties GROUP BY 1"
    )
    expected = {r[0]: r[1:] for r in duckdb_connection(sf001).execute(sql).fetchall()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0]
        assert got[k][1:] == pytest.approx(expected[k][1:], rel=1e-12)


def test_numeric_matrix_is_finite_with_infinite_ratios_and_further_text(spark):
    # rows made up for the test: a ratio over a zero lot size, and a text column besides the usual ones
    rows = [(i, i, "test" if i == 5 else "train", float("inf") if i == 2 else float(i), "ab"[i % 2], 0.1) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, prediction_id long, split string, lot_ratio double, zoning string, logerror double")
    for per_split in (False, True):
        found = numeric_matrix(df, per_split).toPandas()
        assert np.isfinite(found[["lot_ratio", "zoning"]].to_numpy()).all()
        assert len(found) == 6


def test_rows_extreme_for_their_county_are_left_out(spark, sf0001):
    rows = pipelines.normalized_parcels(spark, sf0001).toPandas()
    checked = ["logerror", "bathroomcnt", "calculatedfinishedsquarefeet", "age", "taxrate", "acres",
               "structure_dollar_per_sqft", "land_dollar_per_sqft", "bed_bath_ratio"]
    keep = np.ones(len(rows), bool)
    for county in rows["county"].unique():
        own = (rows["county"] == county) if county is not None else rows["county"].isna()
        for c in checked:
            values = rows.loc[own, c].astype(float)
            if values.notna().any():
                low, high = np.quantile(values.dropna(), [0.25, 0.75])
                keep &= ~(own & ((values < low - 6 * (high - low)) | (values > high + 6 * (high - low))).reindex(rows.index, fill_value=False)).to_numpy()
    found = {(r["id"], r["prediction_id"]) for r in pipelines.features_without_outliers(spark, sf0001).collect()}
    assert found == set(zip(rows["id"][keep], rows["prediction_id"][keep]))
