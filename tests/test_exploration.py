import numpy as np
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duckdb_connection
from tractwise.operators import inference
from tractwise.operators.comoments import correlation_pairs
from tractwise.plans import exploration as ex
from tractwise.plans.extract import LATEST_SALE_SNAPSHOT_SQL

CASES = [
    (ex.zip_error_t_tests, ex.ZIP_ERROR_T_TESTS_SQL, ("p_value", "verdict")),
    (ex.describe_by_split, ex.DESCRIBE_BY_SPLIT_SQL, None),
    (ex.county_histograms, ex.COUNTY_HISTOGRAMS_SQL, None),
    (ex.county_logerror_boxes, ex.COUNTY_LOGERROR_BOXES_SQL, None),
    (ex.zip_error_summary, ex.ZIP_ERROR_SUMMARY_SQL, None),
    (ex.monthly_sales_by_county, ex.MONTHLY_SALES_BY_COUNTY_SQL, None),
    (ex.target_by_split, ex.TARGET_BY_SPLIT_SQL, None),
    (ex.logerror_correlations, ex.LOGERROR_CORRELATIONS_SQL, None),
    (ex.county_welch_t_test, ex.COUNTY_WELCH_T_TEST_SQL, "p_value"),
    (ex.county_anova, ex.COUNTY_ANOVA_SQL, "p_value"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, drop, scale):
    base = data_dir(scale)
    df = query(spark, base)
    if drop:
        names = [drop] if isinstance(drop, str) else drop
        p = df.select(names[0]).first()[0]
        assert p is None or 0.0 <= p <= 1.0
        df = df.drop(*names)
    assert_matches_sql(df, base, sql)


def _group_values(base, where):
    con = duckdb_connection(base)
    return [r[0] for r in con.execute(f"SELECT logerror FROM ({LATEST_SALE_SNAPSHOT_SQL}) WHERE {where}").fetchall()]


def _f_oneway(groups):
    import numpy as np

    groups = [np.asarray(g, dtype=float) for g in groups if len(g)]
    allv = np.concatenate(groups)
    gm = allv.mean()
    between = sum(len(g) * (g.mean() - gm) ** 2 for g in groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(allv)
    return (between / (k - 1)) / (within / (n - k))


def test_levene_against_numpy(spark, sf001):
    import numpy as np

    a = np.array(_group_values(sf001, "fips = 6037"))
    b = np.array(_group_values(sf001, "fips = 6111"))
    w = _f_oneway([np.abs(a - np.median(a)), np.abs(b - np.median(b))])
    got = ex.county_levene_test(spark, sf001).first()
    assert got["n1"] == len(a) and got["n2"] == len(b)
    assert got["w"] == pytest.approx(w, rel=1e-9)
    assert got["df2"] == len(a) + len(b) - 2


def test_year_built_anova_against_numpy(spark, sf001):
    bands = [
        "yearbuilt <= 1940",
        "yearbuilt > 1940 AND yearbuilt <= 1960",
        "yearbuilt > 1960 AND yearbuilt <= 1980",
        "yearbuilt > 1980 AND yearbuilt <= 2000",
        "yearbuilt > 2000 AND yearbuilt <= 2020",
    ]
    groups = [_group_values(sf001, f"fips = 6059 AND {b}") for b in bands]
    got = ex.year_built_anova(spark, sf001).first()
    assert got["k"] == sum(1 for g in groups if g)
    assert got["f"] == pytest.approx(_f_oneway(groups), rel=1e-9)


@pytest.mark.parametrize("query", [ex.square_feet_compare_means, ex.bedroom_compare_means])
def test_compare_means_consistent(spark, sf001, query):
    row = query(spark, sf001).first()
    assert row["equal_var"] == (row["levene_p"] >= 0.05)
    assert row["reject"] == (row["p_value"] < 0.01)


def test_approx_quantiles_rank_error(spark, sf001):
    import bisect

    rows = ex.approx_logerror_quantiles(spark, sf001).collect()
    for r in rows:
        vals = sorted(_group_values(sf001, f"fips = {r['fips']}" if r["fips"] is not None else "fips IS NULL"))
        n = len(vals)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo = bisect.bisect_left(vals, v)
            hi = bisect.bisect_right(vals, v) - 1
            assert v in vals
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
        assert r["q1"] <= r["median"] <= r["q3"]


@pytest.mark.parametrize("offset", [0.0, 1e6, 1e8])
def test_anova_keeps_its_precision_away_from_zero(spark, offset):
    rng = np.random.default_rng(5)
    groups = [offset + shift + np.round(rng.standard_normal(40), 3) for shift in (0.0, 0.4, 0.9)]
    rows = [(float(v), g) for g, values in enumerate(groups) for v in values]
    got = inference.one_way_anova(spark.createDataFrame(rows, "x double, g int"), "x", "g").first()
    own = [g - offset for g in groups]
    grand = np.concatenate(own).mean()
    between = sum(len(g) * (g.mean() - grand) ** 2 for g in own) / 2
    within = sum(((g - g.mean()) ** 2).sum() for g in own) / 117
    assert got["f"] == pytest.approx(between / within, rel=1e-5)


def test_correlations_cover_all_columns_and_are_symmetric(spark, sf001):
    assert ex.logerror_correlations(spark, sf001).count() == 54
    r = {(a, b): v for a, b, _, v in correlation_pairs(
        spark.createDataFrame([(0.1 * i, i % 7 / 3, None) for i in range(50)], "x double, y double, z double"),
        [(a, b) for a in "xyz" for b in "xyz"],
    ).collect()}
    assert len(r) == 9 and r["x", "y"] == r["y", "x"] and r["x", "x"] == 1.0 and r["x", "z"] is None


def test_zip_verdicts_follow_the_p_value(spark, sf001):
    rows = ex.zip_error_t_tests(spark, sf001).collect()
    overall = np.mean(_group_values(sf001, "TRUE"))
    for r in rows:
        if r["t"] is None:
            assert r["verdict"] is r["p_value"] is r["df"] is None
        else:
            side = "higher" if r["mean_logerror"] > overall else "lower"
            assert r["verdict"] == (side if r["p_value"] < 0.01 else "none")


def test_location_clusters_share_out_all_sales(spark, sf001):
    rows = ex.location_cluster_errors(spark, sf001).collect()
    assert [r["cluster"] for r in sorted(rows, key=lambda r: r["longitude"])] == [0, 1, 2]
    assert sum(r["n"] for r in rows) == len(_group_values(sf001, "TRUE"))
    assert len({(r["f"], r["p_value"]) for r in rows}) == 1


def test_values_are_counted_in_more_partitions_when_a_table_grows(spark, monkeypatch):
    from tractwise.operators import profile

    monkeypatch.setattr(profile, "PARTITION_CELLS", 100)
    monkeypatch.setattr(profile, "STRETCH_ROWS", 50)
    rows = [(i, [0.0, -0.0, float("nan"), None, 1.5e9, 2.5e-7][i % 6], "ab"[i % 2]) for i in range(1200)]
    df = spark.createDataFrame(rows, "id long, x double, s string").repartition(3)
    assert profile._counted_values(df, df.columns).rdd.getNumPartitions() == 36
    found = [(r["column_name"], r["value"], r["n"]) for r in profile.top_values(df, k=5).orderBy("column_name", "rank").collect()]
    assert found == [
        *[("id", str(v), 1) for v in (0, 1, 10, 100, 1000)],
        ("s", "a", 600), ("s", "b", 600),
        ("x", "0.0", 400), ("x", None, 200), ("x", "0.00000025", 200), ("x", "1500000000.0", 200), ("x", "NaN", 200),
    ]


def test_profile_counts_values_like_the_top_values_alone(spark, monkeypatch):
    from tractwise.operators import profile

    monkeypatch.setattr(profile, "PARTITION_CELLS", 100)
    df = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(600)], "id long, s string")
    report = profile.profile_report(df, ["id"], k=4).where("section = 'top_values'")
    found = {(r["column_name"], r["metric"], r["value"], r["text"]) for r in report.collect()}
    alone = profile.top_values(df, k=4).collect()
    assert len(alone) == 7 and found == {(r["column_name"], f"rank_{r['rank']}", r["n"], r["value"]) for r in alone}
