"""Exploration of valuation log error over the latest-sale snapshot: tests, boxes, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tractwise.functions.split import SPLIT_56_24_20, split_column
from tractwise.functions.stats import t_two_sided_p
from tractwise.operators import inference
from tractwise.operators.comoments import correlation_pairs
from tractwise.operators.distributions import box_summary, group_histogram
from tractwise.operators.joins import join_null_safe
from tractwise.operators.profile import describe
from tractwise.operators.quantiles import exact_quantiles
from tractwise.operators.relational import first_per_key
from tractwise.plans.extract import LATEST_SALE_SNAPSHOT_SQL, LATEST_SOLD_RECORDS_SQL, SNAPSHOT_COLUMNS, distinct_sales, latest_sold_records, snapshot
from tractwise.plans.pipelines import parcel_location_clusters
from tractwise.sources.roles import KEY, role_of
from tractwise.sources.schemas import PROPERTIES
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import Tables

LOS_ANGELES, ORANGE, VENTURA = 6037, 6059, 6111

# Build-year bands of the year-built ANOVA: (upper edge, label); the first band is open below.
YEAR_BANDS = [(1940, "<=1940"), (1960, "1941-1960"), (1980, "1961-1980"), (2000, "1981-2000"), (2020, "2001-2020")]

NUMERIC_PROPERTY_COLUMNS = [
    f.name
    for f in PROPERTIES.fields
    if isinstance(f.dataType, NumericType) and f.name not in ("id", "parcelid")
]


def sold_values(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Log error and ``columns`` of all snapshot rows, stored once for statistics that need several passes."""
    return stored_table(latest_sold_records(spark, base_dir).select("logerror", *columns), "sold_values")


def county_welch_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t-test of log error: Los Angeles against Ventura parcels."""
    return inference.two_sample_t_test(latest_sold_records(spark, base_dir), "logerror", F.col("fips"), LOS_ANGELES, VENTURA, equal_var=False)


def county_levene_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-centred Levene test of log error variance: Los Angeles against Ventura."""
    return inference.two_group_levene(sold_values(spark, base_dir, "fips"), "logerror", "fips", LOS_ANGELES, VENTURA)


def county_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of log error across the three counties."""
    df = latest_sold_records(spark, base_dir).filter(F.col("fips").isin(LOS_ANGELES, ORANGE, VENTURA))
    return inference.one_way_anova(df, "logerror", "fips")


def year_band(year: F.Column) -> F.Column:
    """Build-year band label: up to 1940, then twenty-year bands to 2020; later years NULL."""
    expr = None
    lower = None
    for upper, label in YEAR_BANDS:
        cond = year <= F.lit(upper) if lower is None else (year > F.lit(lower)) & (year <= F.lit(upper))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
        lower = upper
    return expr


def year_built_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of log error across build-year bands of Orange County parcels."""
    df = latest_sold_records(spark, base_dir).filter((F.col("fips") == ORANGE) & F.col("yearbuilt").isNotNull())
    return inference.one_way_anova(df.withColumn("__band", year_band(F.col("yearbuilt"))), "logerror", "__band")


def square_feet_compare_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small (0, 4200] against large (4200, 10000] Orange County homes."""
    sq = F.col("calculatedfinishedsquarefeet")
    group = F.when((sq > 0) & (sq <= 4200), F.lit(1)).when((sq > 4200) & (sq <= 10000), F.lit(2))
    df = sold_values(spark, base_dir, "fips", "calculatedfinishedsquarefeet").filter(F.col("fips") == ORANGE)
    return inference.compare_means(df, "logerror", group, 1, 2)


def bedroom_compare_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange County homes with up to three against more than three bedrooms."""
    beds = F.col("bedroomcnt")
    group = F.when(beds <= 3, F.lit(1)).when(beds > 3, F.lit(2))
    df = sold_values(spark, base_dir, "fips", "bedroomcnt").filter(F.col("fips") == ORANGE)
    return inference.compare_means(df, "logerror", group, 1, 2)


def logerror_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of log error with every numeric parcel column."""
    pairs = [(c, "logerror") for c in NUMERIC_PROPERTY_COLUMNS]
    r = correlation_pairs(latest_sold_records(spark, base_dir), pairs)
    return r.select(F.col("a").alias("column_name"), "n", "r")


def county_logerror_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures (quartiles, whiskers, outlier count) of log error per county code."""
    return box_summary(sold_values(spark, base_dir, "fips"), "logerror", ["fips"])


def zip_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, mean log error and exact median absolute log error per zip code."""
    snap = sold_values(spark, base_dir, "regionidzip")
    med = exact_quantiles(
        snap.select("regionidzip", F.abs("logerror").alias("abs_err")),
        "abs_err",
        {"median_abs_logerror": 0.5},
        by=["regionidzip"],
        extra_aggs=[F.count(F.lit(1)).alias("__rows")],
    )
    means = snap.groupBy("regionidzip").agg(F.avg("logerror").alias("mean_logerror"))
    joined = join_null_safe(med, means, ["regionidzip"], "left")
    return joined.select("regionidzip", F.col("__rows").cast("long").alias("n"), "mean_logerror", "median_abs_logerror")


def approx_logerror_quantiles(spark: SparkSession, base_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Sketch quartiles per county code; each is an actual value within ``rank_error × n`` ranks."""
    accuracy = int(round(1.0 / rank_error)) * 10
    snap = latest_sold_records(spark, base_dir)
    q = snap.groupBy("fips").agg(
        F.count("logerror").alias("n"), F.percentile_approx("logerror", [0.25, 0.5, 0.75], accuracy).alias("__q")
    )
    return q.select("fips", F.col("n").cast("long"), F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


def monthly_sales_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, mean and mean absolute log error per sale month and county.

    Sales are first reduced to one row per (parcel, month), so a parcel with
    a large share of all sales becomes a handful of rows before it is joined
    to its county.
    """
    t = Tables(spark, base_dir)
    sales = distinct_sales(t.predictions)
    per_parcel = sales.groupBy("parcelid", F.trunc("transactiondate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("logerror").alias("__s"),
        F.sum(F.abs("logerror")).alias("__a"),
    )
    county = first_per_key(t.properties.select("id", "parcelid", "fips"), "parcelid", "id").select(
        F.col("parcelid").alias("__p"), "fips"
    )
    joined = per_parcel.join(county, F.col("parcelid") == F.col("__p"), "left")
    out = joined.groupBy("month", "fips").agg(F.sum("__n").alias("n_sales"), F.sum("__s").alias("__s"), F.sum("__a").alias("__a"))
    return out.select(
        F.col("month").cast("date"),
        "fips",
        F.col("n_sales").cast("long"),
        (F.col("__s") / F.col("n_sales")).alias("mean_logerror"),
        (F.col("__a") / F.col("n_sales")).alias("mean_abs_logerror"),
    )


def zip_error_t_tests(spark: SparkSession, base_dir: str, alpha: float = 0.01) -> DataFrame:
    """One-sample t-test of each zip code's mean log error against the mean of all snapshot rows."""
    snap = sold_values(spark, base_dir, "regionidzip")
    zips = snap.filter(F.col("regionidzip").isNotNull()).groupBy("regionidzip").agg(
        F.count("logerror").alias("n"),
        F.avg("logerror").alias("mean_logerror"),
        F.var_samp("logerror").alias("__v"),
        (F.min("logerror") < F.max("logerror")).alias("__vary"),
    )
    overall = F.broadcast(snap.agg(F.avg("logerror").alias("__mean")))
    step = F.col("mean_logerror") - F.col("__mean")
    t = F.when(F.col("__vary"), step / F.sqrt(F.col("__v") / F.col("n")))
    tested = zips.join(overall).withColumns({"t": t, "df": F.when(F.col("__vary"), F.col("n") - 1)})
    tested = tested.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df").cast("double")))
    sure = F.col("p_value") < alpha
    verdict = F.when(sure & (step > 0), "higher").when(sure & (step < 0), "lower").when(F.col("__vary"), "none")
    return tested.select("regionidzip", "n", "mean_logerror", "t", "df", "p_value", verdict.alias("verdict"))


def describe_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every numeric snapshot column in each split, to see whether the split is balanced."""
    snap = stored_table(with_split(snapshot(spark, base_dir)), "split_snapshot")
    return describe(snap, numeric_snapshot_columns(snap), by=["split"])


def numeric_snapshot_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and role_of(f) != KEY]


def county_histograms(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of every numeric snapshot column over each county's own range, empty bins included."""
    snap = snapshot(spark, base_dir)
    columns = [c for c in numeric_snapshot_columns(snap) if c != "fips"]
    return group_histogram(stored_table(snap.select("fips", *columns), "county_values"), columns, "fips", bins)


def location_cluster_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates, snapshot rows and mean log error of each location cluster, with an ANOVA across them."""
    places = stored_table(parcel_location_clusters(spark, base_dir), "location_clusters")
    centers = places.groupBy("cluster").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    sold = latest_sold_records(spark, base_dir).select("id", "logerror").join(places.select("id", "cluster"), "id")
    sold = stored_table(sold, "cluster_sales")
    errors = sold.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror"))
    test = inference.one_way_anova(sold, "logerror", "cluster").select("f", "p_value")
    return centers.join(errors, "cluster", "left").join(F.broadcast(test)).select(
        "cluster", "latitude", "longitude", F.coalesce("n", F.lit(0)).alias("n"), "mean_logerror", "f", "p_value"
    )


def with_split(df: DataFrame) -> DataFrame:
    """Snapshot rows with their reproducible 56/24/20 ``split``."""
    p = SPLIT_56_24_20
    return df.withColumn("split", split_column(["id", "prediction_id"], p["seed"], p["test_share"], p["validate_share"]))


def target_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log error target of every snapshot row with its reproducible 56/24/20 split."""
    return with_split(latest_sold_records(spark, base_dir)).select("id", "prediction_id", "split", "logerror")


# DuckDB statements over the snapshot (tail probabilities left out: DuckDB has no beta function).
_SNAP = LATEST_SALE_SNAPSHOT_SQL

COUNTY_WELCH_T_TEST_SQL = f"""WITH s AS ({_SNAP}),
g AS (SELECT count(logerror) FILTER (WHERE fips = 6037) AS n1, count(logerror) FILTER (WHERE fips = 6111) AS n2,
  avg(logerror) FILTER (WHERE fips = 6037) AS mean1, avg(logerror) FILTER (WHERE fips = 6111) AS mean2,
  var_samp(logerror) FILTER (WHERE fips = 6037) / count(logerror) FILTER (WHERE fips = 6037) AS a1,
  var_samp(logerror) FILTER (WHERE fips = 6111) / count(logerror) FILTER (WHERE fips = 6111) AS a2 FROM s)
SELECT n1, n2, mean1, mean2, (mean1 - mean2) / sqrt(a1 + a2) AS t,
  (a1 + a2) * (a1 + a2) / (a1 * a1 / (n1 - 1) + a2 * a2 / (n2 - 1)) AS df FROM g"""
COUNTY_ANOVA_SQL = f"""WITH s AS (SELECT * FROM ({_SNAP}) WHERE fips IN (6037, 6059, 6111)),
g AS (SELECT fips, count(logerror) AS n, avg(logerror) AS m, coalesce(var_samp(logerror), 0) AS v FROM s GROUP BY fips),
t AS (SELECT sum(n * m) / sum(n) AS gm, sum(n) AS nn, count(*) AS k FROM g)
SELECT CAST(k AS INTEGER) AS k, nn AS n,
  (sum(n * (m - gm) * (m - gm)) / (k - 1)) / (sum((n - 1) * v) / (nn - k)) AS f,
  CAST(k - 1 AS DOUBLE) AS df1, CAST(nn - k AS DOUBLE) AS df2 FROM g, t GROUP BY k, nn"""
COUNTY_LOGERROR_BOXES_SQL = f"""WITH s AS ({_SNAP}),
q AS (SELECT fips, count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
  quantile_cont(logerror, 0.75) AS q3 FROM s GROUP BY fips)
SELECT q.fips, q.n, q1, median, q3,
  min(logerror) FILTER (WHERE logerror >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(logerror) FILTER (WHERE logerror <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE logerror < q1 - 1.5 * (q3 - q1) OR logerror > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN q ON s.fips IS NOT DISTINCT FROM q.fips GROUP BY q.fips, q.n, q1, median, q3"""
ZIP_ERROR_SUMMARY_SQL = f"""SELECT regionidzip, count(*) AS n, avg(logerror) AS mean_logerror,
  median(abs(logerror)) AS median_abs_logerror FROM ({_SNAP}) GROUP BY regionidzip"""
MONTHLY_SALES_BY_COUNTY_SQL = """WITH s AS (SELECT DISTINCT * FROM predictions),
c AS (SELECT parcelid, fips FROM properties QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY id) = 1)
SELECT CAST(date_trunc('month', s.transactiondate) AS DATE) AS month, c.fips, count(*) AS n_sales,
  avg(s.logerror) AS mean_logerror, avg(abs(s.logerror)) AS mean_abs_logerror
FROM s LEFT JOIN c ON s.parcelid = c.parcelid GROUP BY ALL"""
TARGET_BY_SPLIT_SQL = f"""SELECT id, prediction_id, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END AS split,
  logerror FROM (SELECT *, CAST(('0x' || substr(md5('123:' || CAST(id AS VARCHAR) || ':' || CAST(prediction_id AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE)
  / 1152921504606846976.0 AS u FROM ({_SNAP}))"""
LOGERROR_CORRELATIONS_SQL = "WITH s AS (" + LATEST_SOLD_RECORDS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND logerror IS NOT NULL) AS n, "
    f"CASE WHEN stddev_samp({c}) FILTER (WHERE logerror IS NOT NULL) > 0 AND stddev_samp(logerror) FILTER (WHERE {c} IS NOT NULL) > 0 "
    f"THEN corr({c}, logerror) END AS r FROM s"
    for c in NUMERIC_PROPERTY_COLUMNS
)


def county_bedroom_logerror_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and mean log error per county code and bedroom bin ((0, 3] or (3, 9]) of the snapshot."""
    from tractwise.functions.labels import bin_label

    snap = latest_sold_records(spark, base_dir).withColumn("bedroom_bin", bin_label(F.col("bedroomcnt"), [0, 3, 9]))
    return snap.groupBy("fips", "bedroom_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror")
    )


COUNTY_BEDROOM_LOGERROR_MEANS_SQL = f"""SELECT fips,
  CASE WHEN bedroomcnt > 0 AND bedroomcnt <= 3 THEN '(0, 3]' WHEN bedroomcnt > 3 AND bedroomcnt <= 9 THEN '(3, 9]' END AS bedroom_bin,
  count(*) AS n, avg(logerror) AS mean_logerror FROM ({_SNAP}) GROUP BY ALL"""

_SPLIT_SNAP = f"""(SELECT *, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END AS split FROM (
  SELECT *, CAST(('0x' || substr(md5('123:' || CAST(id AS VARCHAR) || ':' || CAST(prediction_id AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE)
  / 1152921504606846976.0 AS u FROM ({LATEST_SALE_SNAPSHOT_SQL})))"""

_SNAPSHOT_NUMBERS = [c for c in SNAPSHOT_COLUMNS if c == "logerror" or c in NUMERIC_PROPERTY_COLUMNS]

DESCRIBE_BY_SPLIT_SQL = f"WITH s AS MATERIALIZED {_SPLIT_SNAP}\n" + "\nUNION ALL ".join(
    f"SELECT split, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM s GROUP BY split"
    for c in _SNAPSHOT_NUMBERS
)

COUNTY_HISTOGRAMS_SQL = f"""WITH s AS MATERIALIZED ({LATEST_SALE_SNAPSHOT_SQL}),
v AS MATERIALIZED ({" UNION ALL ".join(f"SELECT fips, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM s WHERE {c} IS NOT NULL" for c in _SNAPSHOT_NUMBERS if c != "fips")}),
e AS (SELECT fips, column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY ALL),
b AS (SELECT fips, column_name, CAST(range AS INTEGER) AS bin, lo, (hi - lo) / 10 AS w FROM e, range(10)),
n AS (SELECT v.fips, v.column_name, least(floor((x - lo) / ((hi - lo) / 10)), 9) AS bin, count(*) AS n
  FROM v JOIN e ON v.fips IS NOT DISTINCT FROM e.fips AND v.column_name = e.column_name GROUP BY ALL)
SELECT b.fips, b.column_name, b.bin, lo + b.bin * w AS lower, lo + b.bin * w + w AS upper, coalesce(n, 0) AS n
FROM b LEFT JOIN n ON b.fips IS NOT DISTINCT FROM n.fips AND b.column_name = n.column_name AND b.bin = n.bin"""

ZIP_ERROR_T_TESTS_SQL = f"""WITH s AS MATERIALIZED ({_SNAP}), m AS (SELECT avg(logerror) AS overall FROM s)
SELECT regionidzip, count(*) AS n, avg(logerror) AS mean_logerror,
  CASE WHEN min(logerror) < max(logerror) THEN (avg(logerror) - any_value(overall)) / sqrt(var_samp(logerror) / count(*)) END AS t,
  CASE WHEN min(logerror) < max(logerror) THEN count(*) - 1 END AS df
FROM s, m WHERE regionidzip IS NOT NULL GROUP BY regionidzip"""
