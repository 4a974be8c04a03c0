"""Feature, split, imputation and outlier jobs over the parcel records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import bin_index, bin_label
from tractwise.functions.split import SPLIT_56_24_20, split_column
from tractwise.operators import clean, outliers
from tractwise.operators.features import (
    county_indicators,
    county_label,
    derived_features,
    micro_to_degrees,
    truncate_to_long,
)
from tractwise.operators.joins import lookup_table
from tractwise.operators.ranking import dense_codes, encode_column
from tractwise.sources.tables import Tables

# Columns truncated to whole numbers before modelling.
INTEGER_COLUMNS = [
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "regionidzip",
    "bathroomcnt",
    "bedroomcnt",
    "lotsizesquarefeet",
    "rawcensustractandblock",
    "roomcnt",
    "unitcnt",
    "assessmentyear",
]

# Columns filled with train medians.
MEDIAN_COLUMNS = [
    "structuretaxvaluedollarcnt",
    "taxamount",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "finishedsquarefeet12",
    "calculatedfinishedsquarefeet",
    "fullbathcnt",
    "lotsizesquarefeet",
    "unitcnt",
    "regionidcity",
    "buildingqualitytypeid",
    "regionidzip",
    "yearbuilt",
    "censustractandblock",
]

# Coded columns filled with train modes.
MODE_COLUMNS = ["buildingqualitytypeid", "regionidcity", "regionidzip", "yearbuilt", "censustractandblock"]

# Size and value columns checked against wide IQR fences.
FENCED_COLUMNS = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
]

BEDROOM_EDGES = [0, 3, 9]
YEAR_EDGES = [1940, 1960, 1980, 2000, 2020]


def _props(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).properties


def with_split(df: DataFrame, keys, name: str = "split", **split) -> DataFrame:
    """Add a reproducible train/validate/test ``split`` column hashed from ``keys``."""
    params = {**SPLIT_56_24_20, **split}
    return df.withColumn(name, split_column(keys, params["seed"], params["test_share"], params["validate_share"]))


def county_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """County name of every parcel record from its FIPS code."""
    return _props(spark, base_dir).select("id", "fips", county_label().alias("county"))


def one_hot_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three 0/1 county indicator columns per parcel record."""
    ind = county_indicators()
    return _props(spark, base_dir).select("id", "fips", *[col.alias(name) for name, col in ind.items()])


def derive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, tax rate, acreage, value densities and bed-bath ratio per parcel record."""
    feats = derived_features()
    return _props(spark, base_dir).select("id", *[col.alias(name) for name, col in feats.items()])


def rescale_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel coordinates in degrees."""
    return _props(spark, base_dir).select(
        "id", micro_to_degrees(F.col("latitude")).alias("latitude"), micro_to_degrees(F.col("longitude")).alias("longitude")
    )


def cast_integers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten count, area, code and year columns truncated to 64-bit integers."""
    return _props(spark, base_dir).select("id", *[truncate_to_long(F.col(c)).alias(c) for c in INTEGER_COLUMNS])


def _binned(df: DataFrame, column: str, edges) -> DataFrame:
    c = F.col(column)
    return df.select("id", column, bin_index(c, edges).alias("bin_index"), bin_label(c, edges).alias("bin_label"))


def bin_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bedroom count in the right-closed bins (0, 3] and (3, 9]."""
    return _binned(_props(spark, base_dir), "bedroomcnt", BEDROOM_EDGES)


def bin_year_built(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build year in right-closed twenty-year bins from 1940 to 2020."""
    return _binned(_props(spark, base_dir), "yearbuilt", YEAR_EDGES)


def land_use_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each county land-use code text coded by its rank among the distinct codes."""
    df = _props(spark, base_dir).select("id", "propertycountylandusecode")
    codes = lookup_table(dense_codes(df, "propertycountylandusecode"))
    return encode_column(df, "propertycountylandusecode", codes, name="code")


def fill_heating_none(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heating description of every record, 'None' when the code is missing or unknown."""
    t = Tables(spark, base_dir)
    joined = t.properties.select("id", "heatingorsystemtypeid").join(t.heatingorsystemtype, "heatingorsystemtypeid", "left")
    return joined.select(
        "id", "heatingorsystemtypeid", F.coalesce(F.col("heatingorsystemdesc"), F.lit("None")).alias("heatingorsystemdesc")
    )


def cap_bed_bath_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bed-bath ratio with +Infinity capped at the largest finite ratio."""
    ratio = derived_features()["bed_bath_ratio"]
    df = _props(spark, base_dir).select("id", ratio.alias("bed_bath_ratio"))
    return clean.cap_infinite(df, ["bed_bath_ratio"])


def three_way_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 56/24/20 split of the parcel records by id."""
    return with_split(_props(spark, base_dir).select("id"), ["id"])


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen numeric columns with gaps filled by train medians."""
    df = with_split(_props(spark, base_dir), ["id"]).select("id", "split", *MEDIAN_COLUMNS)
    return clean.impute_median(df, MEDIAN_COLUMNS)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five coded columns with gaps filled by train modes (smallest value on ties)."""
    df = with_split(_props(spark, base_dir), ["id"]).select("id", "split", *MODE_COLUMNS)
    return clean.impute_mode(df, MODE_COLUMNS)


def upper_outlier_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each assessed value lies above the 1.5-IQR upper fence."""
    df = _props(spark, base_dir).select("id", "taxvaluedollarcnt")
    out = outliers.upper_outlier_columns(df, ["taxvaluedollarcnt"], 1.5, suffix="__d")
    return out.select("id", "taxvaluedollarcnt", F.col("taxvaluedollarcnt__d").alias("outlier_distance"))


def iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with no size or value column outside six-IQR fences."""
    return outliers.iqr_filter(_props(spark, base_dir), FENCED_COLUMNS, 6.0)


def county_iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with no size or value column outside their county's six-IQR fences."""
    return outliers.grouped_iqr_filter(_props(spark, base_dir), FENCED_COLUMNS, ["fips"], 6.0)


def location_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located records per 0.05-degree cell (50,000 micro-degrees) and county code."""
    df = _props(spark, base_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = df.select(
        "fips",
        F.floor(F.col("longitude") / F.lit(50000.0)).cast("long").alias("lon_cell"),
        F.floor(F.col("latitude") / F.lit(50000.0)).cast("long").alias("lat_cell"),
    )
    return cells.groupBy("fips", "lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_parcels_per_zip(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct parcels per zip (never above the rows).

    A 1% relative standard deviation puts a 5% error five deviations out.
    """
    agg = _props(spark, base_dir).groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("parcelid", rsd).alias("__approx")
    )
    return agg.select("regionidzip", "n_rows", F.least(F.col("__approx"), F.col("n_rows")).cast("long").alias("approx_parcels"))


_SPLIT_SQL = (
    "CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.44 THEN 'validate' ELSE 'train' END"
)
_U_SQL = "CAST(('0x' || substr(md5('123:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE) / 1152921504606846976.0"

COUNTY_LABELS_SQL = """SELECT id, fips, CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange'
  WHEN 6111 THEN 'Ventura' END AS county FROM properties"""
ONE_HOT_COUNTY_SQL = """SELECT id, fips, CAST(coalesce(fips = 6037, false) AS INTEGER) AS LA,
  CAST(coalesce(fips = 6059, false) AS INTEGER) AS Orange, CAST(coalesce(fips = 6111, false) AS INTEGER) AS Ventura
FROM properties"""


def _div(a: str, b: str) -> str:
    return (
        f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {b} = 0 THEN "
        f"(CASE WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE END) "
        f"ELSE CAST({a} AS DOUBLE) / {b} END)"
    )


DERIVE_FEATURES_SQL = f"""SELECT id, 2017 - yearbuilt AS age, {_div('taxamount', 'taxvaluedollarcnt')} AS taxrate,
  lotsizesquarefeet / 43560.0 AS acres,
  {_div('structuretaxvaluedollarcnt', 'calculatedfinishedsquarefeet')} AS structure_dollar_per_sqft,
  {_div('landtaxvaluedollarcnt', 'lotsizesquarefeet')} AS land_dollar_per_sqft,
  {_div('bedroomcnt', 'bathroomcnt')} AS bed_bath_ratio
FROM properties"""
RESCALE_COORDINATES_SQL = "SELECT id, latitude / 1000000.0 AS latitude, longitude / 1000000.0 AS longitude FROM properties"
CAST_INTEGERS_SQL = "SELECT id, " + ", ".join(f"CAST(trunc({c}) AS BIGINT) AS {c}" for c in INTEGER_COLUMNS) + " FROM properties"
BIN_BEDROOMS_SQL = """SELECT id, bedroomcnt,
  CASE WHEN bedroomcnt > 0 AND bedroomcnt <= 3 THEN 0 WHEN bedroomcnt > 3 AND bedroomcnt <= 9 THEN 1 END AS bin_index,
  CASE WHEN bedroomcnt > 0 AND bedroomcnt <= 3 THEN '(0, 3]' WHEN bedroomcnt > 3 AND bedroomcnt <= 9 THEN '(3, 9]' END AS bin_label
FROM properties"""
BIN_YEAR_BUILT_SQL = "SELECT id, yearbuilt, " + "CASE " + " ".join(
    f"WHEN yearbuilt > {lo} AND yearbuilt <= {hi} THEN {i}" for i, (lo, hi) in enumerate(zip(YEAR_EDGES, YEAR_EDGES[1:]))
) + " END AS bin_index, CASE " + " ".join(
    f"WHEN yearbuilt > {lo} AND yearbuilt <= {hi} THEN '({lo}, {hi}]'" for lo, hi in zip(YEAR_EDGES, YEAR_EDGES[1:])
) + " END AS bin_label FROM properties"
LAND_USE_CODES_SQL = """WITH c AS (SELECT code_text, CAST(row_number() OVER (ORDER BY code_text COLLATE "C") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT propertycountylandusecode AS code_text FROM properties WHERE propertycountylandusecode IS NOT NULL))
SELECT p.id, p.propertycountylandusecode, coalesce(c.code, -1) AS code
FROM properties p LEFT JOIN c ON p.propertycountylandusecode = c.code_text"""
FILL_HEATING_NONE_SQL = """SELECT p.id, p.heatingorsystemtypeid, coalesce(h.heatingorsystemdesc, 'None') AS heatingorsystemdesc
FROM properties p LEFT JOIN heatingorsystemtype h ON p.heatingorsystemtypeid = h.heatingorsystemtypeid"""
CAP_BED_BATH_RATIO_SQL = f"""WITH r AS (SELECT id, {_div('bedroomcnt', 'bathroomcnt')} AS x FROM properties),
m AS (SELECT max(x) FILTER (WHERE isfinite(x)) AS cap FROM r)
SELECT id, CASE WHEN x = 'inf'::DOUBLE AND cap IS NOT NULL THEN cap ELSE x END AS bed_bath_ratio FROM r, m"""
THREE_WAY_SPLIT_SQL = f"SELECT id, {_SPLIT_SQL} AS split FROM (SELECT id, {_U_SQL} AS u FROM properties)"
IMPUTE_MEDIAN_SQL = f"""WITH s AS (SELECT *, {_SPLIT_SQL} AS split FROM (SELECT *, {_U_SQL} AS u FROM properties)),
m AS (SELECT {", ".join(f"median(CAST({c} AS DOUBLE)) AS m_{c}" for c in MEDIAN_COLUMNS)} FROM s WHERE split = 'train')
SELECT id, split, {", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in MEDIAN_COLUMNS)} FROM s, m"""


def _mode_sql(c: str) -> str:
    return (
        f"(SELECT {c} FROM s WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


IMPUTE_MODE_SQL = f"""WITH s AS (SELECT *, {_SPLIT_SQL} AS split FROM (SELECT *, {_U_SQL} AS u FROM properties))
SELECT id, split, {", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in MODE_COLUMNS)} FROM s"""
UPPER_OUTLIER_DISTANCE_SQL = """WITH f AS (SELECT quantile_cont(taxvaluedollarcnt, 0.75)
  + 1.5 * (quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25)) AS fence FROM properties)
SELECT id, taxvaluedollarcnt, CASE WHEN taxvaluedollarcnt IS NULL THEN NULL
  ELSE greatest(taxvaluedollarcnt - fence, 0.0) END AS outlier_distance FROM properties, f"""


def _fence_filter_sql(grouped: bool) -> str:
    q = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in FENCED_COLUMNS
    )
    outside = " OR ".join(
        f"coalesce(p.{c} < f.q1_{c} - 6 * (f.q3_{c} - f.q1_{c}) OR p.{c} > f.q3_{c} + 6 * (f.q3_{c} - f.q1_{c}), false)"
        for c in FENCED_COLUMNS
    )
    if grouped:
        return (
            f"WITH f AS (SELECT fips, {q} FROM properties GROUP BY fips)\n"
            f"SELECT p.* FROM properties p JOIN f ON p.fips IS NOT DISTINCT FROM f.fips WHERE NOT ({outside})"
        )
    return f"WITH f AS (SELECT {q} FROM properties)\nSELECT p.* FROM properties p, f WHERE NOT ({outside})"


IQR_FILTER_SQL = _fence_filter_sql(False)
COUNTY_IQR_FILTER_SQL = _fence_filter_sql(True)
LOCATION_DENSITY_GRID_SQL = """SELECT fips, CAST(floor(longitude / 50000.0) AS BIGINT) AS lon_cell,
  CAST(floor(latitude / 50000.0) AS BIGINT) AS lat_cell, count(*) AS n
FROM properties WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""
