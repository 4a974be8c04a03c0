"""Profiling, filtering and ordering jobs over the parcel records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tractwise.functions.arith import ieee_divide
from tractwise.operators import profile
from tractwise.operators.columns import drop_columns, select_numeric
from tractwise.operators.quantiles import exact_quantiles
from tractwise.operators.ranking import global_positions
from tractwise.operators.relational import duplicate_rows, first_per_key
from tractwise.sources.schemas import PROPERTIES, PROPERTY_COLUMNS
from tractwise.sources.tables import Tables

# Land-use codes of single-unit dwellings.
SINGLE_UNIT_LAND_USES = [261, 263, 264, 266, 273, 275, 276, 279]

# Columns the derived features replace.
FEATURE_SOURCES = [
    "bedroomcnt",
    "taxamount",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "lotsizesquarefeet",
    "regionidzip",
    "yearbuilt",
]

NUMERIC_PROPERTY_COLUMNS = [f.name for f in PROPERTIES.fields if isinstance(f.dataType, NumericType)]
DESCRIBED_COLUMNS = [c for c in NUMERIC_PROPERTY_COLUMNS if c not in ("id", "parcelid")]


def _props(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).properties


def numeric_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records without their text columns."""
    return select_numeric(_props(spark, base_dir))


def without_feature_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records without the eight columns the derived features replace."""
    return drop_columns(_props(spark, base_dir), FEATURE_SOURCES)


def one_record_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest record (smallest id) of every parcel."""
    return first_per_key(_props(spark, base_dir), "parcelid", "id")


def resent_sale_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surplus copies of sale rows sent more than once."""
    return duplicate_rows(Tables(spark, base_dir).predictions)


def single_unit_rule():
    """True for records that look like single dwellings; NULL meets no rule."""
    c = F.col
    return (
        c("propertylandusetypeid").isin(SINGLE_UNIT_LAND_USES)
        | (c("unitcnt") == 1)
        | (c("roomcnt") > 0)
        | (c("garagecarcnt") > 0)
        | (c("bedroomcnt") > 0)
        | (c("bathroomcnt") > 0)
    )


def single_unit_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that look like single dwellings; one scan with the rules OR-ed together."""
    return _props(spark, base_dir).filter(F.coalesce(single_unit_rule(), F.lit(False)))


def plausible_rule():
    """True for records passing every plausibility rule; NULL fails."""
    c = F.col
    rules = [
        (c("bedroomcnt") > 0) & (c("bedroomcnt") <= 7),
        (c("bathroomcnt") > 0) & (c("bathroomcnt") <= 7),
        c("regionidzip") < 100000,
        c("lotsizesquarefeet") / F.lit(43560.0) < 10,
        c("calculatedfinishedsquarefeet") < 7000,
        ieee_divide(c("taxamount"), c("taxvaluedollarcnt")) < 0.05,
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return F.coalesce(out, F.lit(False))


def single_unit_rule_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records each single-unit rule selects, and how many only that rule finds; one pass over the records."""
    c = F.col
    uses = {f"land_use_{code}": c("propertylandusetypeid") == code for code in SINGLE_UNIT_LAND_USES}
    features = {"unitcnt": c("unitcnt") == 1} | {n: c(n) > 0 for n in ("roomcnt", "garagecarcnt", "bedroomcnt", "bathroomcnt")}
    met = {name: F.coalesce(rule, F.lit(False)).cast("int") for name, rule in (uses | features).items()}
    rows = _props(spark, base_dir).select(*(rule.alias(name) for name, rule in met.items()))
    rows = rows.withColumns({"any_land_use": F.greatest(*uses), "any_feature": F.greatest(*features)})
    others = {name: sum((c(n) for n in met if n != name), F.lit(0)) for name in met}
    others |= {"any_land_use": c("any_feature"), "any_feature": c("any_land_use")}
    counts = rows.agg(*(F.struct(F.sum(n).alias("n_records"), F.sum(c(n) * (o == 0).cast("int")).alias("n_only")).alias(n) for n, o in others.items()))
    report = F.array(*(
        F.struct(F.lit(n).alias("rule"), *(F.coalesce(c(n)[f], F.lit(0)).cast("long").alias(f) for f in ("n_records", "n_only"))) for n in others
    ))
    return counts.select(F.inline(report))


def plausible_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with plausible beds, baths, zip, lot, living area and tax rate."""
    return _props(spark, base_dir).filter(plausible_rule())


def la_midcentury_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Los Angeles County records built after 1940 up to 1960."""
    c = F.col
    return _props(spark, base_dir).filter((c("fips") == 6037) & (c("yearbuilt") > 1940) & (c("yearbuilt") <= 1960))


def parcels_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """1-based position by assessed value, lowest first, missing last, ties by id."""
    df = _props(spark, base_dir).select("id", "parcelid", "taxvaluedollarcnt")
    order = [F.col("taxvaluedollarcnt").asc_nulls_last(), F.col("id").asc()]
    return global_positions(df, order, "position", start=1)


def first_parcels(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in id order."""
    return _props(spark, base_dir).orderBy("id").limit(n)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten commonest values of every parcel column, missing included."""
    return profile.top_values(_props(spark, base_dir))


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and the type and non-null count of every parcel column."""
    return profile.table_info(_props(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric parcel column."""
    return profile.describe(_props(spark, base_dir), DESCRIBED_COLUMNS)


def describe_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary per county code."""
    cols = [c for c in DESCRIBED_COLUMNS if c != "fips"]
    return profile.describe(_props(spark, base_dir), cols, by=["fips"])


def value_quartiles_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles and IQR of assessed value per county code."""
    q = exact_quantiles(
        _props(spark, base_dir), "taxvaluedollarcnt", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["fips"]
    )
    return q.select("fips", F.col("n").cast("long"), "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def land_use_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per land-use code with its description; lookup codes that never occur count 0."""
    t = Tables(spark, base_dir)
    counts = profile.value_counts(t.properties, "propertylandusetypeid", "n")
    lookup = t.propertylandusetype
    joined = counts.join(lookup, "propertylandusetypeid", "full_outer")
    return joined.select(
        "propertylandusetypeid",
        "propertylandusedesc",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def distinct_zips_per_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct zip codes per county code, a missing zip counting once."""
    return profile.distinct_count(_props(spark, base_dir), ["fips"], "regionidzip", "n_zips")


def county_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every numeric parcel column per county code."""
    cols = [c for c in DESCRIBED_COLUMNS if c != "fips"]
    return profile.group_means(_props(spark, base_dir), ["fips"], cols)


def nulls_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and fraction of every parcel column."""
    return profile.nulls_by_column(_props(spark, base_dir))


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present count and percent (for columns with gaps) and missing count of every column."""
    return profile.column_completeness(_props(spark, base_dir))


def row_null_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells of each parcel record."""
    df = _props(spark, base_dir)
    return df.select("id", profile.row_null_count(df).alias("n_missing"))


def nulls_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records miss exactly k columns, for each k."""
    return profile.nulls_by_row(_props(spark, base_dir))


def sparse_column_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which parcel columns are at least half filled."""
    from tractwise.operators.clean import sparse_column_report

    return sparse_column_report(_props(spark, base_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records filling at least three quarters of the columns that are at least half filled."""
    from tractwise.operators.clean import dense_columns, filter_dense_rows

    df = _props(spark, base_dir)
    kept = dense_columns(df, 0.5)
    return filter_dense_rows(df, kept, 0.75)


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile section of the parcel records as one long report."""
    return profile.profile_report(_props(spark, base_dir), DESCRIBED_COLUMNS)


_NUM = ", ".join(NUMERIC_PROPERTY_COLUMNS)
_KEPT_AFTER_DROP = ", ".join(c for c in PROPERTY_COLUMNS if c not in FEATURE_SOURCES)

NUMERIC_ONLY_SQL = f"SELECT {_NUM} FROM properties"
WITHOUT_FEATURE_SOURCES_SQL = f"SELECT {_KEPT_AFTER_DROP} FROM properties"
ONE_RECORD_PER_PARCEL_SQL = "SELECT * FROM properties QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY id) = 1"
RESENT_SALE_COPIES_SQL = """SELECT id, parcelid, logerror, transactiondate, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, parcelid, logerror, transactiondate, recorded_at) AS rn FROM predictions
) WHERE rn > 1"""
SINGLE_UNIT_PARCELS_SQL = f"""SELECT * FROM properties WHERE
  propertylandusetypeid IN ({", ".join(map(str, SINGLE_UNIT_LAND_USES))}) OR unitcnt = 1 OR roomcnt > 0
  OR garagecarcnt > 0 OR bedroomcnt > 0 OR bathroomcnt > 0"""
PLAUSIBLE_PARCELS_SQL = """SELECT * FROM properties WHERE
  bedroomcnt > 0 AND bedroomcnt <= 7 AND bathroomcnt > 0 AND bathroomcnt <= 7 AND regionidzip < 100000
  AND lotsizesquarefeet / 43560.0 < 10 AND calculatedfinishedsquarefeet < 7000
  AND (CASE WHEN taxvaluedollarcnt = 0 THEN taxamount < 0 ELSE taxamount / taxvaluedollarcnt < 0.05 END)"""
LA_MIDCENTURY_PARCELS_SQL = "SELECT * FROM properties WHERE fips = 6037 AND yearbuilt > 1940 AND yearbuilt <= 1960"
PARCELS_BY_VALUE_SQL = """SELECT id, parcelid, taxvaluedollarcnt,
  row_number() OVER (ORDER BY taxvaluedollarcnt ASC NULLS LAST, id) AS position FROM properties"""
FIRST_PARCELS_SQL = "SELECT * FROM properties ORDER BY id LIMIT 5"
TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, "
    f"'{profile.type_name(f.dataType)}' AS data_type, count({f.name}) AS non_null, count(*) AS row_count FROM properties"
    for i, f in enumerate(PROPERTIES.fields)
)


def _describe_sql(columns, by=None):
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        key = f"{by}, " if by else ""
        group = f" GROUP BY {by}" if by else ""
        parts.append(
            f"SELECT {key}'{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM properties{group}"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql(DESCRIBED_COLUMNS)
DESCRIBE_BY_COUNTY_SQL = _describe_sql([c for c in DESCRIBED_COLUMNS if c != "fips"], by="fips")
VALUE_QUARTILES_BY_COUNTY_SQL = """SELECT fips, count(taxvaluedollarcnt) AS n,
  quantile_cont(taxvaluedollarcnt, 0.25) AS q1, quantile_cont(taxvaluedollarcnt, 0.5) AS median,
  quantile_cont(taxvaluedollarcnt, 0.75) AS q3,
  quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25) AS iqr
FROM properties GROUP BY fips"""
LAND_USE_COUNTS_SQL = """WITH c AS (SELECT propertylandusetypeid, count(*) AS n FROM properties
  WHERE propertylandusetypeid IS NOT NULL GROUP BY 1)
SELECT coalesce(c.propertylandusetypeid, l.propertylandusetypeid) AS propertylandusetypeid,
  l.propertylandusedesc, coalesce(c.n, 0) AS n
FROM c FULL OUTER JOIN propertylandusetype l ON c.propertylandusetypeid = l.propertylandusetypeid"""
DISTINCT_ZIPS_PER_COUNTY_SQL = """SELECT fips, count(DISTINCT regionidzip) + max(CASE WHEN regionidzip IS NULL THEN 1 ELSE 0 END) AS n_zips
FROM properties GROUP BY fips"""
COUNTY_MEANS_SQL = "SELECT fips, " + ", ".join(
    f"avg({c}) AS {c}" for c in DESCRIBED_COLUMNS if c != "fips"
) + " FROM properties GROUP BY fips"
NULLS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS num_missing, "
    f"(count(*) - count({c})) / count(*) AS fraction_missing FROM properties"
    for c in PROPERTY_COLUMNS
)
COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) > count({c}) THEN count({c}) ELSE 0 END AS num_present, "
    f"CASE WHEN count(*) > count({c}) THEN round_even(100.0 * count({c}) / count(*), 3) ELSE 0 END AS pct_present, "
    f"count(*) - count({c}) AS num_missing FROM properties"
    for c in PROPERTY_COLUMNS
)
_NULL_SUM = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in PROPERTY_COLUMNS)
ROW_NULL_COUNT_SQL = f"SELECT id, {_NULL_SUM} AS n_missing FROM properties"
NULLS_BY_ROW_SQL = f"""SELECT k AS num_cols_missing, 100.0 * k / {len(PROPERTY_COLUMNS)} AS pct_cols_missing, count(*) AS num_rows
FROM (SELECT {_NULL_SUM} AS k FROM properties) GROUP BY k"""
SPARSE_COLUMN_DECISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, CAST(round_even(0.5 * count(*), 0) AS BIGINT) AS threshold, "
    f"count({c}) >= round_even(0.5 * count(*), 0) AS kept FROM properties"
    for c in PROPERTY_COLUMNS
)
_KEPT = ", ".join(f"count({c}) >= round_even(0.5 * count(*), 0) AS k_{c}" for c in PROPERTY_COLUMNS)
_PRESENT_KEPT = " + ".join(f"CAST(p.{c} IS NOT NULL AND k.k_{c} AS INTEGER)" for c in PROPERTY_COLUMNS)
_K = " + ".join(f"CAST(k.k_{c} AS INTEGER)" for c in PROPERTY_COLUMNS)
DROP_SPARSE_ROWS_SQL = f"""WITH k AS (SELECT {_KEPT} FROM properties)
SELECT p.* FROM properties p, k WHERE ({_PRESENT_KEPT}) >= round_even(0.75 * ({_K}), 0)"""


# Value, size and lot columns whose distributions are charted.
HISTOGRAM_COLUMNS = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt"]


def parcel_value_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of assessed value, living area, lot size and build year, empty bins included."""
    from tractwise.operators.distributions import histogram

    return histogram(_props(spark, base_dir), HISTOGRAM_COLUMNS, bins=bins)


def land_use_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per county land-use code text, commonest first (ties by code)."""
    counts = profile.value_counts(_props(spark, base_dir), "propertycountylandusecode", "n")
    return counts.orderBy(F.col("n").desc(), F.col("propertycountylandusecode"))


LAND_USE_CODE_COUNTS_SQL = """SELECT propertycountylandusecode, count(*) AS n FROM properties
WHERE propertycountylandusecode IS NOT NULL GROUP BY 1"""

_UNIT_RULES = {f"land_use_{code}": f"propertylandusetypeid = {code}" for code in SINGLE_UNIT_LAND_USES}
_FEATURE_RULES = {"unitcnt": "unitcnt = 1"} | {c: f"{c} > 0" for c in ("roomcnt", "garagecarcnt", "bedroomcnt", "bathroomcnt")}


def _rule_counts_sql(name: str, rule: str, others: list[str]) -> str:
    other = " OR ".join(f"coalesce({o}, false)" for o in others)
    return f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {rule}) AS n_records, count(*) FILTER (WHERE ({rule}) AND NOT ({other})) AS n_only FROM properties"


SINGLE_UNIT_RULE_GAINS_SQL = " UNION ALL ".join(
    [_rule_counts_sql(n, r, [o for m, o in (_UNIT_RULES | _FEATURE_RULES).items() if m != n]) for n, r in (_UNIT_RULES | _FEATURE_RULES).items()]
    + [_rule_counts_sql("any_land_use", " OR ".join(_UNIT_RULES.values()), list(_FEATURE_RULES.values()))]
    + [_rule_counts_sql("any_feature", " OR ".join(_FEATURE_RULES.values()), list(_UNIT_RULES.values()))]
)
