"""Customer preparation, scaling and segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.split import SPLIT_56_24_20, SPLIT_81_9_10, split_column
from tractwise.operators import clean, outliers, profile, scale, segment
from tractwise.operators.distributions import histogram
from tractwise.operators.joins import lookup_table
from tractwise.operators.kmeans_batch import fit_many
from tractwise.operators.ranking import dense_codes, encode_column
from tractwise.operators.segment_model import SegmentModel, fit_segments
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import Tables

CUSTOMER_COLUMNS = ["customer_id", "gender", "age", "annual_income", "spending_score"]
SCORE_COLUMNS = ["age", "annual_income", "spending_score"]
GENDER_INDICATORS = {"Female": "gender_female", "Male": "gender_male"}


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).mall_customers


def normalised_gender(column: F.Column) -> F.Column:
    """'Female' or 'Male' whatever the case or surrounding spaces; anything else is NULL."""
    g = F.lower(F.trim(column))
    return F.when(g == "female", F.lit("Female")).when(g == "male", F.lit("Male"))


def clean_customers(df: DataFrame) -> DataFrame:
    """Exact copies once, gender normalised, rows with any NULL dropped."""
    return df.dropDuplicates().withColumn("gender", normalised_gender(F.col("gender"))).na.drop("any")


def complete_rows(df: DataFrame) -> DataFrame:
    """Distinct complete rows (no gender normalisation)."""
    return df.dropDuplicates().na.drop("any")


def with_gender_indicators(df: DataFrame) -> DataFrame:
    """Add 1/0 ``gender_female`` and ``gender_male`` columns."""
    return df.withColumns({name: (F.col("gender") == F.lit(level)).cast("int") for level, name in GENDER_INDICATORS.items()})


def _split(df: DataFrame, params: dict) -> DataFrame:
    return df.withColumn("split", split_column(["customer_id"], params["seed"], params["test_share"], params["validate_share"]))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile report of the customer table, with missing percentages and completeness."""
    return profile.profile_report(_raw(spark, base_dir), SCORE_COLUMNS, completeness=True)


def complete_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows with no missing value; exact copies stay."""
    return clean.drop_incomplete_rows(_raw(spark, base_dir))


def missing_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and percentage (0 to 100) of every customer column."""
    return profile.nulls_by_column(_raw(spark, base_dir), scale=100.0, share_name="percent_missing")


def _encoded(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Columns replaced by codes that all come from ``rows`` as they are, a stored table or a plain scan."""
    out = rows
    for c in columns:
        out = encode_column(out, c, lookup_table(dense_codes(rows, c)))
    return out


def encode_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column replaced by the 0-based rank of its value among the column's distinct values."""
    rows = _raw(spark, base_dir).withColumn("customer_id_code", F.col("customer_id"))
    out = _encoded(rows, ["customer_id_code", "gender", *SCORE_COLUMNS])
    return out.select("customer_id", "customer_id_code", "gender", "age", "annual_income", "spending_score")


def prepare_customers(spark: SparkSession, base_dir: str, drop=(), drop_incomplete: bool = True) -> DataFrame:
    """Listed columns dropped, then sparse columns and rows, then (by default) incomplete rows."""
    return clean.prepare_table(_raw(spark, base_dir), drop=drop, drop_incomplete=drop_incomplete, keep=["customer_id"])


def customer_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete customers, every column rank-coded, split 56/24/20 and min-max scaled from train."""
    df = clean_customers(_raw(spark, base_dir)).withColumn("customer_code", F.col("customer_id"))
    df = _encoded(stored_table(df, "complete_customers"), ["customer_code", "gender", *SCORE_COLUMNS])
    df = _split(df, SPLIT_56_24_20)
    coded = ["customer_code", "gender", "age", "annual_income", "spending_score"]
    scaled = scale.min_max_scale(df, coded)
    return scaled.select("customer_id", "split", *[F.col(c).cast("double").alias(c) for c in coded])


def min_max_scale_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, income and score scaled to train ranges after a 56/24/20 split of distinct complete rows."""
    df = _split(complete_rows(_raw(spark, base_dir)), SPLIT_56_24_20)
    return scale.min_max_scale(df, SCORE_COLUMNS).select("customer_id", "split", *SCORE_COLUMNS)


def standard_scale_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, income and score standardised with train statistics after an 81/9/10 split."""
    df = _split(complete_rows(_raw(spark, base_dir)), SPLIT_81_9_10)
    return scale.standard_scale(df, SCORE_COLUMNS).select("customer_id", "split", *SCORE_COLUMNS)


def customer_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of age, income and score with counts, empty bins included."""
    return histogram(_raw(spark, base_dir), SCORE_COLUMNS, bins=10)


def customer_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the positive upper-fence distances of age, income and score."""
    return outliers.outlier_summary(_raw(spark, base_dir), SCORE_COLUMNS, 1.5)


def _train_points(spark: SparkSession, base_dir: str) -> DataFrame:
    df = with_gender_indicators(_split(clean_customers(_raw(spark, base_dir)), SPLIT_81_9_10))
    train = df.filter(F.col("split") == "train")
    fitted = scale.fit_standard(train, SCORE_COLUMNS)
    zcols = {f"z_{c}": (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s) if s else 1.0) for c, (m, s) in fitted.items()}
    return train.withColumns(zcols)


SEGMENT_FEATURES = ["z_age", "z_annual_income", "z_spending_score", "gender_female", "gender_male"]
RAW_FEATURES = ["age", "annual_income", "spending_score", "gender_female", "gender_male"]
PROFILE_COLUMNS = ["age", "annual_income", "spending_score", "gender_female", "gender_male"]


def _segment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_gender_indicators(_split(clean_customers(_raw(spark, base_dir)), SPLIT_81_9_10))


def train_segments(spark: SparkSession, base_dir: str, k: int = 4) -> str:
    """Learn ``k`` segments from train customers, numbered by mean age, and store them as a model; returns its folder."""
    train = _segment_rows(spark, base_dir).filter(F.col("split") == "train")
    return fit_segments(train, SCORE_COLUMNS, list(GENDER_INDICATORS.values()), k, "age").store(spark, "models/customer_segments")


def customer_segments(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Train customers with their segment, from a stored ``model`` or one that is learned and stored now."""
    segments = SegmentModel.load(spark, model or train_segments(spark, base_dir))
    train = _segment_rows(spark, base_dir).filter(F.col("split") == "train")
    return train.select("customer_id", segments.assign().alias("cluster"), *(F.col(c).cast("int").alias(c) for c in PROFILE_COLUMNS))


def new_customer_segments(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Validate and test customers with the segment they fall into, learned without them.

    A later job passes the folder that :func:`train_segments` returned and reads the stored model alone.
    """
    segments = SegmentModel.load(spark, model or train_segments(spark, base_dir))
    others = _segment_rows(spark, base_dir).filter(F.col("split") != "train")
    return others.select("customer_id", "split", segments.assign().alias("cluster"))


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean of every numeric customer column per segment, in original units."""
    return segment.cluster_profile(customer_segments(spark, base_dir), "cluster", PROFILE_COLUMNS)


def scaling_comparison(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Profiles of the clusters found on standardised and on raw features, side by side.

    Both variants' restarts are fitted together, sharing every pass over the rows.
    """
    points = _train_points(spark, base_dir)
    columns = list(dict.fromkeys(SEGMENT_FEATURES + RAW_FEATURES))
    points = points.withColumns({f: F.col(f).cast("double") for f in columns})
    variants = {"scaled": (SEGMENT_FEATURES, "z_age"), "raw": (RAW_FEATURES, "age")}
    configs = [(k, seed + r, feats) for feats, _ in variants.values() for r in range(restarts)]
    fits = fit_many(points, columns, configs)
    parts = []
    for v, (name, (feats, order_feature)) in enumerate(variants.items()):
        own = fits[v * restarts:(v + 1) * restarts]
        best = segment.best_per_k(own)[k]
        clustering = segment.relabel_by(segment.Clustering(k, list(feats), best.centers, best.inertia, best.sizes), order_feature)
        labelled = points.withColumn("cluster", clustering.assign())
        parts.append(segment.cluster_profile(labelled, "cluster", PROFILE_COLUMNS).withColumn("variant", F.lit(name)))
    both = parts[0].unionByName(parts[1])
    return both.select("variant", "cluster", "size", *PROFILE_COLUMNS)


def customer_elbow_curve(spark: SparkSession, base_dir: str, restarts: int = 10) -> DataFrame:
    """Within-cluster sum of squares for k = 1..11 over all complete customers."""
    df = with_gender_indicators(clean_customers(_raw(spark, base_dir)))
    fitted = scale.fit_standard(df, SCORE_COLUMNS)
    zcols = {f"z_{c}": (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s) if s else 1.0) for c, (m, s) in fitted.items()}
    points = df.withColumns(zcols).withColumns({f: F.col(f).cast("double") for f in ["gender_female", "gender_male"]})
    curve = segment.elbow_curve(points, SEGMENT_FEATURES, range(1, 12), restarts=restarts)
    return spark.createDataFrame([(int(k), float(v)) for k, v in curve], "k int, inertia double")


_CLEAN_SQL = """(SELECT customer_id,
    CASE lower(trim(gender)) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' END AS gender,
    age, annual_income, spending_score
  FROM (SELECT DISTINCT * FROM mall_customers))"""
_COMPLETE_SQL = "(SELECT DISTINCT * FROM mall_customers WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND annual_income IS NOT NULL AND spending_score IS NOT NULL)"


def _split_sql(seed: int, test: float, validate: float) -> str:
    u = f"CAST(('0x' || substr(md5('{seed}:' || CAST(customer_id AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE) / 1152921504606846976.0"
    return f"CASE WHEN {u} < {test} THEN 'test' WHEN {u} < {test + validate} THEN 'validate' ELSE 'train' END"


COMPLETE_CUSTOMERS_SQL = """SELECT * FROM mall_customers WHERE customer_id IS NOT NULL AND gender IS NOT NULL
  AND age IS NOT NULL AND annual_income IS NOT NULL AND spending_score IS NOT NULL"""
MISSING_PERCENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS num_missing, 100.0 * (count(*) - count({c})) / count(*) AS percent_missing FROM mall_customers"
    for c in CUSTOMER_COLUMNS
)


def _code_sql(c: str, source: str = "mall_customers") -> str:
    return (
        f"coalesce((SELECT CAST(count(*) AS INTEGER) FROM (SELECT DISTINCT {c} AS v FROM {source} WHERE {c} IS NOT NULL) d "
        f"WHERE d.v < t.{c}), -1)"
    )


ENCODE_ALL_COLUMNS_SQL = f"""SELECT customer_id,
  CASE WHEN customer_id IS NULL THEN -1 ELSE {_code_sql('customer_id')} END AS customer_id_code,
  CASE WHEN gender IS NULL THEN -1 ELSE {_code_sql('gender')} END AS gender,
  CASE WHEN age IS NULL THEN -1 ELSE {_code_sql('age')} END AS age,
  CASE WHEN annual_income IS NULL THEN -1 ELSE {_code_sql('annual_income')} END AS annual_income,
  CASE WHEN spending_score IS NULL THEN -1 ELSE {_code_sql('spending_score')} END AS spending_score
FROM mall_customers t"""


def _minmax_sql(source: str, split: str, columns, select_as) -> str:
    mins = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in columns)
    scaled = ", ".join(
        f"(CAST({c} AS DOUBLE) - lo_{c}) / (CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END) AS {a}"
        for c, a in zip(columns, select_as)
    )
    return (
        f"WITH s AS (SELECT *, {split} AS split FROM {source}),\n"
        f"m AS (SELECT {mins} FROM s WHERE split = 'train')\n"
        f"SELECT customer_id, split, {scaled} FROM s, m"
    )


MIN_MAX_SCALE_CUSTOMERS_SQL = _minmax_sql(_COMPLETE_SQL, _split_sql(123, 0.2, 0.24), SCORE_COLUMNS, SCORE_COLUMNS)
STANDARD_SCALE_CUSTOMERS_SQL = f"""WITH s AS (SELECT *, {_split_sql(13, 0.1, 0.09)} AS split FROM {_COMPLETE_SQL}),
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCORE_COLUMNS)} FROM s WHERE split = 'train')
SELECT customer_id, split, {", ".join(f"({c} - m_{c}) / (CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END) AS {c}" for c in SCORE_COLUMNS)} FROM s, m"""
_REMAINING_SQL = f"""(SELECT * FROM {_CLEAN_SQL} WHERE gender IS NOT NULL AND age IS NOT NULL
  AND annual_income IS NOT NULL AND spending_score IS NOT NULL)"""
_CODED_SQL = f"""(SELECT customer_id,
  {_code_sql('customer_id', _REMAINING_SQL + ' c0')} AS customer_code,
  {_code_sql('gender', _REMAINING_SQL + ' c1')} AS gender_code,
  {_code_sql('age', _REMAINING_SQL + ' c2')} AS age_code,
  {_code_sql('annual_income', _REMAINING_SQL + ' c3')} AS annual_income_code,
  {_code_sql('spending_score', _REMAINING_SQL + ' c4')} AS spending_score_code
FROM {_REMAINING_SQL} t)"""
CUSTOMER_DATASET_SQL = _minmax_sql(
    _CODED_SQL,
    _split_sql(123, 0.2, 0.24),
    ["customer_code", "gender_code", "age_code", "annual_income_code", "spending_score_code"],
    ["customer_code", "gender", "age", "annual_income", "spending_score"],
)


def _hist_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS lower, lo + b.bin * w + w AS upper,
  (SELECT count(*) FROM mall_customers WHERE {c} IS NOT NULL AND least(floor(({c} - lo) / w), 9) = b.bin) AS n
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
  (CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE max({c}) - min({c}) END) / 10.0 AS w FROM mall_customers) r,
  (SELECT range AS bin FROM range(10)) b"""


CUSTOMER_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_hist_sql(c) for c in SCORE_COLUMNS)


def _outlier_summary_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, count(d) AS count, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min,
  quantile_cont(d, 0.25) AS q25, quantile_cont(d, 0.5) AS q50, quantile_cont(d, 0.75) AS q75, max(d) AS max
FROM (SELECT CASE WHEN {c} - fence > 0 THEN {c} - fence END AS d FROM mall_customers,
  (SELECT quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS fence FROM mall_customers))"""


CUSTOMER_OUTLIER_SUMMARY_SQL = "\nUNION ALL\n".join(_outlier_summary_sql(c) for c in SCORE_COLUMNS)
