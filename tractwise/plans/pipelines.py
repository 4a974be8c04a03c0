"""End-to-end preparation pipelines over the latest-sale snapshot.

Each fitting step (kept columns, modes, medians, codes, caps, scaling ranges)
is one aggregate over train rows; the split snapshot is checkpointed once to
the shared checkpoint folder so those aggregates and the final result read
the same stored rows instead of recomputing the extract each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import COUNTY_INDICATORS
from tractwise.functions.split import SPLIT_56_24_20, split_column
from tractwise.operators import clean, scale, segment
from tractwise.operators.columns import drop_columns
from tractwise.operators.features import county_indicators, county_label, derived_features, micro_to_degrees
from tractwise.operators.joins import lookup_table
from tractwise.operators.outliers import grouped_iqr_filter
from tractwise.operators.ranking import codes_per_group, dense_codes, encode_column
from tractwise.operators.relational import align_columns
from tractwise.operators.segment_model import fit_segments
from tractwise.plans.extract import snapshot
from tractwise.plans.parcels import FEATURE_SOURCES
from tractwise.sources.roles import CODE, COUNT, FLAG, MEASURE, PLACE, TEXT, YEAR, columns_with_role
from tractwise.sources.storage import ensure_checkpoint_dir
from tractwise.sources.stored import stored_table
from tractwise.sources.tables import Tables

KEYS = ["id", "prediction_id"]
TARGET = "logerror"

#: Columns in which a sold parcel may be extreme for its county, besides all derived features.
CHECKED_COLUMNS = [TARGET, "bathroomcnt", "calculatedfinishedsquarefeet"]

def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def normalize_records(df: DataFrame, derive: bool = True, drop_sources: bool = True) -> DataFrame:
    """County label in place of fips, 'None' for a missing heating type, and (by default)
    degrees, derived features and the drop of the columns they replace."""
    out = df.withColumn("county", county_label()).drop("fips")
    out = out.withColumn("heatingorsystemdesc", F.coalesce(F.col("heatingorsystemdesc"), F.lit("None")))
    if derive:
        out = out.withColumns({"latitude": micro_to_degrees(F.col("latitude")), "longitude": micro_to_degrees(F.col("longitude"))})
        out = out.withColumns(derived_features())
        if drop_sources:
            out = drop_columns(out, FEATURE_SOURCES)
    return out


def _with_split(df: DataFrame) -> DataFrame:
    p = SPLIT_56_24_20
    return df.withColumn("split", split_column(KEYS, p["seed"], p["test_share"], p["validate_share"]))


def normalized_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot labelled, filled, in degrees and with derived features."""
    return normalize_records(snapshot(spark, base_dir))


def features_without_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised snapshot rows without those extreme for their county in a checked column.

    Only keys and checked columns take part in the check; the rows that pass get their other columns back.
    """
    rows = stored_table(normalized_parcels(spark, base_dir), "normalized_parcels")
    checked = [*CHECKED_COLUMNS, *derived_features()]
    kept = grouped_iqr_filter(rows.select(*KEYS, "county", *checked), checked, ["county"])
    return align_columns(kept.select(KEYS), rows, KEYS).select(rows.columns)


def exploration_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled snapshot, sparse columns and rows pruned, split, then gaps filled from train rows.

    Codes, places and years take their commonest value, counts and measures their median.
    """
    df = normalize_records(snapshot(spark, base_dir), derive=False)
    df = clean.prepare_table(df, keep=KEYS)
    df = _checkpointed(_with_split(df))
    df = clean.impute_mode(df, columns_with_role(df, [CODE, PLACE, YEAR]))
    return clean.impute_median(df, columns_with_role(df, [COUNT, MEASURE], but=[TARGET]))


def exploration_scaled_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric columns of the exploration dataset scaled to their train range in every split."""
    df = _checkpointed(exploration_dataset(spark, base_dir))
    numeric = columns_with_role(df, [CODE, PLACE, FLAG, YEAR, COUNT, MEASURE], but=[TARGET])
    return scale.min_max_scale(df, numeric).select(*KEYS, "split", *numeric, TARGET)


def prune_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split snapshot with sparse columns and rows dropped by counts from train rows."""
    df = _checkpointed(_with_split(snapshot(spark, base_dir)))
    return clean.prune_splits(df, "split", keep=KEYS)


def modeling_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features and target per split from the snapshot.

    Columns too sparse in train rows go first. Features are derived before gaps are filled, so ratios have medians of
    their own. Years and counts become whole numbers. Places, dates and the columns
    that features replace stay out: they name a parcel rather than describe it, or say the same twice.
    """
    df = normalize_records(snapshot(spark, base_dir).withColumns(county_indicators()), drop_sources=False)
    df = df.select(*KEYS, TARGET, *columns_with_role(df, [TEXT, CODE, FLAG, YEAR, COUNT, MEASURE], but=[TARGET]))
    df = _checkpointed(_with_split(df))
    data = [c for c in df.columns if c not in (*KEYS, "split", TARGET)]
    dense = clean.dense_columns(df.filter(F.col("split") == "train"), 0.5, data)
    df = df.select(*KEYS, "split", TARGET, *dense)
    df = clean.impute_median(df, columns_with_role(df, [YEAR, COUNT, MEASURE], but=[TARGET, *COUNTY_INDICATORS.values()]))
    df = df.withColumns({c: F.col(c).cast("long") for c in columns_with_role(df, [YEAR, COUNT])})
    features = [c for c in df.columns if c not in (*KEYS, "split", TARGET, *FEATURE_SOURCES)]
    return df.select(*KEYS, "split", *features, TARGET)


def model_matrix(spark: SparkSession, base_dir: str, per_split: bool = False) -> DataFrame:
    """All-numeric features: categories coded from train, infinite ratios capped, min-max scaled from train.

    With ``per_split`` the category codes and the infinity cap are worked out
    within each split instead (so splits can disagree); scaling stays fitted
    on train.
    """
    return numeric_matrix(_checkpointed(modeling_dataset(spark, base_dir)), per_split)


def numeric_matrix(df: DataFrame, per_split: bool = False) -> DataFrame:
    """Every text column of a split table coded, infinite values capped and all features scaled from train rows."""
    features = [c for c in df.columns if c not in (*KEYS, "split", TARGET)]
    types = dict(df.dtypes)
    train = df.filter(F.col("split") == "train")
    for c in [c for c in features if types[c] == "string"]:
        if per_split:
            df = codes_per_group(df, c, ["split"])
        else:
            df = encode_column(df, c, lookup_table(dense_codes(train, c)))
    ratios = [c for c in features if types[c] == "double"]
    if ratios:
        df = clean.cap_infinite(df, ratios, by=["split"]) if per_split else clean.cap_infinite(df, ratios, fit_rows=train)
    scaled = scale.min_max_scale(df, features)
    return scaled.select(*KEYS, "split", *[F.col(c).cast("double").alias(c) for c in features])


def located_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records with both coordinates."""
    return Tables(spark, base_dir).properties.select("id", "latitude", "longitude").na.drop(subset=["latitude", "longitude"])


def parcel_location_clusters(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Located records in ``k`` k-means clusters of standardised coordinates, numbered by mean longitude."""
    records = located_records(spark, base_dir)
    model = fit_segments(records, ["latitude", "longitude"], [], k, "longitude")
    cluster = model.assign() if model.centers else F.lit(None).cast("int")
    return records.select("id", "latitude", "longitude", cluster.alias("cluster"))


def parcel_location_elbow_curve(spark: SparkSession, base_dir: str, restarts: int = 10) -> DataFrame:
    """Within-cluster sum of squares for k = 1..11 over standardised coordinates of all located records."""
    columns = ["latitude", "longitude"]
    records = located_records(spark, base_dir)
    points = scale.apply_standard(records, scale.fit_standard(records, columns)).select(*columns)
    curve = segment.elbow_curve(points, columns, range(1, 12), restarts=restarts)
    return spark.createDataFrame([(int(k), float(v)) for k, v in curve], "k int, inertia double")
