"""The parcel extract: each parcel record with its latest sale and type descriptions.

This is the entry point of the property work. Sales are de-duplicated by id
(re-sent rows are copies), each parcel's latest sale date is found with a
partial aggregate, the tied sales on that date are matched back on
(parcel, date), and the parcel records are joined to them and enriched with
the seven small type lookups. Only located records (both coordinates) are
kept. The list of known parcels neither adds nor removes rows, so it is not
joined at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import rename_by_position
from tractwise.operators.relational import (
    anti_join,
    distinct_by,
    enrich_lookups,
    group_max,
    latest_per_key,
    semi_join,
)
from tractwise.sources.schemas import EXTRACT_PROPERTY_COLUMNS, LOOKUP_DESCRIPTIONS, LOOKUPS
from tractwise.sources.stored import cached_build, source_fingerprint, stored_table
from tractwise.sources.tables import Tables

SALE_COLUMNS = ["prediction_id", "logerror", "transactiondate"]
SNAPSHOT_COLUMNS = EXTRACT_PROPERTY_COLUMNS + SALE_COLUMNS + LOOKUP_DESCRIPTIONS


def distinct_sales(predictions: DataFrame) -> DataFrame:
    """One row per sale id; rows with the same id are copies of one record."""
    return distinct_by(predictions, ["id"])


def latest_sales(predictions: DataFrame) -> DataFrame:
    """Each parcel's sales on its latest sale date, one row per sale id, ties kept."""
    return distinct_sales(latest_per_key(predictions, "parcelid", "transactiondate"))


def located(properties: DataFrame) -> DataFrame:
    """Records with both coordinates."""
    return properties.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def lookup_tables(tables: Tables) -> list[tuple[DataFrame, str, str]]:
    """The seven type lookups as ``(table, code, description)`` triples."""
    return [(getattr(tables, table), code, desc) for table, code, desc in LOOKUPS]


def sold_records(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Located parcel records, all columns, joined to the given sale rows."""
    sale_side = sales.select(
        F.col("parcelid").alias("__sale_parcel"),
        F.col("id").alias("prediction_id"),
        "logerror",
        "transactiondate",
    )
    return located(properties).join(sale_side, F.col("parcelid") == F.col("__sale_parcel"), "inner").drop("__sale_parcel")


def snapshot_from_sales(properties: DataFrame, sales: DataFrame, lookups) -> DataFrame:
    """Located parcel records joined to the given sale rows, with descriptions."""
    joined = sold_records(properties, sales)
    return enrich_lookups(joined, lookups).select(*SNAPSHOT_COLUMNS)


def build_snapshot(
    properties: DataFrame,
    predictions: DataFrame,
    lookups,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The latest-sale snapshot; ``start``/``end`` keep only latest sales dated in range.

    The date range applies after the latest date is found, so a parcel whose
    latest sale falls outside the range gives no row.
    """
    sales = latest_sales(predictions)
    if start is not None or end is not None:
        d = F.col("transactiondate")
        cond = F.lit(True)
        if start is not None:
            cond = cond & (d >= F.to_date(F.lit(start)))
        if end is not None:
            cond = cond & (d <= F.to_date(F.lit(end)))
        sales = sales.filter(cond)
    return snapshot_from_sales(properties, sales, lookups)


def snapshot(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The latest-sale snapshot of the tables in ``base_dir`` (optionally for a latest-sale date range)."""
    t = Tables(spark, base_dir)
    return build_snapshot(t.properties, t.predictions, lookup_tables(t), start, end)


def latest_sold_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot's rows with every parcel column and without descriptions, for jobs that need no lookup."""
    t = Tables(spark, base_dir)
    return sold_records(t.properties, latest_sales(t.predictions))


def latest_sale_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the snapshot, store it as a table and return the stored rows."""
    return stored_table(snapshot(spark, base_dir), "latest_sale_snapshot")


def latest_sale_snapshot_2017(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot of parcels whose latest sale is dated in calendar 2017, stored as a table."""
    df = snapshot(spark, base_dir, start="2017-01-01", end="2017-12-31")
    return stored_table(df, "latest_sale_snapshot_2017")


def cached_snapshot(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The snapshot served from its stored copy, rebuilt when absent, partial or refreshed.

    Each source folder has its own stored copy.
    """
    table = f"extracts/latest_sale_snapshot/src-{source_fingerprint(base_dir)}"
    return cached_build(spark, table, lambda: snapshot(spark, base_dir), refresh=refresh)


def records_with_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parcel record with the seven type descriptions; unmatched codes give NULL."""
    t = Tables(spark, base_dir)
    enriched = enrich_lookups(t.properties, lookup_tables(t))
    return enriched.select(*EXTRACT_PROPERTY_COLUMNS, *LOOKUP_DESCRIPTIONS)


def parcel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parcel record joined to every distinct sale of its parcel."""
    t = Tables(spark, base_dir)
    sales = distinct_sales(t.predictions).select(
        F.col("parcelid").alias("__sale_parcel"),
        F.col("id").alias("prediction_id"),
        "logerror",
        "transactiondate",
        "recorded_at",
    )
    joined = t.properties.join(sales, F.col("parcelid") == F.col("__sale_parcel"), "inner")
    return joined.select(*EXTRACT_PROPERTY_COLUMNS, "prediction_id", "logerror", "transactiondate", "recorded_at")


def latest_sale_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parcel's distinct sales on its latest sale date, ties kept."""
    t = Tables(spark, base_dir)
    return latest_sales(t.predictions).select(
        "parcelid", F.col("id").alias("prediction_id"), "transactiondate", "logerror", "recorded_at"
    )


def parcels_with_latest_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parcel record, with its latest sales when it has any (left join)."""
    t = Tables(spark, base_dir)
    sales = latest_sales(t.predictions).select(
        F.col("parcelid").alias("__sale_parcel"),
        F.col("id").alias("prediction_id"),
        "logerror",
        "transactiondate",
    )
    joined = t.properties.join(sales, F.col("parcelid") == F.col("__sale_parcel"), "left")
    return joined.select(*EXTRACT_PROPERTY_COLUMNS, *SALE_COLUMNS)


def orphan_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales whose parcel has no parcel record."""
    t = Tables(spark, base_dir)
    return distinct_sales(anti_join(t.predictions, t.properties, "parcelid"))


def known_parcel_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records whose parcel is on the list of known parcels."""
    t = Tables(spark, base_dir)
    return semi_join(t.properties, t.unique_properties, "parcelid")


def last_sale_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest sale date of every parcel with sales."""
    t = Tables(spark, base_dir)
    return group_max(t.predictions, "parcelid", "transactiondate", "last_sale_date")


def sales_in_2017(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows dated in calendar 2017, copies kept."""
    t = Tables(spark, base_dir)
    d = F.col("transactiondate")
    return t.predictions.filter(d.between(F.to_date(F.lit("2017-01-01")), F.to_date(F.lit("2017-12-31"))))


def located_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records that have both coordinates."""
    return located(Tables(spark, base_dir).properties)


def renamed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw record-to-sale join, whose two ``id`` and ``parcelid`` columns are renamed by position."""
    t = Tables(spark, base_dir)
    p, s = t.properties.alias("p"), t.predictions.alias("s")
    raw = p.join(s, F.col("p.parcelid") == F.col("s.parcelid"), "inner").select(
        *[F.col(f"p.{c}") for c in EXTRACT_PROPERTY_COLUMNS],
        F.col("s.id"),
        F.col("s.parcelid"),
        F.col("s.logerror"),
        F.col("s.transactiondate"),
    )
    names = EXTRACT_PROPERTY_COLUMNS + ["prediction_id", "sale_parcelid", "logerror", "transactiondate"]
    return rename_by_position(raw, names)


def validated_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales of known parcels, stored as a table; others go to a quarantine.

    A sale is valid when its parcel has at least one parcel record. Each
    invalid sale is written once to the quarantine table with the reason
    ``unknown_parcel``.
    """
    t = Tables(spark, base_dir)
    sales = distinct_sales(t.predictions)
    invalid = anti_join(sales, t.properties, "parcelid").withColumn("reason", F.lit("unknown_parcel"))
    stored_table(invalid, "quarantine/sales")
    valid = semi_join(sales, t.properties, "parcelid")
    return stored_table(valid, "validated_sales")


# DuckDB statements stating the same results over views named after the tables.
_P = ", ".join(f"p.{c}" for c in EXTRACT_PROPERTY_COLUMNS)
_DESCS = ", ".join(f"{code[:3]}{i}.{desc}" for i, (_, code, desc) in enumerate(LOOKUPS))
_LOOKUP_JOINS = "\n".join(
    f"LEFT JOIN {table} {code[:3]}{i} ON p.{code} = {code[:3]}{i}.{code}" for i, (table, code, _) in enumerate(LOOKUPS)
)
_LATEST_CTE = """
WITH s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate, recorded_at FROM predictions),
m AS (SELECT parcelid, max(transactiondate) AS d FROM s GROUP BY parcelid),
l AS (SELECT s.* FROM s JOIN m ON s.parcelid = m.parcelid AND s.transactiondate = m.d)
"""

LATEST_SALE_SNAPSHOT_SQL = f"""{_LATEST_CTE}
SELECT {_P}, l.id AS prediction_id, l.logerror, l.transactiondate, {_DESCS}
FROM properties p JOIN l ON p.parcelid = l.parcelid
{_LOOKUP_JOINS}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""

LATEST_SOLD_RECORDS_SQL = f"""{_LATEST_CTE}
SELECT p.*, l.logerror FROM properties p JOIN l ON p.parcelid = l.parcelid
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL"""

LATEST_SALE_SNAPSHOT_2017_SQL = f"""SELECT * FROM ({LATEST_SALE_SNAPSHOT_SQL})
WHERE transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'"""

RECORDS_WITH_DESCRIPTIONS_SQL = f"""SELECT {_P}, {_DESCS}
FROM properties p
{_LOOKUP_JOINS}"""

PARCEL_SALES_SQL = f"""WITH s AS (SELECT DISTINCT * FROM predictions)
SELECT {_P}, s.id AS prediction_id, s.logerror, s.transactiondate, s.recorded_at
FROM properties p JOIN s ON p.parcelid = s.parcelid"""

LATEST_SALE_PER_PARCEL_SQL = f"""{_LATEST_CTE}
SELECT parcelid, id AS prediction_id, transactiondate, logerror, recorded_at FROM l"""

PARCELS_WITH_LATEST_SALE_SQL = f"""{_LATEST_CTE}
SELECT {_P}, l.id AS prediction_id, l.logerror, l.transactiondate
FROM properties p LEFT JOIN l ON p.parcelid = l.parcelid"""

ORPHAN_SALES_SQL = """SELECT DISTINCT * FROM predictions
WHERE parcelid NOT IN (SELECT parcelid FROM properties WHERE parcelid IS NOT NULL)"""

KNOWN_PARCEL_RECORDS_SQL = """SELECT * FROM properties
WHERE parcelid IN (SELECT parcelid FROM unique_properties)"""

LAST_SALE_DATE_SQL = "SELECT parcelid, max(transactiondate) AS last_sale_date FROM predictions GROUP BY parcelid"

SALES_IN_2017_SQL = """SELECT * FROM predictions
WHERE transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'"""

LOCATED_PARCELS_SQL = "SELECT * FROM properties WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

RENAMED_EXTRACT_SQL = f"""SELECT {_P}, s.id AS prediction_id, s.parcelid AS sale_parcelid, s.logerror, s.transactiondate
FROM properties p JOIN predictions s ON p.parcelid = s.parcelid"""

VALIDATED_SALES_SQL = """SELECT DISTINCT * FROM predictions
WHERE parcelid IN (SELECT parcelid FROM properties)"""

