"""Keeping the stored snapshot current, and round trips through external formats."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.period_counts import counts_by_period, merged_summaries, month_summaries
from tractwise.operators.relational import exclude_rows
from tractwise.plans.extract import (
    LATEST_SALE_SNAPSHOT_SQL,
    build_snapshot,
    distinct_sales,
    latest_sales,
    lookup_tables,
    snapshot,
    snapshot_from_sales,
)
from tractwise.sources.bucketed import BucketedTable
from tractwise.sources.csv_io import export_csv, read_csv
from tractwise.sources.schemas import PROPERTIES
from tractwise.sources.storage import storage_root
from tractwise.sources.stored import stored_table, write_table
from tractwise.sources.tables import Tables

SALE_FIELDS = ["id", "parcelid", "logerror", "transactiondate"]


def merge_sales(stored: DataFrame, properties: DataFrame, lookups, new_sales: DataFrame) -> DataFrame:
    """Merge newly recorded sales into a stored snapshot by parcel.

    For every parcel with new sales, the latest date is taken over its stored
    latest sales and the new ones: a later date replaces the parcel's rows,
    a tied date adds the new sales, an earlier one changes nothing, and a new
    parcel is added. Parcels without new sales keep their rows untouched.
    Re-sent copies count once, so merging the same batch twice changes nothing.
    """
    batch = distinct_sales(new_sales).select(*SALE_FIELDS)
    touched = batch.select(F.col("parcelid").alias("__touched")).distinct()
    stored_sales = stored.select("parcelid", F.col("prediction_id").alias("id"), "logerror", "transactiondate")
    prior = stored_sales.join(touched, F.col("parcelid") == F.col("__touched"), "left_semi")
    combined = prior.select(*SALE_FIELDS).unionByName(batch)
    rebuilt = snapshot_from_sales(properties, latest_sales(combined), lookups)
    kept = stored.join(touched, F.col("parcelid") == F.col("__touched"), "left_anti")
    return kept.unionByName(rebuilt.select(*stored.columns))


def snapshot_without_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-sale snapshot without records known to be wrong.

    What is left out goes to the stored table ``left_out_records`` with every distinct reason.
    """
    rows = stored_table(snapshot(spark, base_dir), "snapshot_to_clean")
    bad = Tables(spark, base_dir).bad_records.select(F.col("record_id").alias("id"), "reason").distinct()
    write_table(rows.select("id", "prediction_id").join(bad, "id"), "left_out_records")
    return exclude_rows(rows, bad, ["id"]).select(rows.columns)


def snapshot_upsert(spark: SparkSession, base_dir: str, cutoff: str = "2017-07-01 00:00:00") -> DataFrame:
    """Store the snapshot of sales recorded before ``cutoff``, merge the later ones, return the stored table.

    The snapshot lies in buckets by parcel; a merge rewrites those with newly sold parcels only.
    """
    t = Tables(spark, base_dir)
    lookups = lookup_tables(t)
    when = F.lit(datetime.datetime.fromisoformat(cutoff)).cast("timestamp_ntz")
    early = build_snapshot(t.properties, t.predictions.filter(F.col("recorded_at") < when), lookups)
    later = t.predictions.filter(F.col("recorded_at") >= when)
    table = BucketedTable(spark, f"{storage_root(spark)}/snapshots/latest_sale/run-{uuid.uuid4().hex[:12]}", "parcelid", early.schema)
    table.update(early, lambda _, rows: rows)
    table.update(later, lambda stored, sales: merge_sales(stored, t.properties, lookups, sales))
    return table.read()


def csv_roundtrip_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel records exported to CSV and read back under the declared schema."""
    path = export_csv(Tables(spark, base_dir).properties, "exports/properties_csv")
    return read_csv(spark, path, PROPERTIES)


def sold_parcels_by_period(spark: SparkSession, base_dir: str, cutoff: str = "2017-07-01 00:00:00") -> DataFrame:
    """Estimated numbers of sales and of different parcels sold per month, quarter, year and overall.

    Summaries of the sales recorded before ``cutoff`` are stored, those of later sales are added to them, and all periods
    come from the stored summaries alone.
    """
    counted = {"approx_sales": "id", "approx_parcels": "parcelid"}
    sales = Tables(spark, base_dir).predictions
    early = F.coalesce(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))
    stored = stored_table(month_summaries(sales.where(early), "transactiondate", counted), "sales_by_month")
    later = month_summaries(sales.where(~early), "transactiondate", counted)
    return counts_by_period(stored_table(merged_summaries(stored, later), "sales_by_month"))


SNAPSHOT_WITHOUT_BAD_RECORDS_SQL = f"SELECT * FROM ({LATEST_SALE_SNAPSHOT_SQL}) WHERE id NOT IN (SELECT record_id FROM bad_records WHERE record_id IS NOT NULL)"
