import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_matches_sql
from tractwise.plans import extract, maintenance
from tractwise.sources.storage import new_version_path
from tractwise.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_equals_full_snapshot(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(maintenance.snapshot_upsert(spark, base), base, extract.LATEST_SALE_SNAPSHOT_SQL)


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    lookups = extract.lookup_tables(t)
    cutoff = F.lit(datetime.datetime(2017, 7, 1)).cast("timestamp_ntz")
    first = extract.build_snapshot(t.properties, t.predictions.filter(F.col("recorded_at") < cutoff), lookups)
    later = t.predictions.filter(F.col("recorded_at") >= cutoff)
    once = maintenance.merge_sales(first, t.properties, lookups, later)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = maintenance.merge_sales(once, t.properties, lookups, later)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_csv_round_trip_of_properties(spark, sf001):
    original = Counter(map(tuple, Tables(spark, sf001).properties.collect()))
    back = maintenance.csv_roundtrip_properties(spark, sf001)
    assert back.schema == Tables(spark, sf001).properties.schema
    assert Counter(map(tuple, back.collect())) == original


def test_quarantine_and_valid_sales_partition_the_ids(spark, sf001):
    from tractwise.sources.storage import latest_complete_version

    valid = extract.validated_sales(spark, sf001)
    quarantine = spark.read.parquet(latest_complete_version(spark, "quarantine/sales"))
    v = {r.id for r in valid.select("id").collect()}
    q = [r.id for r in quarantine.select("id").collect()]
    assert len(q) == len(set(q))
    assert not v & set(q)
    every = {r.id for r in Tables(spark, sf001).predictions.select("id").distinct().collect()}
    assert v | set(q) == every
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"unknown_parcel"}


def test_left_out_records_and_kept_ones_are_the_snapshot(spark, sf001):
    from tractwise.plans.extract import snapshot
    from tractwise.plans.maintenance import snapshot_without_bad_records
    from tractwise.sources.storage import latest_complete_version

    kept = {tuple(r) for r in snapshot_without_bad_records(spark, sf001).select("id", "prediction_id").collect()}
    left_out = spark.read.parquet(latest_complete_version(spark, "left_out_records"))
    rows = [tuple(r) for r in left_out.collect()]
    bad = {(r["record_id"], r["reason"]) for r in spark.read.parquet(f"{sf001}/bad_records.parquet").collect()}
    everything = {tuple(r) for r in snapshot(spark, sf001).select("id", "prediction_id").collect()}
    assert left_out.columns == ["id", "prediction_id", "reason"] and len(rows) == len(set(rows))
    assert kept | {r[:2] for r in rows} == everything and not kept & {r[:2] for r in rows}
    assert {(r[0], r[2]) for r in rows} <= bad
