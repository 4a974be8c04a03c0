import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tractwise.plans import extract

CASES = [
    (extract.latest_sale_snapshot, extract.LATEST_SALE_SNAPSHOT_SQL),
    (extract.latest_sale_snapshot_2017, extract.LATEST_SALE_SNAPSHOT_2017_SQL),
    (extract.cached_snapshot, extract.LATEST_SALE_SNAPSHOT_SQL),
    (extract.records_with_descriptions, extract.RECORDS_WITH_DESCRIPTIONS_SQL),
    (extract.parcel_sales, extract.PARCEL_SALES_SQL),
    (extract.latest_sale_per_parcel, extract.LATEST_SALE_PER_PARCEL_SQL),
    (extract.parcels_with_latest_sale, extract.PARCELS_WITH_LATEST_SALE_SQL),
    (extract.orphan_sales, extract.ORPHAN_SALES_SQL),
    (extract.known_parcel_records, extract.KNOWN_PARCEL_RECORDS_SQL),
    (extract.last_sale_date, extract.LAST_SALE_DATE_SQL),
    (extract.sales_in_2017, extract.SALES_IN_2017_SQL),
    (extract.located_parcels, extract.LOCATED_PARCELS_SQL),
    (extract.renamed_extract, extract.RENAMED_EXTRACT_SQL),
    (extract.validated_sales, extract.VALIDATED_SALES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:2], ids=["snapshot_odd", "snapshot_2017_odd"])
def test_odd_rows(spark, query, sql):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_matches_sql(query(spark, odd), odd, sql)


def test_cached_snapshot_reuses_complete_copy(spark, sf0001):
    first = extract.cached_snapshot(spark, sf0001, refresh=True)
    n = first.count()
    again = extract.cached_snapshot(spark, sf0001)
    assert again.count() == n
    assert set(first.inputFiles()) == set(again.inputFiles())
    rebuilt = extract.cached_snapshot(spark, sf0001, refresh=True)
    assert set(rebuilt.inputFiles()) != set(first.inputFiles())


def test_cached_snapshot_skips_partial_copy(spark, sf0001, tmp_path):
    from tractwise.sources import storage
    from tractwise.sources.stored import source_fingerprint

    good = extract.cached_snapshot(spark, sf0001, refresh=True)
    table = f"extracts/latest_sale_snapshot/src-{source_fingerprint(sf0001)}"
    partial = storage.new_version_path(spark, table)
    spark.range(3).write.parquet(partial)
    marker = partial.replace("file:", "") + "/_SUCCESS"
    import os

    os.remove(marker)
    served = extract.cached_snapshot(spark, sf0001)
    assert set(served.inputFiles()) == set(good.inputFiles())


def test_drop_unknown_column_is_error(spark, sf0001):
    from tractwise.operators.columns import drop_columns
    from tractwise.sources.tables import Tables

    with pytest.raises(ValueError):
        drop_columns(Tables(spark, sf0001).properties, ["no_such_column"])


def test_latest_per_key_keeps_ties_and_skips_nulls(spark):
    from tractwise.operators.relational import latest_per_key

    # Sale rows made up for the test: a tie on the latest date, a NULL date and a NULL key.
    df = spark.createDataFrame(
        [(1, 1, "2017-01-01"), (2, 1, "2017-01-01"), (3, 1, "2016-01-01"), (4, 2, None), (5, None, "2017-05-05")],
        "id long, k long, d string",
    ).withColumn("d", F.to_date("d"))
    got = sorted(r.id for r in latest_per_key(df, "k", "d").collect())
    assert got == [1, 2]
