import datetime
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tractwise.operators.relational import latest_per_key
from tractwise.sources.schemas import PREDICTIONS
from tractwise.streaming.latest_sale import run_latest_sale_stream
from tractwise.streaming.monthly_sales import run_monthly_sales_stream

D = datetime.date
T = datetime.datetime

# Sale rows made up for the test, in the order they are recorded.
BATCHES = [
    [
        (1, 100, 0.1, D(2017, 3, 1), T(2017, 3, 5)),
        (2, 100, 0.2, D(2017, 2, 1), T(2017, 3, 6)),
        (3, 200, -0.3, D(2017, 1, 15), T(2017, 3, 7)),
    ],
    [
        (4, 100, 0.4, D(2017, 3, 1), T(2017, 4, 1)),
        (1, 100, 0.1, D(2017, 3, 1), T(2017, 3, 5)),
        (5, 200, 0.5, D(2017, 4, 2), T(2017, 4, 3)),
    ],
    [
        (6, 300, 0.6, D(2016, 12, 1), T(2017, 6, 1)),
        (7, 200, 0.7, D(2017, 1, 1), T(2017, 6, 2)),
        (8, 100, 0.8, D(2017, 5, 1), T(2017, 8, 1)),
        (8, 100, 0.8, D(2017, 5, 1), T(2017, 8, 1)),
    ],
]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PREDICTIONS).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:04d}"))


def _expected_latest(spark, rows):
    df = spark.createDataFrame(rows, PREDICTIONS)
    latest = latest_per_key(df, "parcelid", "transactiondate").dropDuplicates(["id"])
    return Counter(
        (r.parcelid, r.id, r.transactiondate, r.logerror) for r in latest.collect()
    )


def test_latest_sales_stream_matches_whole_table(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_batches(spark, f"{run}/source", BATCHES)
    got = run_latest_sale_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    rows = [r for b in BATCHES for r in b]
    assert Counter(map(tuple, got.collect())) == _expected_latest(spark, rows)


def test_latest_sales_stream_resumes_after_stop(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_batches(spark, f"{run}/source", BATCHES[:2])
    run_latest_sale_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    spark.createDataFrame(BATCHES[2], PREDICTIONS).coalesce(1).write.parquet(f"{run}/source/chunk=0002")
    got = run_latest_sale_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    rows = [r for b in BATCHES for r in b]
    assert Counter(map(tuple, got.collect())) == _expected_latest(spark, rows)


def test_monthly_stream_counts_late_rows_and_copies_once(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_batches(spark, f"{run}/source", BATCHES[:2])
    run_monthly_sales_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    spark.createDataFrame(BATCHES[2], PREDICTIONS).coalesce(1).write.parquet(f"{run}/source/chunk=0002")
    got = run_monthly_sales_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    rows = {r[0]: r for b in BATCHES for r in b}.values()
    df = spark.createDataFrame(list(rows), PREDICTIONS)
    expected = df.groupBy(F.trunc("transactiondate", "month").cast("date").alias("month")).agg(
        F.count("*").alias("n_sales"), F.avg("logerror").alias("mean_logerror")
    )
    def norm(rs):
        return sorted((r[0], r[1], round(r[2], 12)) for r in rs)

    assert norm(got.collect()) == norm(expected.collect())


def test_monthly_stream_counts_files_that_arrive_out_of_order(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_batches(spark, f"{run}/source", BATCHES[::-1])
    got = run_monthly_sales_stream(spark, f"{run}/source/*", f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    rows = {r[0]: r for b in BATCHES for r in b}.values()
    df = spark.createDataFrame(list(rows), PREDICTIONS)
    expected = df.groupBy(F.trunc("transactiondate", "month").cast("date").alias("month")).agg(
        F.count("*").alias("n_sales"), F.avg("logerror").alias("mean_logerror")
    )

    def norm(rs):
        return sorted((r[0], r[1], round(r[2], 12)) for r in rs)

    assert norm(got.collect()) == norm(expected.collect())
