"""Monthly sale counts and mean log error kept current while sale rows stream in.

Re-sent copies are dropped by sale id in streaming state, then sales are
aggregated by the calendar month of their sale date, so a late row, recorded
months after its sale, updates the month it belongs to. There are few months,
so every batch writes the complete month table as a new folder named after
the batch; the current table is the newest complete one. A replayed batch
that was already stored completely is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.storage import is_complete, list_subfolders
from tractwise.streaming.latest_sale import read_sales_stream

MONTH_COLUMNS = ["month", "n_sales", "mean_logerror"]


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Streaming month totals over distinct sale ids.

    Every sale id stays in the de-duplication state, so a copy is recognised and a new sale counted
    however late and in whatever order their files arrive.
    """
    distinct = sales.filter(F.col("id").isNotNull()).dropDuplicates(["id"])
    return distinct.groupBy(F.trunc("transactiondate", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("logerror").alias("sum_logerror")
    )


def start_monthly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the monthly totals stream; returns the ``StreamingQuery``."""
    totals = monthly_totals(read_sales_stream(spark, source, max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        prefix = f"v-{batch_id:020d}"
        done = [p for p in list_subfolders(spark, output) if p.rsplit("/", 1)[-1].startswith(prefix) and is_complete(spark, p)]
        if done:
            return
        path = f"{output.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:8]}"
        batch.select(
            "month", F.col("n_sales").cast("long"), (F.col("sum_logerror") / F.col("n_sales")).alias("mean_logerror")
        ).write.mode("errorifexists").parquet(path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_monthly_sales(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete month table written by the stream."""
    versions = [p for p in list_subfolders(spark, output) if p.rsplit("/", 1)[-1].startswith("v-")]
    for path in reversed(versions):
        if is_complete(spark, path):
            return spark.read.parquet(path).select(*MONTH_COLUMNS)
    return spark.createDataFrame([], "month date, n_sales long, mean_logerror double")


def run_monthly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every sale file that has arrived, then return the current month table."""
    query = start_monthly_sales_stream(
        spark, source, output, checkpoint, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_monthly_sales(spark, output)

