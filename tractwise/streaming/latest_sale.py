"""Each parcel's latest sales kept current while sale rows arrive as a stream.

Sale rows are read as a file stream with their declared schema. Every
micro-batch is merged into the current table of latest sales: for the parcels
the batch touches, the latest date is taken over their current latest sales
and the new rows (a partial aggregate per parcel, then rows matched on
(parcel, date), so a parcel with a large share of all sales is spread over
tasks); other parcels keep their rows. A late row with an older date changes
nothing, a newer date replaces the parcel's sales, a tie adds its sale, and a
re-sent copy is recognised by its id.

The table lies in buckets by parcel, and a batch rewrites only the buckets with
parcels that it touches. Its version has the batch's number. Spark's checkpoint
records which files each batch read, so a restarted query resumes with the next
batch; a batch replayed after a stop finds its version already complete and
skips it, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from tractwise.operators.relational import latest_per_key
from tractwise.sources.bucketed import BucketedTable
from tractwise.sources.schemas import PREDICTIONS

OUTPUT_SCHEMA = StructType([
    StructField("parcelid", LongType()),
    StructField("prediction_id", LongType()),
    StructField("transactiondate", DateType()),
    StructField("logerror", DoubleType()),
])
OUTPUT_COLUMNS = [f.name for f in OUTPUT_SCHEMA.fields]


def latest_of(sales: DataFrame) -> DataFrame:
    """Each parcel's sales on its latest date, one row per sale id, in the output columns."""
    rows = sales.filter(F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull() & F.col("prediction_id").isNotNull())
    return latest_per_key(rows, "parcelid", "transactiondate").dropDuplicates(["prediction_id"]).select(*OUTPUT_COLUMNS)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The latest-sales table after ``batch`` (sale rows) arrives on top of ``current``."""
    new = batch.select("parcelid", F.col("id").alias("prediction_id"), "transactiondate", "logerror")
    touched = new.select(F.col("parcelid").alias("__touched")).distinct()
    prior = current.join(touched, F.col("parcelid") == F.col("__touched"), "left_semi")
    kept = current.join(touched, F.col("parcelid") == F.col("__touched"), "left_anti")
    return kept.select(*OUTPUT_COLUMNS).unionByName(latest_of(prior.unionByName(new)))


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(PREDICTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _table(spark: SparkSession, output: str) -> BucketedTable:
    return BucketedTable(spark, output, "parcelid", OUTPUT_SCHEMA)


def start_latest_sale_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``available_now`` processes what has arrived (in as many batches as the
    file limit gives) and stops; otherwise the query keeps running.
    """
    sales = read_sales_stream(spark, source, max_files_per_trigger)

    table = _table(spark, output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch, merge_latest, version=batch_id)

    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_latest_sales(spark: SparkSession, output: str) -> DataFrame:
    """The current table: the newest complete version written by the stream."""
    return _table(spark, output).read()


def run_latest_sale_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every sale file that has arrived, then return the current latest sales."""
    query = start_latest_sale_stream(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_latest_sales(spark, output)
