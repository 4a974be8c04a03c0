"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of a table's Parquet file under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table under ``base_dir`` with its declared schema.

    Tables without a declared schema are read as stored.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).properties``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def lookups(self) -> dict[str, DataFrame]:
        from tractwise.sources.schemas import LOOKUPS

        return {table: read_table(self.spark, self.base_dir, table) for table, _, _ in LOOKUPS}
