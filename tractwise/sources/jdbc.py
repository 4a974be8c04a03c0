"""Parallel reads of a table from a relational database over JDBC.

The table is read in ``num_partitions`` ranges of a numeric key, each range by
its own task, so no single connection carries the whole table. Spark makes the
first and last ranges open-ended, so rows outside the bounds are still read
once and no row is read twice at a range edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int, int] | None:
    """Smallest and largest ``key`` of ``table``, asked of the database itself."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``key``; bounds are looked up when not given."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = bounds or key_bounds(spark, url, table, key, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``, each partition over its own connection in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
