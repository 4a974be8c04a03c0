"""Writing DataFrames as stored tables and serving stored copies."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources.storage import latest_complete_version, new_version_path, remove_folder


def write_table(df: DataFrame, table: str, root: str | None = None) -> str:
    """Write ``df`` as a new complete version of ``table``; returns its folder.

    The folder is new, so nothing stored earlier is touched; readers take the
    newest version that carries Spark's ``_SUCCESS`` marker.
    """
    path = new_version_path(df.sparkSession, table, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def stored_table(df: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table as read back from storage."""
    path = write_table(df, table, root)
    return df.sparkSession.read.parquet(path)


class ScratchTables:
    """Tables that a job stores on its way to a result; ``clear`` removes these and nothing else."""

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` and return it as read back from storage."""
        path = write_table(df, table)
        self._written.append((df.sparkSession, path))
        return df.sparkSession.read.parquet(path)

    def clear(self) -> None:
        """Remove the tables; call it once nothing that is still to run reads them."""
        while self._written:
            remove_folder(*self._written.pop())


def source_fingerprint(*parts: str) -> str:
    """A short, stable name for the inputs an extract was built from."""
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()[:16]


def cached_build(
    spark: SparkSession,
    table: str,
    build,
    refresh: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Serve the newest complete stored copy of ``table``, or build and store a new one.

    A copy is reused only when it exists, was completely written and
    ``refresh`` is False. A build stopped part way leaves a folder without the
    ``_SUCCESS`` marker, which is never served, so rerunning gives a full copy.
    """
    if not refresh:
        path = latest_complete_version(spark, table, root)
        if path is not None:
            return spark.read.parquet(path)
    return stored_table(build(), table, root)
