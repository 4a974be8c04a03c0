"""Stored tables that change in part: rows lie in buckets by their key, and a manifest says which files count.

An update writes new files for the buckets that it touches and then a new manifest, which is complete at once or not at
all. The other buckets keep their files. Readers follow the newest complete manifest, so they see
the table before or after an update, never between.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.sources.storage import is_complete, list_subfolders

#: Buckets of a new table. Each is written by one task, so large tables need more.
BUCKETS = 64

_MANIFEST = "bucket int, path string"
_BUCKET = "__bucket"


class BucketedTable:
    """A table under ``folder`` with the columns of ``schema``, in ``buckets`` buckets by ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: StructType, buckets: int = BUCKETS):
        self._spark, self._folder, self._key, self._schema, self._buckets = spark, folder.rstrip("/"), key, schema, buckets

    def versions(self) -> dict[int, str]:
        """The complete manifests by their numbers, oldest first."""
        found = {}
        for path in list_subfolders(self._spark, f"{self._folder}/manifests"):
            if is_complete(self._spark, path):
                found.setdefault(int(path.rsplit("/v-", 1)[1].split("-")[0]), path)
        return dict(sorted(found.items()))

    def files(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        versions = list(self.versions().values())
        if not versions:
            return {}
        return {r["bucket"]: r["path"] for r in self._spark.read.schema(_MANIFEST).parquet(versions[-1]).collect()}

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths) if paths else self._spark.createDataFrame([], self._schema)

    def read(self) -> DataFrame:
        """All rows of the newest version; none before the first update."""
        return self._read(list(self.files().values()))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the buckets that hold keys of ``changes`` by ``merge(their rows, changes)``.

        ``changes`` has the key column. ``merge`` returns all rows that those buckets shall hold, with the keys that it was
        given. A ``version`` that is already complete is not written again, so a repeated update changes nothing.
        """
        versions = self.versions()
        if version in versions:
            return
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        held = self.files()
        written = f"{self._folder}/files/f-{uuid.uuid4().hex}"
        if touched:
            rows = merge(self._read([held[b] for b in sorted(touched & held.keys())]), changes)
            rows = rows.select(*self._schema.fieldNames(), bucket.alias(_BUCKET)).repartition(_BUCKET)
            rows.write.mode("errorifexists").partitionBy(_BUCKET).parquet(written)
        new = {int(path.rsplit("=", 1)[1]): path for path in list_subfolders(self._spark, written) if f"/{_BUCKET}=" in path}
        if new.keys() - touched:
            raise ValueError("an update gave rows with keys that its changes do not have")
        lines = sorted(({b: path for b, path in held.items() if b not in touched} | new).items())
        number = max(versions, default=-1) + 1 if version is None else version
        manifest = f"{self._folder}/manifests/v-{number:020d}-{uuid.uuid4().hex[:8]}"
        self._spark.createDataFrame(lines, _MANIFEST).coalesce(1).write.mode("errorifexists").parquet(manifest)
