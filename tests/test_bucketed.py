"""Tables in buckets: what an update leaves alone, and updates that stop or repeat."""

import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tractwise.sources.bucketed import BucketedTable

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])


def merge(current, changes):
    return current.join(changes.select("k"), "k", "left_anti").select("k", "v").unionByName(changes)


@pytest.fixture
def table(spark):
    return BucketedTable(spark, tempfile.mkdtemp(prefix="bucketed-", dir="/tmp"), "k", SCHEMA, buckets=8)


def rows_of(table):
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_an_update_keeps_the_files_of_other_buckets(spark, table):
    assert rows_of(table) == {}
    table.update(spark.createDataFrame([(i, "old") for i in range(100)], SCHEMA), merge)
    before = table.files()
    contents = {b: sorted((f, os.stat(f"{p.removeprefix('file:')}/{f}").st_mtime_ns) for f in os.listdir(p.removeprefix("file:"))) for b, p in before.items()}
    table.update(spark.createDataFrame([(5, "new"), (500, "added")], SCHEMA), merge)
    after = table.files()
    assert rows_of(table) == {i: "old" for i in range(100)} | {5: "new", 500: "added"}
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 2
    for b in before.keys() - changed:
        path = after[b].removeprefix("file:")
        assert sorted((f, os.stat(f"{path}/{f}").st_mtime_ns) for f in os.listdir(path)) == contents[b]


def test_a_repeated_or_unfinished_update_changes_nothing(spark, table):
    table.update(spark.createDataFrame([(1, "a"), (None, "no key")], SCHEMA), merge, version=3)
    table.update(spark.createDataFrame([(1, "b")], SCHEMA), merge, version=3)
    assert rows_of(table) == {1: "a", None: "no key"}

    def stops(current, changes):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.update(spark.createDataFrame([(1, "c")], SCHEMA), stops, version=4)
    assert rows_of(table) == {1: "a", None: "no key"}
    table.update(spark.createDataFrame([(1, "c")], SCHEMA), lambda current, changes: current.where("k <> 1"), version=4)
    table.update(spark.createDataFrame([], SCHEMA), merge, version=5)
    assert set(table.versions()) == {3, 4, 5} and 1 not in rows_of(table)
