"""Joins, latest-record selection, de-duplication and row exclusion.

Every operator here is written so that a key holding a large share of the rows
(one parcel with a tenth of all sales, say) never lands in one task: group-wise
work is done with partial aggregation, and joins that follow it join on
(key, value) pairs rather than on the hot key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import lookup_table


def group_max(df: DataFrame, key: str | Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Greatest ``column`` per key (NULLs skipped)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.max(column).alias(name or f"max_{column}"))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows whose ``order`` equals the greatest ``order`` of their key; ties all survive.

    Rows with a NULL key or NULL ``order`` never match. The maximum is a
    partial aggregate, and rows are then matched on (key, maximum), so the
    rows of a hot key spread over many tasks by their ``order`` value.
    """
    latest = (
        df.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.max(order).alias("__latest"))
    )
    cond = (F.col(key) == F.col("__key")) & (F.col(order) == F.col("__latest"))
    return df.join(latest, cond, "left_semi")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies of each other."""
    return df.dropDuplicates(list(keys))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (the earliest record wins).

    Done as one partially aggregated ``min`` over a struct led by the order
    columns, so no key's rows are ever gathered together.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in orders]
    packed = F.struct(*[F.col(c) for c in orders + rest]).alias("__row")
    picked = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    return picked.select(*keys, "__row.*").select(*df.columns)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """For every group of m identical rows (NULL equal to NULL), m - 1 of them.

    Rows are first counted by a 64-bit digest, so a unique row is shuffled as its digest alone. Rows whose digest
    repeats are then compared in full: counted per distinct value and emitted m - 1 times.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    digest = F.xxhash64(*cols)
    repeated = df.groupBy(digest.alias("__digest")).agg(F.count(F.lit(1)).alias("__m")).filter(F.col("__m") > 1)
    candidates = df.withColumn("__digest", digest).join(lookup_table(repeated.select("__digest")), "__digest", "left_semi")
    counts = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m")).filter(F.col("__m") > 1)
    copies = counts.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), (F.col("__m") - 1).cast("int"))))
    return copies.select(*cols)


def semi_join(df: DataFrame, keys_df: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys_df``; each row at most once."""
    right_key = right_key or left_key
    keys = keys_df.select(F.col(right_key).alias("__key"))
    return df.join(keys, F.col(left_key) == F.col("__key"), "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key appears nowhere in ``keys_df``."""
    right_key = right_key or left_key
    keys = keys_df.select(F.col(right_key).alias("__key"))
    return df.join(keys, F.col(left_key) == F.col("__key"), "left_anti")


def enrich_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each ``(lookup, code, description)``; unmatched rows keep NULL descriptions.

    The code column appears once. Lookup tables are small fixed dimension
    tables, so Spark's size-checked broadcast threshold plans these as
    broadcast joins without a shuffle of ``df``.
    """
    out = df
    for lookup, code, desc in lookups:
        out = out.join(lookup.select(code, desc), on=code, how="left")
    return out


def align_columns(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach ``right``'s columns to ``left`` by key, keeping every left row."""
    return left.join(right, on=list(key), how="left")


def exclude_rows(df: DataFrame, bad: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove the rows whose key is listed in ``bad``."""
    return df.join(bad.select(*key), on=list(key), how="left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, column: str, key: Sequence[str] = (), ascending: bool = True) -> DataFrame:
    """Rows ordered by ``column`` with missing values last, ties broken by ``key``."""
    c = F.col(column)
    first = c.asc_nulls_last() if ascending else c.desc_nulls_last()
    return df.orderBy(first, *[F.col(k).asc() for k in key])


def head_rows(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(k).asc() for k in key]).limit(n)


def filter_date_range(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows whose date (or timestamp, as a date) lies in ``[start, end]``, both ends inclusive."""
    d = F.to_date(F.col(column))
    return df.filter(d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
