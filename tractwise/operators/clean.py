"""Sparse-column and sparse-row pruning, constant fills, imputation and capping.

Fitting steps (medians, modes, caps, kept columns) are learned from train rows
only, as one aggregate over all their columns, and then applied to every split
as a projection; changing validate or test rows changes no fitted value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tractwise.operators.columns import drop_columns, quoted
from tractwise.operators.joins import join_null_safe, lookup_table
from tractwise.operators.profile import row_present_count
from tractwise.operators.quantiles import DEFAULT_ACCURACY, column_quantiles

INF = float("inf")


def half_even(x: float) -> int:
    """Round to the nearest whole number, halves to even (Python's ``round``)."""
    return int(round(x))


def sparse_column_report(df: DataFrame, share: float, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, non_null, threshold, kept`` with threshold ``round(share × rows)`` (halves to even)."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(quoted(c)).alias(f"__nn{i}") for i, c in enumerate(columns)])
    threshold = F.bround(F.lit(share) * F.col("__rows"), 0).cast("long")
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__nn{i}").cast("long").alias("non_null"),
            threshold.alias("threshold"),
            (F.col(f"__nn{i}") >= threshold).alias("kept"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def dense_columns(df: DataFrame, share: float, columns: Sequence[str] | None = None) -> list[str]:
    """Columns with at least ``round(share × rows)`` values.

    Which columns survive depends on the data, so this is one small action:
    one row of counts, bounded by the number of columns.
    """
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(quoted(c)).alias(f"__nn{i}") for i, c in enumerate(columns)]).first()
    threshold = half_even(share * row["__rows"])
    return [c for i, c in enumerate(columns) if row[f"__nn{i}"] >= threshold]


def filter_dense_rows(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Rows with at least ``round(share × len(columns))`` non-NULL values among ``columns``."""
    need = half_even(share * len(columns))
    return df.filter(row_present_count(columns) >= need)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)


def prepare_table(
    df: DataFrame,
    drop: Sequence[str] = (),
    column_share: float = 0.5,
    row_share: float = 0.75,
    drop_incomplete: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop listed columns, then columns under ``column_share`` filled, then rows under ``row_share``.

    ``keep`` columns (keys, split labels) are never dropped and never counted.
    With ``drop_incomplete`` the remaining rows must also be complete.
    """
    out = drop_columns(df, drop) if drop else df
    data_cols = [c for c in out.columns if c not in keep]
    kept = dense_columns(out, column_share, data_cols)
    out = out.select(*[quoted(c) for c in out.columns if c in keep or c in kept])
    out = filter_dense_rows(out, kept, row_share)
    if drop_incomplete:
        out = drop_incomplete_rows(out, kept)
    return out


def prune_splits(
    df: DataFrame,
    split_col: str = "split",
    column_share: float = 0.5,
    row_share: float = 0.75,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sparse-column and sparse-row pruning with the column counts taken from train rows."""
    keep = [*keep, split_col]
    data_cols = [c for c in df.columns if c not in keep]
    train = df.filter(F.col(split_col) == "train")
    kept = dense_columns(train, column_share, data_cols)
    out = df.select(*[quoted(c) for c in df.columns if c in keep or c in kept])
    return filter_dense_rows(out, kept, row_share)


def fill_constant(column: Column, value) -> Column:
    """``column`` with NULL replaced by a literal."""
    return F.coalesce(column, F.lit(value))


def train_medians(
    df: DataFrame, columns: Sequence[str], split_col: str = "split", accuracy: int = DEFAULT_ACCURACY
) -> dict[str, float | None]:
    """Exact medians of ``columns`` over train rows; one row per column reaches the driver."""
    med = column_quantiles(df.filter(F.col(split_col) == "train"), columns, {"median": 0.5}, accuracy=accuracy)
    found = {r["column_name"]: r["median"] for r in med.collect()}
    return {c: found.get(c) for c in columns}


def impute_median(
    df: DataFrame, columns: Sequence[str], split_col: str = "split", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Fill NULLs of ``columns`` (as doubles) with their train median; no train values leaves NULL."""
    medians = train_medians(df, columns, split_col, accuracy)
    filled = {
        c: F.coalesce(quoted(c).cast("double"), F.lit(medians[c]).cast("double")) for c in columns
    }
    return df.withColumns(filled)


def train_modes(df: DataFrame, columns: Sequence[str], split_col: str = "split") -> dict[str, object]:
    """Most frequent train value of each column, the smallest value winning a tie.

    Numeric columns are stacked and counted per (column, value) in one pass
    with partial aggregation; a rank filter keeps each column's winner, so
    only one row per column reaches the driver.
    """
    train = df.filter(F.col(split_col) == "train")
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(types[c], NumericType)]
    out: dict[str, object] = {}
    if numeric:
        long = train.select(*[quoted(c).cast("double").alias(c) for c in numeric]).unpivot([], numeric, "__c", "__v")
        counts = long.filter(F.col("__v").isNotNull()).groupBy("__c", "__v").agg(F.count(F.lit(1)).alias("__n"))
        w = Window.partitionBy("__c").orderBy(F.col("__n").desc(), F.col("__v").asc())
        best = counts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
        out.update({r["__c"]: r["__v"] for r in best.collect()})
    for c in columns:
        if c in numeric:
            continue
        counts = train.filter(quoted(c).isNotNull()).groupBy(quoted(c).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
        top = counts.orderBy(F.col("__n").desc(), F.col("__v").asc()).limit(1).collect()
        out[c] = top[0]["__v"] if top else None
    return {c: out.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str], split_col: str = "split") -> DataFrame:
    """Fill NULLs of ``columns`` with the train mode, keeping each column's type."""
    modes = train_modes(df, columns, split_col)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(modes[c]).cast(types[c])) for c in columns})


def _finite(c: str) -> Column:
    return F.when((quoted(c) != F.lit(INF)) & (quoted(c) != F.lit(-INF)), quoted(c))


def cap_infinite(
    df: DataFrame, columns: Sequence[str], fit_rows: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Replace +Infinity by the largest finite value (over ``fit_rows``, default all rows).

    NULLs, finite values and -Infinity stay; with no finite value +Infinity stays.
    With ``by`` each group (a split, say) gets its own cap. The caps are one
    aggregate row (or one row per group, a bounded table joined back).
    """
    source = fit_rows if fit_rows is not None else df
    if by:
        caps = source.groupBy(*by).agg(*[F.max(_finite(c)).alias(f"__cap{i}") for i, c in enumerate(columns)])
        joined = join_null_safe(df, lookup_table(caps), list(by), "left")
        capped = {
            c: F.when((quoted(c) == F.lit(INF)) & F.col(f"__cap{i}").isNotNull(), F.col(f"__cap{i}")).otherwise(quoted(c))
            for i, c in enumerate(columns)
        }
        return joined.withColumns(capped).select(*[quoted(c) for c in df.columns])
    row = source.agg(*[F.max(_finite(c)).alias(f"__cap{i}") for i, c in enumerate(columns)]).first()
    capped = {
        c: F.when(quoted(c) == F.lit(INF), F.lit(float(row[f"__cap{i}"]))).otherwise(quoted(c))
        for i, c in enumerate(columns)
        if row[f"__cap{i}"] is not None
    }
    return df.withColumns(capped) if capped else df
