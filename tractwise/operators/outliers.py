"""IQR fences, upper-outlier distances and fence filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.columns import quoted
from tractwise.operators.joins import join_null_safe, lookup_table
from tractwise.operators.profile import describe
from tractwise.operators.quantiles import DEFAULT_ACCURACY, column_quantiles


def fences(
    df: DataFrame, columns: Sequence[str], k: float, by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``by..., column_name, q1, q3, lower, upper`` with fences ``Q1 - k·IQR`` and ``Q3 + k·IQR``."""
    q = column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by=by, accuracy=accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by, "column_name", "q1", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def _global_fences(df: DataFrame, columns: Sequence[str], k: float, accuracy: int) -> dict[str, tuple]:
    rows = fences(df, columns, k, accuracy=accuracy).collect()
    return {r["column_name"]: (r["lower"], r["upper"]) for r in rows}


def upper_outlier_columns(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, suffix: str = "_outliers", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Add ``<col><suffix>`` = ``max(x - upper fence, 0)``; NULL when x is NULL.

    The fences are one small aggregate (one row per column) applied as literals.
    """
    fitted = _global_fences(df, columns, k, accuracy)
    out = {}
    for c in columns:
        upper = fitted.get(c, (None, None))[1]
        x = quoted(c).cast("double")
        if upper is None:
            out[f"{c}{suffix}"] = F.lit(None).cast("double")
        else:
            out[f"{c}{suffix}"] = F.when(x.isNotNull(), F.greatest(x - F.lit(float(upper)), F.lit(0.0)))
    return df.withColumns(out)


def outlier_summary(df: DataFrame, columns: Sequence[str], k: float = 1.5, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Summary statistics of the positive upper-fence distances of each column."""
    with_d = upper_outlier_columns(df, columns, k, "__d", accuracy)
    positive = with_d.select(*[F.when(F.col(f"{c}__d") > 0, F.col(f"{c}__d")).alias(c) for c in columns])
    return describe(positive, columns, accuracy=accuracy).select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def outside_any(columns: Sequence[str], bounds: dict[str, tuple]) -> F.Column:
    """True when any column holds a non-NULL value outside its (lower, upper) fences."""
    cond = F.lit(False)
    for c in columns:
        lower, upper = bounds.get(c, (None, None))
        if lower is None:
            continue
        x = quoted(c)
        cond = cond | F.coalesce((x < F.lit(float(lower))) | (x > F.lit(float(upper))), F.lit(False))
    return cond


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 6.0, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Drop rows with any non-NULL value strictly outside its column's fences."""
    bounds = _global_fences(df, columns, k, accuracy)
    return df.filter(~outside_any(columns, bounds))


def grouped_iqr_filter(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], k: float = 6.0, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """:func:`iqr_filter` with each group's own fences; NULL group keys form a group.

    The fences (one row per group and column) are pivoted to one row per group
    and joined back; every group's kept rows are returned together.
    """
    f = fences(df, columns, k, by=by, accuracy=accuracy)
    wide = f.groupBy(*by).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"__lo_{i}") for i, c in enumerate(columns)],
        *[F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"__hi_{i}") for i, c in enumerate(columns)],
    )
    joined = join_null_safe(df, lookup_table(wide), by, "left")
    cond = F.lit(False)
    for i, c in enumerate(columns):
        x = quoted(c)
        cond = cond | F.coalesce((x < F.col(f"__lo_{i}")) | (x > F.col(f"__hi_{i}")), F.lit(False))
    return joined.filter(~cond).select(*[quoted(c) for c in df.columns])
