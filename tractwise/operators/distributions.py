"""The tables behind distribution plots: histograms, box summaries and binned grids.

Bin edges and quartiles are small per-column (or per-group) results; the rows
are binned against them in one projection and counted with partial
aggregation, so no plot data is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.operators.columns import quoted
from tractwise.operators.joins import join_null_safe, lookup_table
from tractwise.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles


def equal_width_bounds(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, tuple[float, float]]:
    """``column -> (lo, width)`` from min and max; a constant column is widened by 0.5 each way.

    Columns with no values are left out. One aggregate row, bounded by the columns.
    """
    row = df.agg(
        *[F.min(quoted(c).cast("double")).alias(f"__lo{i}") for i, c in enumerate(columns)],
        *[F.max(quoted(c).cast("double")).alias(f"__hi{i}") for i, c in enumerate(columns)],
    ).first()
    out = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"__lo{i}"], row[f"__hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[c] = (float(lo), (float(hi) - float(lo)) / bins)
    return out


def bin_of(column: Column, lo: float, width: float, bins: int) -> Column:
    """``min(floor((x - lo) / width), bins - 1)``; the maximum lands in the last bin.

    NULL stays NULL (Spark's ``least`` would otherwise skip it and return the last bin).
    """
    x = column.cast("double")
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, bin, lower, upper, n`` for every column and bin, empty bins included.

    Bin edges come from the whole table, so groups share bins and can be
    compared; with ``by`` every group gets every bin.
    """
    bounds = equal_width_bounds(df, columns, bins)
    spark = df.sparkSession
    cells = [(c, b, lo + b * w, lo + b * w + w) for c, (lo, w) in bounds.items() for b in range(bins)]
    grid = spark.createDataFrame(cells, "column_name string, bin int, lower double, upper double")
    if not bounds:
        return grid.withColumn("n", F.lit(0).cast("long"))
    binned = df.select(*by, *[bin_of(quoted(c), lo, w, bins).alias(c) for c, (lo, w) in bounds.items()])
    long = binned.unpivot(list(by), list(bounds), "column_name", "bin").filter(F.col("bin").isNotNull())
    counts = long.groupBy(*by, "column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    if by:
        every_cell = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))
            for c, b, lo, hi in cells
        ]))
        frame = df.select(*by).distinct().select(*by, every_cell.alias("__cell")).select(*by, "__cell.*")
        joined = join_null_safe(frame, counts, [*by, "column_name", "bin"], "left")
    else:
        joined = F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
    return joined.select(
        *by, "column_name", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def group_histogram(df: DataFrame, columns: Sequence[str], by: str, bins: int = 10) -> DataFrame:
    """``by, column_name, bin, lower, upper, n`` over each group's own range, empty bins included.

    A column without values in a group has no rows there; a constant one gets a range of 1 around its value.
    Equal values are counted before they meet their group's range.
    """
    bounds = df.groupBy(by).agg(
        *(F.min(quoted(c).cast("double")).alias(f"__lo{i}") for i, c in enumerate(columns)),
        *(F.max(quoted(c).cast("double")).alias(f"__hi{i}") for i, c in enumerate(columns)),
    )
    ranges = []
    for i, c in enumerate(columns):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        low = F.when(lo == hi, lo - 0.5).otherwise(lo)
        high = F.when(lo == hi, hi + 0.5).otherwise(hi)
        ranges.append(F.struct(F.lit(c).alias("column_name"), low.alias("lo"), ((high - low) / bins).alias("w")))
    ranges = lookup_table(bounds.select(by, F.inline(F.array(*ranges))).filter(F.col("lo").isNotNull()))
    values = df.select(by, *(quoted(c).cast("double").alias(c) for c in columns)).unpivot([by], list(columns), "column_name", "__x")
    counted = values.filter(F.col("__x").isNotNull()).groupBy(by, "column_name", "__x").agg(F.count(F.lit(1)).alias("__n"))
    placed = join_null_safe(counted, ranges, [by, "column_name"])
    cell = F.least(F.floor((F.col("__x") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = placed.groupBy(by, "column_name", cell.alias("bin")).agg(F.sum("__n").alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.array(*map(F.lit, range(bins)))))
    lower = F.col("lo") + F.col("bin") * F.col("w")
    return join_null_safe(grid, counts, [by, "column_name", "bin"], "left").select(
        by, "column_name", "bin", lower.alias("lower"), (lower + F.col("w")).alias("upper"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """``x_col, y_col, x_bin, y_bin, n`` for every ordered pair of distinct columns; occupied cells only."""
    bounds = equal_width_bounds(df, columns, bins)
    binned = df.select(*[bin_of(quoted(c), lo, w, bins).alias(c) for c, (lo, w) in bounds.items()])
    pairs = [(a, b) for a in bounds for b in bounds if a != b]
    cells = F.array(*[
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).alias("x_bin"), F.col(b).alias("y_bin")),
        )
        for a, b in pairs
    ])
    exploded = binned.select(F.explode(cells).alias("__cell")).filter(F.col("__cell").isNotNull()).select("__cell.*")
    return exploded.groupBy("x_col", "y_col", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def box_summary(
    df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``by..., n, q1, median, q3, lower_whisker, upper_whisker, n_outliers`` per group.

    Whiskers are the outermost values within ``whisker`` IQRs of the quartiles.
    """
    rows = df.select(*by, F.col(value).cast("double").alias("__x"))
    q = exact_quantiles(rows, "__x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, accuracy=accuracy)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *by, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(whisker) * iqr).alias("__lf"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("__uf"),
    )
    joined = join_null_safe(rows.filter(F.col("__x").isNotNull()), lookup_table(fences), by)
    x = F.col("__x")
    out = joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("__lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("__uf"), x)).alias("upper_whisker"),
        F.count(F.when((x < F.col("__lf")) | (x > F.col("__uf")), x)).alias("n_outliers"),
    )
    return out.select(*by, F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("n_outliers").cast("long"))


def density_grid(df: DataFrame, x: Column, y: Column, by: Sequence[str] = ()) -> DataFrame:
    """Counts per occupied ``(by..., x_cell, y_cell)`` cell for precomputed cell expressions."""
    return df.select(*by, x.alias("x_cell"), y.alias("y_cell")).groupBy(*by, "x_cell", "y_cell").agg(
        F.count(F.lit(1)).alias("n")
    )
