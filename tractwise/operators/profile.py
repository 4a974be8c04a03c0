"""Table profiling: shape, types, summary statistics, frequencies, correlations.

Each report is a long-form DataFrame with one row per column (or per group and
column). Per-column statistics are computed in one aggregate over all columns
instead of one pass per column; quantiles come from :mod:`quantiles`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from tractwise.functions.text import plain_decimal
from tractwise.operators.column_summaries import summary_table
from tractwise.operators.columns import quoted
from tractwise.operators.quantiles import DEFAULT_ACCURACY, QUARTILES, exact_quantiles, unpivot_numeric

#: Rows whose values a task counts at a time.
STRETCH_ROWS = 100_000
#: Cells of a table, at most, whose counts are added up in one partition.
PARTITION_CELLS = 4_000_000

_TYPE_NAMES = {
    LongType: "long",
    IntegerType: "int",
    ShortType: "short",
    ByteType: "byte",
    DoubleType: "double",
    FloatType: "float",
    StringType: "string",
}


def type_name(dtype) -> str:
    """Short type name of a column: long, int, double, string and so on."""
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def _one_row_report(agg_row: DataFrame, entries) -> DataFrame:
    """Explode a one-row aggregate into one row per entry struct."""
    return agg_row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def table_info(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null, row_count`` for every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(quoted(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"__nn{i}").cast("long").alias("non_null"),
            F.col("__rows").cast("long").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _one_row_report(row, entries)


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``by..., column_name, count, mean, std, min, q25, q50, q75, max`` per numeric column.

    ``std`` is the sample deviation (NULL below two values); quantiles are exact
    and linearly interpolated. Columns are read side by side; only with very many groups are they stacked.
    """
    figures = ["n", "mean", "std", "min", *QUARTILES, "max"]
    table = summary_table(df, columns, QUARTILES, by, figures)
    if table is not None:
        return table.withColumnRenamed("n", "count")
    long = unpivot_numeric(df, columns, by, "column_name")
    keys = [*by, "column_name"]
    out = exact_quantiles(
        long,
        "__v",
        QUARTILES,
        by=keys,
        accuracy=accuracy,
        count_name="count",
        extra_aggs=[
            F.avg("__x").alias("mean"),
            F.stddev_samp("__x").alias("std"),
            F.min("__x").alias("min"),
            F.max("__x").alias("max"),
        ],
    )
    return out.select(
        *keys,
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Mean of each column per group, NULLs skipped (NULL when a group has none)."""
    return df.groupBy(*by).agg(*[F.avg(quoted(c)).alias(c) for c in columns])


def distinct_count(df: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` per group, a NULL counting as one more value."""
    return df.groupBy(*by).agg(
        (F.count_distinct(quoted(column)) + F.max(quoted(column).isNull().cast("int"))).cast("long").alias(name)
    )


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.filter(quoted(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def _counted_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column`` (its position), ``whole``, ``real``, ``text`` and ``n``: how often each value of each column occurs.

    A value stands in the field of its kind, NULL in none. Tasks count stretches of rows, and what these
    found is added up in as many partitions as the table's size asks for, so no task holds more
    distinct values when the table grows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds = [_kind(types[c]) for c in columns]
    cast = {"whole": "long", "real": "double", "text": "string"}
    rows = df.select(*[quoted(c).cast(cast[kind]).alias(f"c{i}") for i, (c, kind) in enumerate(zip(columns, kinds))])
    arrow = {"whole": pa.int64(), "real": pa.float64(), "text": pa.string()}

    def count(batches):
        for stretch in _stretches(batches):
            for i, kind in enumerate(kinds):
                values, n = stretch.column(i).value_counts().flatten()
                fields = [values if k == kind else pa.nulls(len(values), t) for k, t in arrow.items()]
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(n), pa.int32()), *fields, n], ["column", *arrow, "n"])

    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() * len(columns) // PARTITION_CELLS))
    value = ["column", *arrow]
    counted = rows.mapInArrow(count, "column int, whole long, real double, text string, n long")
    return counted.repartition(parts, *value).groupBy(*value).agg(F.sum("n").alias("n"))


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return "whole"
    return "real" if isinstance(dtype, (FloatType, DoubleType)) else "text"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches together, up to about ``STRETCH_ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= STRETCH_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` commonest values of every column, NULL counted as a value.

    ``column_name, value, n, rank``: values are rendered as text (see
    :func:`plain_decimal`); ties in count go to the smaller text, NULL first.
    Only the counted distinct values are rendered as text. The rank filter is
    planned as a per-partition limit before the last shuffle, so a column with
    millions of distinct values moves only ``k`` rows per partition.
    """
    columns = list(columns or df.columns)
    text = F.coalesce("text", F.col("whole").cast("string"), plain_decimal(F.col("real")))
    counts = _counted_values(df, columns).select("column", text.alias("value"), "n")
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    name = F.array(*map(F.lit, columns))[F.col("column")]
    return ranked.select(name.alias("column_name"), "value", F.col("n").cast("long"), F.col("rank").cast("int"))


def nulls_by_column(df: DataFrame, scale: float = 1.0, share_name: str = "fraction_missing") -> DataFrame:
    """``column_name, num_missing, <share_name>``; the share is ``scale`` times the missing fraction."""
    fields = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(quoted(c).isNull()).alias(f"__m{i}") for i, c in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").cast("long").alias("num_missing"),
            (F.lit(scale) * F.col(f"__m{i}") / F.col("__rows")).cast("double").alias(share_name),
        )
        for i, c in enumerate(fields)
    ]
    return _one_row_report(row, entries)


def column_completeness(df: DataFrame) -> DataFrame:
    """Per column: present count and percent (both 0 when nothing is missing) and missing count.

    The percent is rounded to 3 decimals, halves to even.
    """
    fields = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(quoted(c)).alias(f"__p{i}") for i, c in enumerate(fields)],
    )
    entries = []
    for i, c in enumerate(fields):
        present = F.col(f"__p{i}")
        missing = F.col("__rows") - present
        has_gaps = missing > 0
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(has_gaps, present).otherwise(F.lit(0)).cast("long").alias("num_present"),
                F.when(has_gaps, F.bround(F.lit(100.0) * present / F.col("__rows"), 3))
                .otherwise(F.lit(0.0))
                .cast("double")
                .alias("pct_present"),
                missing.cast("long").alias("num_missing"),
            )
        )
    return _one_row_report(row, entries)


def row_null_count(df: DataFrame, columns: Sequence[str] | None = None):
    """Column expression: how many of ``columns`` are NULL in the row."""
    columns = list(columns or df.columns)
    total = F.lit(0)
    for c in columns:
        total = total + quoted(c).isNull().cast("int")
    return total.cast("int")


def row_present_count(columns: Sequence[str]):
    """Column expression: how many of ``columns`` are non-NULL in the row."""
    total = F.lit(0)
    for c in columns:
        total = total + quoted(c).isNotNull().cast("int")
    return total.cast("int")


def nulls_by_row(df: DataFrame) -> DataFrame:
    """``num_cols_missing, pct_cols_missing, num_rows``: how many rows miss exactly k columns."""
    width = len(df.columns)
    counted = df.select(row_null_count(df).alias("num_cols_missing"))
    return counted.groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.col("num_cols_missing").cast("int"),
        (F.lit(100.0) * F.col("num_cols_missing") / F.lit(width)).alias("pct_cols_missing"),
        F.col("num_rows").cast("long"),
    )


def crosstab_counts(df: DataFrame, row_col: str, col_col: str, name: str = "n") -> DataFrame:
    """Zero-filled counts for every pair of levels of two columns; rows missing either are excluded.

    ``row_col, col_col, name`` in long form. The column levels are collected
    (they are bounded by the column's distinct values) to pivot the counts, so
    missing pairs come out as explicit zeros.
    """
    both = df.filter(quoted(row_col).isNotNull() & quoted(col_col).isNotNull())
    counts = both.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("__n"))
    levels = [r[0] for r in counts.select(col_col).distinct().orderBy(col_col).collect()]
    if not levels:
        return counts.select(row_col, col_col, F.col("__n").cast("long").alias(name))
    wide = counts.groupBy(row_col).pivot(col_col, levels).agg(F.sum("__n"))
    entries = [
        F.struct(
            F.lit(level).cast(both.schema[col_col].dataType).alias(col_col),
            F.coalesce(quoted(str(level)), F.lit(0)).cast("long").alias(name),
        )
        for level in levels
    ]
    return wide.select(row_col, F.explode(F.array(*entries)).alias("__e")).select(row_col, "__e.*")


def profile_report(df: DataFrame, numeric: Sequence[str], k: int = 10, completeness: bool = False) -> DataFrame:
    """Shape, types, non-null counts, summary statistics, missing counts, per-row missing
    counts and top values of one table as a single long report.

    ``section, column_name, metric, value, text``: numbers go in ``value`` and
    type names or rendered values in ``text``. With ``completeness`` the report
    also carries missing percentages and per-column present counts and percents.
    """
    def rows(frame, section, column, metric, value, text=F.lit(None).cast("string")):
        return frame.select(
            F.lit(section).alias("section"),
            column.cast("string").alias("column_name"),
            metric.cast("string").alias("metric"),
            value.cast("double").alias("value"),
            text.cast("string").alias("text"),
        )

    info = table_info(df)
    parts = [
        rows(info.filter(F.col("position") == 1), "shape", F.lit(None), F.lit("rows"), F.col("row_count")),
        rows(info.filter(F.col("position") == 1), "shape", F.lit(None), F.lit("columns"), F.lit(len(df.columns))),
        rows(info, "info", F.col("column_name"), F.lit("non_null"), F.col("non_null"), F.col("data_type")),
    ]
    desc = describe(df, numeric)
    for metric in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
        parts.append(rows(desc, "describe", F.col("column_name"), F.lit(metric), F.col(metric)))
    missing = nulls_by_column(df)
    parts.append(rows(missing, "missing", F.col("column_name"), F.lit("num_missing"), F.col("num_missing")))
    parts.append(rows(missing, "missing", F.col("column_name"), F.lit("fraction_missing"), F.col("fraction_missing")))
    per_row = nulls_by_row(df)
    parts.append(
        rows(per_row, "row_missing", F.lit(None), F.lit("num_rows"), F.col("num_rows"), F.col("num_cols_missing"))
    )
    top = top_values(df, k=k)
    parts.append(
        rows(top, "top_values", F.col("column_name"), F.concat(F.lit("rank_"), F.col("rank")), F.col("n"), F.col("value"))
    )
    if completeness:
        parts.append(rows(missing, "missing", F.col("column_name"), F.lit("percent_missing"), F.col("fraction_missing") * 100.0))
        comp = column_completeness(df)
        for metric in ("num_present", "pct_present"):
            parts.append(rows(comp, "completeness", F.col("column_name"), F.lit(metric), F.col(metric)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
