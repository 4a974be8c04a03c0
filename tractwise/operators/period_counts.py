"""Distinct counts per month, quarter, year and overall from stored summaries that merge.

Each month with rows has one sketch per counted column, a few kilobytes however many rows it stands for. Sketches
of months merge into those of longer periods without counting anything twice, and later rows are
merged into the stored months without reading earlier rows again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: about 0.8% standard error at 16 KB.
REGISTERS = 14


def month_summaries(rows: DataFrame, date: str, counted: Mapping[str, str]) -> DataFrame:
    """``month`` and a sketch column for each ``{name: column}`` in ``counted``; rows without a date are left out."""
    months = rows.where(F.col(date).isNotNull()).groupBy(F.trunc(date, "month").alias("month"))
    return months.agg(*(F.hll_sketch_agg(column, REGISTERS).alias(name) for name, column in counted.items()))


def merged_summaries(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Stored months with later ones added; adding the same rows again changes no count."""
    names = [c for c in stored.columns if c != "month"]
    return stored.unionByName(later).groupBy("month").agg(*(F.hll_union_agg(c).alias(c) for c in names))


def counts_by_period(summaries: DataFrame) -> DataFrame:
    """``grain``, ``period_start`` and an estimate per sketch for every month, quarter and year, and for all together."""
    names = [c for c in summaries.columns if c != "month"]
    periods = F.array(
        *(F.struct(F.lit(grain).alias("grain"), F.trunc("month", grain).alias("start")) for grain in ("month", "quarter", "year")),
        F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("start")),
    )
    rows = summaries.select("*", F.inline(periods))
    merged = rows.groupBy("grain", "start").agg(F.min("month").alias("first"), *(F.hll_union_agg(c).alias(c) for c in names))
    return merged.select("grain", F.coalesce("start", "first").alias("period_start"), *(F.hll_sketch_estimate(c).alias(c) for c in names))
