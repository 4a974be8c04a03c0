"""Arithmetic with the division rules of the property features.

Spark's ANSI mode raises on ``x / 0`` and ``try_divide`` yields NULL, but a
ratio such as beds per bath must keep "some beds, no baths" apart from "no
data": a nonzero number over zero is signed infinity and only 0 / 0 (or a
missing operand) is NULL. Infinite ratios are capped later, explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` with NULL for a missing operand or 0 / 0 and signed infinity for x / 0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF)))
        .otherwise(num / den)
    )


def nan_to_null(column: Column) -> Column:
    """NaN as NULL, so counts, means and comparisons skip it like a missing value."""
    return F.when(F.isnan(column), F.lit(None)).otherwise(column)
