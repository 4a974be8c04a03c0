"""Feature engineering on parcel records: labels, indicators, ratios, bins, casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arith import ieee_divide
from tractwise.functions.labels import COUNTY_INDICATORS, COUNTY_NAMES, map_labels
from tractwise.operators.columns import quoted

SQFT_PER_ACRE = 43560.0
ASSESSMENT_YEAR = 2017


def county_label(fips: Column | None = None) -> Column:
    """County name of a FIPS code; other codes and NULL give NULL."""
    return map_labels(F.col("fips") if fips is None else fips, COUNTY_NAMES)


def derived_features(assessment_year: int = ASSESSMENT_YEAR) -> dict[str, Column]:
    """Building age, tax rate, acreage, value densities and bed-bath ratio.

    Ratios follow :func:`ieee_divide`: NULL operands give NULL, a nonzero
    number over zero gives signed infinity, 0 / 0 gives NULL. Nothing is rounded.
    """
    c = F.col
    return {
        "age": (F.lit(assessment_year) - c("yearbuilt")).cast("int"),
        "taxrate": ieee_divide(c("taxamount"), c("taxvaluedollarcnt")),
        "acres": ieee_divide(c("lotsizesquarefeet"), F.lit(SQFT_PER_ACRE)),
        "structure_dollar_per_sqft": ieee_divide(c("structuretaxvaluedollarcnt"), c("calculatedfinishedsquarefeet")),
        "land_dollar_per_sqft": ieee_divide(c("landtaxvaluedollarcnt"), c("lotsizesquarefeet")),
        "bed_bath_ratio": ieee_divide(c("bedroomcnt"), c("bathroomcnt")),
    }


def micro_to_degrees(column: Column) -> Column:
    """Coordinates in micro-degrees as degrees."""
    return column / F.lit(1e6)


def truncate_to_long(column: Column) -> Column:
    """Whole number toward zero as a 64-bit integer; NULL stays NULL."""
    return column.cast("long")


def indicators(column: Column, levels: Mapping[object, str]) -> dict[str, Column]:
    """One 0/1 column per level; NULL or any other value gives 0 everywhere."""
    return {name: F.coalesce(column == F.lit(level), F.lit(False)).cast("int") for level, name in levels.items()}


def county_indicators(fips: Column | None = None) -> dict[str, Column]:
    """``LA``, ``Orange`` and ``Ventura`` 0/1 indicator columns of a FIPS code."""
    return indicators(F.col("fips") if fips is None else fips, COUNTY_INDICATORS)


def one_hot(df: DataFrame, column: str, levels: Sequence | None = None, prefix: str | None = None, drop_source: bool = False) -> DataFrame:
    """One 0/1 column per sorted level (none dropped); missing is all zeros.

    Without ``levels`` the distinct values are collected first; that list is
    bounded by the column's cardinality, so use it for categorical columns.
    """
    if levels is None:
        levels = [r[0] for r in df.select(column).filter(quoted(column).isNotNull()).distinct().orderBy(column).collect()]
    prefix = f"{column}_" if prefix is None else prefix
    names = {level: f"{prefix}{level}" for level in levels}
    out = df.withColumns(indicators(quoted(column), names))
    return out.drop(column) if drop_source else out
