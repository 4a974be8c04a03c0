"""Code-to-label mapping, recoding and right-closed binning as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# County names of the three FIPS codes in the property data.
COUNTY_NAMES = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}

# Short indicator-column names for the same three counties.
COUNTY_INDICATORS = {6037: "LA", 6059: "Orange", 6111: "Ventura"}


def map_labels(column: Column, mapping: Mapping[object, object]) -> Column:
    """Label for each listed value; any other value, or NULL, becomes NULL."""
    expr = None
    for value, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(column == F.lit(value), F.lit(label))
    return expr if expr is not None else F.lit(None)


def recode_values(column: Column, mapping: Mapping[object, object], keep_others: bool = True) -> Column:
    """Replace listed values; others are kept (or become NULL when ``keep_others`` is False)."""
    expr = map_labels(column, mapping)
    return expr.otherwise(column) if keep_others else expr


def _edge_text(edge: float) -> str:
    if edge == float("inf"):
        return "inf"
    if edge == float("-inf"):
        return "-inf"
    return str(int(edge)) if float(edge).is_integer() else repr(float(edge))


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Interval texts ``(lo, hi]`` of the bins between consecutive edges."""
    return [f"({_edge_text(lo)}, {_edge_text(hi)}]" for lo, hi in zip(edges[:-1], edges[1:])]


def bin_index(column: Column, edges: Sequence[float]) -> Column:
    """0-based index of the right-closed bin ``(edge[i], edge[i+1]]``; outside is NULL."""
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (column > F.lit(lo)) & (column <= F.lit(hi))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(i))
    return expr.cast("int")


def bin_label(column: Column, edges: Sequence[float]) -> Column:
    """Interval text ``(lo, hi]`` of the value's bin; outside is NULL."""
    expr = None
    for label, lo, hi in zip(bin_labels(edges), edges[:-1], edges[1:]):
        cond = (column > F.lit(lo)) & (column <= F.lit(hi))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr
