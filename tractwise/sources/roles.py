"""What a parcel column says about a parcel, told from its name and type.

Preparation steps choose columns by role: a mean or median of codes means nothing, and a count of rooms is a
whole number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, StructField, TimestampNTZType, TimestampType

KEY, TEXT, DATE, PLACE, CODE, FLAG, YEAR, COUNT, MEASURE = "key", "text", "date", "place", "code", "flag", "year", "count", "measure"


def role_of(field: StructField) -> str:
    """The role of one column."""
    name = field.name
    if name in ("id", "parcelid", "prediction_id"):
        return KEY
    if isinstance(field.dataType, StringType):
        return TEXT
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return DATE
    if name == "fips" or name.startswith("regionid") or "census" in name:
        return PLACE
    if "typeid" in name:
        return CODE
    if name.startswith("has") or name.endswith("flag"):
        return FLAG
    if "year" in name:
        return YEAR
    if name.startswith("numberof") or name.endswith("bathnbr") or (name.endswith("cnt") and "dollar" not in name):
        return COUNT
    return MEASURE


def columns_with_role(df: DataFrame, roles: Iterable[str], but: Iterable[str] = ()) -> list[str]:
    """Columns of ``df`` that have one of ``roles``, in order, without those in ``but``."""
    wanted, left_out = set(roles), set(but)
    return [f.name for f in df.schema.fields if role_of(f) in wanted and f.name not in left_out]
