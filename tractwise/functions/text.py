"""Rendering values as text for reports that mix column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(column: Column) -> Column:
    """A double as its shortest exact decimal text, never in exponent form.

    Spark renders doubles like Java (``3.405E7``, ``1.0E-4``); the exponent is
    folded back into the digits so the result reads ``34050000.0`` and
    ``0.0001``. Finite values keep at least one digit after the point.
    """
    s = column.cast("string")
    neg = s.startswith("-")
    body = F.when(neg, F.substr(s, F.lit(2))).otherwise(s)
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    digits = F.concat(F.substring_index(mantissa, ".", 1), F.substring_index(mantissa, ".", -1))
    int_len = exponent + 1
    n = F.length(digits)
    positive_exp = (
        F.when(n <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + 1)))
    )
    stripped = F.regexp_replace(digits, "0+$", "")
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), stripped)
    expanded = F.when(exponent >= 0, positive_exp).otherwise(negative_exp)
    whole = (column == F.rint(column)) & (F.abs(column) < F.lit(1e15)) & (column != F.lit(0.0))
    # most values are whole or short enough to need no rewriting
    return (
        F.when(column.isNull(), F.lit(None).cast("string"))
        .when(whole, F.concat(column.cast("long").cast("string"), F.lit(".0")))
        .when(~s.contains("E"), s)
        .otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), expanded))
    )
