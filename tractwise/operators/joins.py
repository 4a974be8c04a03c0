"""Join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.stored import stored_table


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group).

    The key columns appear once in the result, taken from the left side (or the
    right side for rows only the right side has, in outer joins).
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    out = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) if how in ("right", "full", "outer", "full_outer", "right_outer") else left[k].alias(k) for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [renamed[c] for c in renamed.columns if not c.startswith("__r_")]
    return joined.select(*out, *rest_left, *rest_right)


def lookup_table(df: DataFrame) -> DataFrame:
    """``df`` worked out once and stored, for a join with a larger table.

    Its files tell Spark its size, by which the join broadcasts or shuffles it.
    """
    return stored_table(df, "lookup")
