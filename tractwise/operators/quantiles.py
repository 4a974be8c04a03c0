"""Exact, linearly interpolated quantiles that never gather a group into one task.

The p quantile of n sorted values sits at position (n - 1)p counted from 0,
interpolating between the two neighbouring values, as pandas and DuckDB's
``quantile_cont`` define it. Spark's exact ``percentile`` aggregate reaches the
same answer but merges every distinct value of a group in one task, which a
group holding a third of a large table cannot afford. Here the work is split
in two passes over the data:

1. One aggregate per group gives the count and ``percentile_approx`` brackets
   just below and above each wanted fraction. The sketch's rank error is at most
   n / accuracy and the brackets sit four times that far from the fraction, so
   in a group of more than ``accuracy`` values they are at least three ranks
   clear of the wanted positions. A smaller group simply uses its minimum and
   maximum as brackets; it has at most ``accuracy`` values to count.
2. Values inside a bracket are counted per distinct value, and values below it
   in a single count. A running sum over those few rows gives exact ranks, from
   which the two neighbours of each position are read and interpolated.

Ties are counted, never listed, so a value repeated across most of a group
costs one row. A bracket expected to hold more than ``candidate_limit``
values is first narrowed by further passes (see :func:`_narrow_brackets`), so
the ranked set stays bounded however large a group grows. Should a bracket
ever miss its rank the job fails rather than return a wrong number.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.operators.column_summaries import summary_table
from tractwise.operators.joins import join_null_safe, lookup_table
from tractwise.sources.stored import stored_table

DEFAULT_ACCURACY = 10_000

# Largest number of values a bracket may hold before it is narrowed by another pass.
CANDIDATE_LIMIT = 1_000_000

# Fractions sketched when a bracket is narrowed: its values are cut into this many slices.
REFINE_GRID = 1000

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str = "n",
    extra_aggs: Sequence = (),
    candidate_limit: int = CANDIDATE_LIMIT,
) -> DataFrame:
    """One row per group of ``by``: the group keys, the non-null count and one column per fraction.

    NULL values are skipped; a group with no values has count 0 and NULL quantiles.
    NULL group keys form their own group. ``extra_aggs`` are further aggregate
    columns over the same rows (the value column is ``__x``), computed in the
    same pass and returned after the count.
    """
    by = list(by)
    names = list(probs)
    fractions = [float(probs[name]) for name in names]
    for p in fractions:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"quantile fraction {p} outside [0, 1]")
    delta = 4.0 / accuracy
    lows = [max(p - delta, 0.0) for p in fractions]
    highs = [min(p + delta, 1.0) for p in fractions]

    keyed = not by
    if keyed:
        by = ["__all"]
        base = df.select(F.lit(0).alias("__all"), F.col(value).cast("double").alias("__x"))
    else:
        base = df.select(*[F.col(b) for b in by], F.col(value).cast("double").alias("__x"))

    stats = lookup_table(base.groupBy(*by).agg(
        F.count("__x").alias("__n"),
        F.min("__x").alias("__min"),
        F.max("__x").alias("__max"),
        F.percentile_approx("__x", lows + highs, accuracy).alias("__br"),
        *extra_aggs,
    ))
    extra_names = [c for c in stats.columns if c not in (*by, "__n", "__min", "__max", "__br")]

    entries = []
    k = len(fractions)
    for i, p in enumerate(fractions):
        small = F.col("__n") <= F.lit(accuracy)
        lo = F.col("__min") if lows[i] <= 0.0 else F.when(small, F.col("__min")).otherwise(F.col("__br")[i])
        hi = F.col("__max") if highs[i] >= 1.0 else F.when(small, F.col("__max")).otherwise(F.col("__br")[k + i])
        pos = (F.col("__n") - 1).cast("double") * F.lit(p)
        entries.append(
            F.struct(
                F.lit(i).alias("__qi"),
                lo.alias("__a"),
                hi.alias("__b"),
                F.floor(pos).cast("long").alias("__rlo"),
                F.ceil(pos).cast("long").alias("__rhi"),
                (pos - F.floor(pos)).alias("__frac"),
            )
        )
    brackets = stats.filter(F.col("__n") > 0).select(
        *by, "__n", F.explode(F.array(*entries)).alias("__e")
    ).select(*by, "__n", "__e.*")
    values = base.filter(F.col("__x").isNotNull())
    brackets = _narrow_brackets(values, by, brackets, accuracy, max(candidate_limit, accuracy))
    near = join_null_safe(values, brackets, by).filter(F.col("__x") <= F.col("__b"))
    near = near.withColumn("__k", F.when(F.col("__x") >= F.col("__a"), F.col("__x")))
    group_keys = [*by, "__qi", "__n", "__rlo", "__rhi", "__frac"]
    counted = near.groupBy(*group_keys, "__k").agg(F.count(F.lit(1)).alias("__c"))

    w = Window.partitionBy(*[F.col(c) for c in by], F.col("__qi")).orderBy(
        F.col("__k").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("__end", F.sum("__c").over(w)).withColumn(
        "__start", F.col("__end") - F.col("__c")
    )

    def at(rank_col: str):
        hit = F.col("__k").isNotNull() & (F.col("__start") <= F.col(rank_col)) & (F.col(rank_col) < F.col("__end"))
        return F.max(F.when(hit, F.col("__k")))

    picked = ranked.groupBy(*group_keys).agg(at("__rlo").alias("__vlo"), at("__rhi").alias("__vhi"))
    interpolated = F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))
    checked = F.when(
        F.col("__vlo").isNull() | F.col("__vhi").isNull(),
        F.raise_error(F.lit("exact_quantiles: approximate bracket missed its rank")),
    ).otherwise(interpolated)
    picked = picked.select(*by, "__qi", checked.cast("double").alias("__q"))

    wide = picked.groupBy(*by).agg(
        *[F.max(F.when(F.col("__qi") == i, F.col("__q"))).alias(name) for i, name in enumerate(names)]
    )
    result = join_null_safe(stats.select(*by, F.col("__n").alias(count_name), *extra_names), wide, by, "left")
    if keyed:
        result = result.drop("__all")
    return result


def _narrow_brackets(values: DataFrame, by: Sequence[str], brackets: DataFrame, accuracy: int, limit: int) -> DataFrame:
    """Narrow every bracket expected to hold more than ``limit`` values between its ends.

    One pass per level: for each such bracket, count the values up to its lower end and those
    strictly between its ends, and sketch the latter at ``REFINE_GRID`` evenly spaced fractions.
    The wanted positions then fall between two sketch points a few slices apart, which become the
    new ends. Each level leaves fewer values between them, so the loop ends.
    """
    grid = REFINE_GRID
    margin = 2 + math.ceil(2 * grid / accuracy)
    if 2 * margin + 2 >= grid:
        raise ValueError(f"accuracy {accuracy} is too low to narrow brackets")
    keys = [*by, "__qi"]
    x, a, b, m = F.col("__x"), F.col("__a"), F.col("__b"), F.col("__m")
    expected = F.when(F.col("__n") <= accuracy, F.col("__n")).otherwise(8.0 * F.col("__n") / accuracy)
    brackets = brackets.withColumn("__between", expected.cast("double"))
    wide = (F.col("__between") > limit) & (a < b)

    def slice_of(rank: str) -> Column:
        return (F.col(rank) - F.col("__before")) * float(grid) / F.greatest(m, F.lit(1))

    lower = F.greatest(F.least(F.floor(slice_of("__rlo")) - margin, F.lit(grid - margin)), F.lit(0)).cast("int")
    upper = F.least(F.greatest(F.ceil(slice_of("__rhi")) + 1 + margin, F.lit(margin)), F.lit(grid)).cast("int")
    narrow = F.coalesce(m > limit, F.lit(False))
    while brackets.filter(wide).take(1):
        between = (x > a) & (x < b)
        found = join_null_safe(values, brackets.filter(wide).select(*keys, "__a", "__b"), by).groupBy(*keys).agg(
            F.count_if(x <= a).alias("__before"),
            F.count_if(between).alias("__m"),
            F.percentile_approx(F.when(between, x), [i / grid for i in range(grid + 1)], accuracy).alias("__sk"),
        )
        narrowed = join_null_safe(brackets, found, keys, "left").withColumns({"__lo": lower, "__hi": upper}).select(
            *keys, "__n", "__rlo", "__rhi", "__frac",
            F.when(narrow & (F.col("__lo") > 0), F.get("__sk", F.col("__lo"))).otherwise(a).alias("__a"),
            F.when(narrow & (F.col("__hi") < grid), F.get("__sk", F.col("__hi"))).otherwise(b).alias("__b"),
            F.when(narrow, m * (F.col("__hi") - F.col("__lo")) / float(grid))
            .otherwise(F.coalesce(m.cast("double"), F.col("__between"))).alias("__between"),
        )
        brackets = stored_table(narrowed, "quantile_brackets")
    return brackets.drop("__between")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    name_col: str = "column_name",
) -> DataFrame:
    """Quantiles of several columns at once: one row per group and column name.

    Columns are read side by side. Only with very many groups are they stacked into one long value column.
    """
    if name_col == "column_name":
        table = summary_table(df, columns, probs, by, ["n", *probs])
        if table is not None:
            return table
    long = unpivot_numeric(df, columns, by, name_col)
    return exact_quantiles(long, "__v", probs, by=[*by, name_col], accuracy=accuracy)


def unpivot_numeric(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), name_col: str = "column_name") -> DataFrame:
    """Stack ``columns`` (as doubles) into ``(by..., name_col, __v)`` rows, NULLs kept."""
    cast = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(by), list(columns), name_col, "__v")
