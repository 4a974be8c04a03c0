"""Two-sample t-tests, Levene, one-way ANOVA and chi-square independence tests.

Each test reduces the data on Spark to per-group counts and moments in one
aggregate, then computes the statistic, degrees of freedom and p-value on that
single small row; the tails come from :mod:`tractwise.functions.stats`. NULL
values are skipped. Too few rows or a zero denominator give NULL results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.stats import chi2_upper_p, f_upper_p, t_two_sided_p
from tractwise.operators.joins import join_null_safe, lookup_table
from tractwise.operators.profile import crosstab_counts
from tractwise.operators.quantiles import exact_quantiles


def _moments(df: DataFrame, value: Column, group: Column, levels: Sequence) -> DataFrame:
    aggs = []
    for i, level in enumerate(levels, start=1):
        x = F.when(group == F.lit(level), value.cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.var_samp(x).alias(f"var{i}")]
    return df.agg(*aggs)


def student_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> dict[str, Column]:
    """Pooled-variance t, degrees of freedom and two-sided p from two groups' moments."""
    dof = (n1 + n2 - 2).cast("double")
    pooled = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    denom = F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    ok = (n1 >= 2) & (n2 >= 2) & (denom > 0)
    t = F.when(ok, (m1 - m2) / denom)
    df = F.when(ok, dof)
    return {"t": t, "df": df, "p_value": t_two_sided_p(t, df)}


def welch_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> dict[str, Column]:
    """Welch's t, Satterthwaite degrees of freedom and two-sided p from two groups' moments."""
    a1 = v1 / n1
    a2 = v2 / n2
    denom = F.sqrt(a1 + a2)
    df_den = a1 * a1 / (n1 - 1) + a2 * a2 / (n2 - 1)
    ok = (n1 >= 2) & (n2 >= 2) & (denom > 0) & (df_den > 0)
    t = F.when(ok, (m1 - m2) / denom)
    df = F.when(ok, (a1 + a2) * (a1 + a2) / df_den)
    return {"t": t, "df": df, "p_value": t_two_sided_p(t, df)}


def two_sample_t_test(df: DataFrame, value: str, group: Column, level1, level2, equal_var: bool = True) -> DataFrame:
    """One row ``n1, n2, mean1, mean2, t, df, p_value``: Student (pooled) or Welch, two-sided."""
    m = _moments(df, F.col(value), group, [level1, level2])
    c = F.col
    stats = (student_columns if equal_var else welch_columns)(c("n1"), c("n2"), c("mean1"), c("mean2"), c("var1"), c("var2"))
    return m.select(
        c("n1").cast("long").alias("n1"),
        c("n2").cast("long").alias("n2"),
        "mean1",
        "mean2",
        *[col.cast("double").alias(name) for name, col in stats.items()],
    )


def _with_grand_mean(groups: DataFrame) -> DataFrame:
    """Attach the mean of all values, one broadcast row, to a per-group table of ``__n, __m``."""
    grand = groups.agg((F.sum(F.col("__n") * F.col("__m")) / F.sum("__n")).alias("__grand"))
    return groups.join(F.broadcast(grand))


def _between_groups() -> Column:
    """Aggregate over a per-group table with the grand mean attached: sum of n (m - grand mean)^2."""
    return F.sum(F.col("__n") * F.pow(F.col("__m") - F.col("__grand"), 2))


def _anova_from_groups(groups: DataFrame) -> DataFrame:
    """``k, n, f, df1, df2, p_value`` from a small table of per-group ``__n, __m, __v``."""
    g = _with_grand_mean(groups.filter(F.col("__n") > 0))
    row = g.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("__n").alias("n"),
        _between_groups().alias("__between"),
        F.sum((F.col("__n") - 1) * F.coalesce(F.col("__v"), F.lit(0.0))).alias("__within"),
    )
    k = F.col("k")
    n = F.coalesce(F.col("n"), F.lit(0))
    ok = (k >= 2) & (n > k) & (F.col("__within") > 0)
    df1 = F.when(ok, (k - 1).cast("double"))
    df2 = F.when(ok, (n - k).cast("double"))
    f = F.when(ok, (F.col("__between") / df1) / (F.col("__within") / df2))
    return row.select(
        k.cast("int").alias("k"),
        n.cast("long").alias("n"),
        f.alias("f"),
        df1.alias("df1"),
        df2.alias("df2"),
        f_upper_p(f, df1, df2).alias("p_value"),
    )


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA of ``value`` across the non-NULL levels of ``group``; empty groups are left out."""
    groups = (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.col(value)).alias("__n"),
            F.avg(F.col(value).cast("double")).alias("__m"),
            F.var_samp(F.col(value).cast("double")).alias("__v"),
        )
    )
    return _anova_from_groups(groups)


def median_deviations(df: DataFrame, value: str, group: str) -> DataFrame:
    """``group, __x, __z`` with ``__z = |x - median of its group|`` (exact, interpolated medians)."""
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("__x"))
    medians = exact_quantiles(rows, "__x", {"__med": 0.5}, by=[group]).select(group, "__med")
    joined = join_null_safe(rows, lookup_table(medians), [group])
    return joined.select(group, "__x", F.abs(F.col("__x") - F.col("__med")).alias("__z"))


def levene_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test: ``k, n, f, df1, df2, p_value`` on the deviations."""
    return one_way_anova(median_deviations(df, value, group), "__z", group)


def _two_group_table(df: DataFrame, value: str, group: str, level1, level2) -> DataFrame:
    """Per level: counts, means and variances of the values and of their median deviations."""
    two = df.filter(F.col(group).isin(level1, level2))
    z = median_deviations(two, value, group)
    return z.groupBy(group).agg(
        F.count("__x").alias("__n"),
        F.avg("__x").alias("__mx"),
        F.var_samp("__x").alias("__vx"),
        F.avg("__z").alias("__m"),
        F.var_samp("__z").alias("__v"),
    )


def _levene_row(groups: DataFrame, group: str, level1, level2) -> DataFrame:
    """One row: both groups' value moments and the Levene statistic, from the two-row group table."""
    is1 = F.col(group) == F.lit(level1)
    is2 = F.col(group) == F.lit(level2)
    row = _with_grand_mean(groups).agg(
        F.coalesce(F.max(F.when(is1, F.col("__n"))), F.lit(0)).alias("n1"),
        F.coalesce(F.max(F.when(is2, F.col("__n"))), F.lit(0)).alias("n2"),
        F.max(F.when(is1, F.col("__mx"))).alias("mean1"),
        F.max(F.when(is2, F.col("__mx"))).alias("mean2"),
        F.max(F.when(is1, F.col("__vx"))).alias("var1"),
        F.max(F.when(is2, F.col("__vx"))).alias("var2"),
        _between_groups().alias("__between"),
        F.sum((F.col("__n") - 1) * F.coalesce(F.col("__v"), F.lit(0.0))).alias("__within"),
    )
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & (F.col("__within") > 0)
    dof2 = (F.col("n1") + F.col("n2") - 2).cast("double")
    w = F.when(ok, F.col("__between") / (F.col("__within") / dof2))
    return row.select(
        "*",
        w.alias("w"),
        F.when(ok, F.lit(1.0)).alias("df1"),
        F.when(ok, dof2).alias("df2"),
        f_upper_p(w, F.when(ok, F.lit(1.0)), F.when(ok, dof2)).alias("levene_p"),
    )


def two_group_levene(df: DataFrame, value: str, group: str, level1, level2) -> DataFrame:
    """``n1, n2, w, df1, df2, p_value`` for two levels of ``group``."""
    row = _levene_row(_two_group_table(df, value, group, level1, level2), group, level1, level2)
    return row.select(
        F.col("n1").cast("long"), F.col("n2").cast("long"), "w", "df1", "df2", F.col("levene_p").alias("p_value")
    )


def compare_means(
    df: DataFrame, value: str, group: Column, level1, level2, levene_alpha: float = 0.05, alpha: float = 0.01
) -> DataFrame:
    """Levene first, then Student when the variances look equal and Welch otherwise.

    ``n1, n2, levene_p, equal_var, t, df, p_value, reject``. The value moments
    and the Levene statistic come from the same two-row group table.
    """
    labelled = df.select(F.col(value), group.alias("__grp"))
    row = _levene_row(_two_group_table(labelled, value, "__grp", level1, level2), "__grp", level1, level2)
    c = F.col
    args = (c("n1"), c("n2"), c("mean1"), c("mean2"), c("var1"), c("var2"))
    st = student_columns(*args)
    we = welch_columns(*args)
    equal = c("levene_p") >= F.lit(levene_alpha)

    def pick(name: str) -> Column:
        return F.when(equal, st[name]).otherwise(we[name])

    return row.select(
        c("n1").cast("long"),
        c("n2").cast("long"),
        "levene_p",
        equal.alias("equal_var"),
        pick("t").cast("double").alias("t"),
        pick("df").cast("double").alias("df"),
        pick("p_value").cast("double").alias("p_value"),
        (pick("p_value") < F.lit(alpha)).alias("reject"),
    )


def chi_square_test(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Independence test on the zero-filled table of counts: ``n, dof, chi2, p_value``.

    Yates' correction (|O - E| shrunk by 0.5, not below 0) applies at one
    degree of freedom. NULL when dof = 0.
    """
    cells = crosstab_counts(df, row_col, col_col, "__o")
    total = Window.partitionBy()
    by_row = Window.partitionBy(row_col)
    by_col = Window.partitionBy(col_col)
    e = cells.select(
        "__o",
        F.sum("__o").over(by_row).alias("__r"),
        F.sum("__o").over(by_col).alias("__c"),
        F.sum("__o").over(total).alias("__n"),
        F.size(F.collect_set(row_col).over(total)).alias("__nr"),
        F.size(F.collect_set(col_col).over(total)).alias("__nc"),
    )
    e = e.withColumn("__e", F.col("__r") * F.col("__c") / F.col("__n"))
    dof = (F.col("__nr") - 1) * (F.col("__nc") - 1)
    e = e.withColumn("__dof", dof)
    corr = F.when(F.col("__dof") == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    dev = F.greatest(F.abs(F.col("__o") - F.col("__e")) - corr, F.lit(0.0))
    row = e.agg(
        F.max("__n").alias("n"),
        F.max("__dof").alias("dof"),
        F.sum(dev * dev / F.col("__e")).alias("__chi2"),
    )
    ok = F.col("dof") > 0
    chi2 = F.when(ok, F.col("__chi2"))
    return row.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("dof").cast("int").alias("dof"),
        chi2.alias("chi2"),
        chi2_upper_p(chi2, F.col("dof").cast("double")).alias("p_value"),
    )
