"""Tail probabilities of the t, F and chi-square distributions as SQL expressions.

Spark SQL has no distribution functions, but it ships Apache Commons Math, whose
regularised incomplete beta and gamma functions give every tail used here. They
are called through ``reflect`` on the one aggregated row of a test, and guarded
so that a NULL argument (too few rows, zero variance) yields NULL instead of an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I_x(a, b); NULL for a missing or invalid argument."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0)
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(ok, call.cast("double"))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma function Q(a, x); NULL for a missing or invalid argument."""
    ok = x.isNotNull() & a.isNotNull() & (a > 0) & (x >= 0)
    call = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double"))
    return F.when(ok, call.cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return F.when(
        t.isNotNull() & df.isNotNull() & (df > 0),
        regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)),
    )


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """P(F >= f) for the F distribution with (df1, df2) degrees of freedom."""
    return F.when(
        f.isNotNull() & df1.isNotNull() & df2.isNotNull() & (df1 > 0) & (df2 > 0) & (f >= 0),
        regularized_beta(df2 / (df2 + df1 * f), df2 / 2.0, df1 / 2.0),
    )


def chi2_upper_p(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for the chi-square distribution with ``dof`` degrees of freedom."""
    return F.when(
        chi2.isNotNull() & dof.isNotNull() & (dof > 0),
        regularized_gamma_q(dof / 2.0, chi2 / 2.0),
    )
