"""Student's t distribution as Spark column expressions.

The two-sided p-value of ``t`` with ``v`` degrees of freedom is the regularised
incomplete beta ``I(v / (v + t^2); v/2, 1/2)``. Spark ships Apache Commons Math,
so the beta function is evaluated on the JVM through ``java_method``. The helpers
are meant for the one-row result of an aggregate, where the reflective call costs
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL if any argument is NULL."""
    x, a, b = x.cast("double"), a.cast("double"), b.cast("double")
    call = F.java_method(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def t_two_sided_p(t: Column, v: Column) -> Column:
    """Two-sided p-value of Student's t; NULL when t is NULL or v < 1."""
    v = v.cast("double")
    x = v / (v + t * t)
    return F.when(t.isNotNull() & (v >= 1), regularized_beta(x, v / 2.0, F.lit(0.5)))


def pearson_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r over n points, from t = r*sqrt((n-2)/(1-r^2)).

    p is 0 when |r| = 1 and NULL when n < 3 or r is NULL.
    """
    n = n.cast("double")
    v = n - 2.0
    t = r * F.sqrt(F.try_divide(v, 1.0 - r * r))
    return (
        F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(t_two_sided_p(t, v))
    )
