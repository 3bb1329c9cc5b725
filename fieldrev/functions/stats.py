"""Statistical Column builders that never raise on degenerate input.

ANSI mode makes a division by zero an error, even inside ``corr``; these
builders return null where a statistic is undefined instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed in this type: totals don't depend on row order, and fractions of a cent count.
MONEY = "decimal(28,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both values are present.

    Null when fewer than two such rows exist or either series is constant.
    It is an ordinary mergeable aggregate, so it takes a partial step on
    every map task before any shuffle.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pair_count(x, y) -> Column:
    """Number of rows where both values are present."""
    return F.regr_count(_col(y).cast("double"), _col(x).cast("double"))


def pearson_p_value(r, n) -> Column:
    """Two-sided p-value of a Pearson r under no correlation.

    p = I(1 - r^2; (n - 2) / 2, 1 / 2), the regularised incomplete beta
    function, evaluated by the commons-math library bundled with Spark.
    Null when n is 2 or less or r is null.
    """
    r, n = _col(r), _col(n)
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - r * r))
    a = (n.cast("double") - F.lit(2.0)) / F.lit(2.0)
    p = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        a,
        F.lit(0.5),
    ).try_cast("double")
    return F.when((n > 2) & r.isNotNull(), p)


def pct_difference(value, base) -> Column:
    """(value - base) / base * 100, null when base is 0 or either is null."""
    value, base = _col(value), _col(base)
    return F.try_divide(value - base, base) * F.lit(100.0)


def round_half_even(c, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves to even."""
    return F.bround(_col(c), scale)


def money_sum(c) -> Column:
    """Exact sum of money values, fractions of a cent included, returned as a double.

    Summing as a decimal makes the total independent of partitioning and
    order, so an exactly cancelling group sums to exactly 0.
    """
    return F.sum(_col(c).cast(MONEY)).cast("double")
