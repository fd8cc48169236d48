"""Statistic expressions matching the usual sample definitions.

Spark's ``skewness`` and ``kurtosis`` are population moments; the report
values are the bias-adjusted sample versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skew(n: Column, g1: Column) -> Column:
    """Bias-adjusted skewness from count ``n`` and population skewness ``g1``."""
    n = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def adjusted_kurtosis(n: Column, g2: Column) -> Column:
    """Bias-adjusted excess kurtosis from population excess kurtosis ``g2``."""
    n = n.cast("double")
    return F.when(n >= 4, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (metric convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)
