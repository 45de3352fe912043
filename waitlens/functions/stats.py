"""Aggregate expressions for distribution summaries.

Quantiles use Spark's exact ``percentile``, which interpolates linearly at
position ``q * (n - 1)`` and keeps one counter per distinct value; waits are
whole minutes, so the buffer stays small and merges map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quantile(col: Column | str, q: float) -> Column:
    return F.percentile(_c(col), q)


def quantiles(col: Column | str, qs: tuple[float, ...]) -> Column:
    """Array of exact quantiles, one per entry of ``qs``."""
    return F.percentile(_c(col), list(qs))


def sample_skewness(col: Column | str) -> Column:
    """Bias-corrected sample skewness G1 (Spark's ``skewness`` is the population g1)."""
    x = _c(col)
    n = F.count(x).cast("double")
    return F.when(n > 2, F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def sample_excess_kurtosis(col: Column | str) -> Column:
    """Bias-corrected sample excess kurtosis G2 (Spark's ``kurtosis`` is the population g2)."""
    x = _c(col)
    n = F.count(x).cast("double")
    return F.when(n > 3, ((n + 1) * F.kurtosis(x) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
