"""Rounding that matches how the figures are published.

Two conventions are in use:

* ``round_half_even`` rounds the exact binary value of a double, halves to
  even, as Python's ``round(x, n)`` does (12.25 gives 12.2, 0.15 gives 0.1
  because 0.15 is stored slightly below one half).  Multiplying by ``10**n``
  in floating point can land exactly on a half and hide which side the true
  product lies, so the product is formed exactly with Dekker's two-product
  and the rounding error decides ties.
* ``round_half_up`` rounds halves away from zero on the decimal value, as
  SQL ``ROUND`` on numeric does (12.25 gives 12.3).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves whose products are exact.
_SPLIT = 134217729.0


def _split_const(x: float) -> tuple[float, float]:
    c = _SPLIT * x
    hi = c - (c - x)
    return hi, x - hi


def _exact_product(a: Column, b: float) -> tuple[Column, Column]:
    """``(p, e)`` with ``p = fl(a * b)`` and ``a * b = p + e`` exactly."""
    p = a * F.lit(b)
    c = F.lit(_SPLIT) * a
    ah = c - (c - a)
    al = a - ah
    bh, bl = _split_const(b)
    e = ((ah * F.lit(bh) - p) + ah * F.lit(bl) + al * F.lit(bh)) + al * F.lit(bl)
    return p, e


def round_half_even(col: Column | str, digits: int = 1) -> Column:
    """Round the double to ``digits`` places, ties to even, on its exact value."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    scale = float(10 ** digits)
    p, e = _exact_product(x, scale)
    f = F.floor(p).cast("double")
    at_half = (p - f) == F.lit(0.5)
    r = (F.when(at_half & (e > 0), f + 1.0)
         .when(at_half & (e < 0), f)
         .otherwise(F.rint(p)))
    return r / F.lit(scale)


def round_half_up(col: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` places, halves away from zero."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.round(x, digits)


def round_int_half_even(col: Column | str) -> Column:
    """Nearest integer, ties to even, as an int."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.rint(x).cast("int")
