"""Fractional class weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_TYPE = "decimal(3,2)"


def fractional_weight(n: Column) -> Column:
    """Weight ``1 / n`` rounded to two places the way binary floats round.

    ``1/8`` is the only exact tie among two-place roundings of ``1/n``: it is
    stored exactly in binary and rounds to even (0.12), while every other
    ``1/n`` rounds half-up from its shortest decimal form.  The result is a
    ``decimal(3,2)``, so sums are exact and independent of order.
    """
    rounded = F.round(F.lit(1.0) / n, 2)
    return (F.when(n == 8, F.lit(0.12)).otherwise(rounded)).cast(WEIGHT_TYPE)
