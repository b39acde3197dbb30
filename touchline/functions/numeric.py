"""Exact arithmetic for metric doubles.

Metric doubles are defined as exact sums rounded half away from zero. Summing
doubles depends on row order, so every measure is summed as a decimal (a double
casts to the decimal of its shortest text form) and rounded with Spark's
decimal `round`, which rounds half away from zero. Only the final value is a
double again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row precision: 16 integer and 12 fractional digits; sums widen to decimal(38, 12).
EXACT_TYPE = "decimal(28,12)"


def exact(c: Column) -> Column:
    """The exact decimal value of a double column; null from 1e16 on, so that one absurd value can't stop a job."""
    return c.try_cast(EXACT_TYPE)


def round_exact(c: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(c, places).cast("double")


def exact_sum(c: Column, places: int, null_as_zero: bool = True) -> Column:
    """Aggregate: exact sum of a double column, rounded to `places`."""
    value = F.coalesce(exact(c), F.lit(0).cast(EXACT_TYPE)) if null_as_zero else exact(c)
    return round_exact(F.sum(value), places)


def exact_avg(c: Column, places: int) -> Column:
    """Aggregate: exact mean of the non-null values, rounded; null when there are none."""
    return round_exact(F.avg(exact(c)), places)


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * numerator / denominator rounded half away from zero; 0.0 when the denominator is 0."""
    ratio = numerator.cast("decimal(20,0)") * 100 / denominator.cast("decimal(20,0)")
    return (
        F.when(F.coalesce(denominator, F.lit(0)) == 0, F.lit(0.0))
        .otherwise(round_exact(ratio, places))
    )
