"""Money arithmetic: exact decimal sums, rounded once at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_total(amount: Column, places: int = 2) -> Column:
    """Exact decimal sum, rounded half away from zero, returned as double.

    Summing decimals keeps the total independent of partitioning; the cast to
    double happens only after rounding.
    """
    return F.round(F.sum(amount), places).cast("double")


def exact_total(amount: Column) -> Column:
    """Exact decimal sum, unrounded, returned as double."""
    return F.sum(amount).cast("double")
