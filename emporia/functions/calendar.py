"""Calendar attributes of dates, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int: year * 10000 + month * 100 + day."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday (Spark's dayofweek starts on Sunday)."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int")


def short_month_name(d: Column) -> Column:
    """English month name cut to three letters ('Jan')."""
    return F.date_format(d, "MMM")


def full_month_name(d: Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(d, "MMMM")
