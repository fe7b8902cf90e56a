"""Grouped reductions that stay safe when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dominant_value(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per key, counted in rows.

    Ties go to the smallest value (binary, i.e. code-point order for text).
    Keys whose values are all null are absent from the result.

    Both steps are plain aggregations, so map-side partial aggregation
    shrinks a hot key before any shuffle; no group is ever collected.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__n")).alias("neg_n"), F.col(value).alias("v"))).alias("__best")
    )
    return best.select(*keys, F.col("__best.v").alias(out))
