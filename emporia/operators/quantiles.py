"""Exact quantiles of many columns at once, without holding a column in one task.

Values are first reduced to (feature, value, count) by a partially aggregated
shuffle. A running count over the global (feature, value) order, computed on
range partitions, then gives every distinct value its span of positions. The
wanted positions p * (n - 1) are looked up with a broadcast of a few target
rows per feature and interpolated linearly between their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.keys import with_running_total


def long_form(df: DataFrame, columns: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """One row per (row, column) with the column name and its double value."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def exact_quantiles(
    long_df: DataFrame,
    probabilities: Sequence[float],
    group: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Linearly interpolated quantiles per group: (group, p, n, quantile).

    The p-quantile of n sorted values v[0..n-1] sits at position p * (n - 1).
    Nulls and NaNs are ignored.
    """
    spark = long_df.sparkSession
    values = long_df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__w"))
    ranked = with_running_total(counts, [F.col(group).asc(), F.col(value).asc()], "__w", "__cum")
    starts = ranked.groupBy(group).agg(
        F.min(F.col("__cum") - F.col("__w")).alias("__start"), F.sum("__w").alias("__n")
    )
    sizes = {r[group]: (int(r["__start"]), int(r["__n"])) for r in starts.collect()}
    targets = []
    for g, (start, n) in sizes.items():
        for p in probabilities:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            targets.append((g, float(p), n, pos, start + lo, start + hi, float(pos - lo)))
    schema = f"`{group}` string, p double, n bigint, pos double, lo bigint, hi bigint, frac double"
    if not targets:
        return spark.createDataFrame([], f"`{group}` string, p double, n bigint, quantile double")
    wanted = F.broadcast(spark.createDataFrame(targets, schema))
    first = F.col("__cum") - F.col("__w")
    last = F.col("__cum") - F.lit(1)
    covers_lo = (first <= F.col("lo")) & (F.col("lo") <= last)
    covers_hi = (first <= F.col("hi")) & (F.col("hi") <= last)
    hits = ranked.join(wanted, group).where(covers_lo | covers_hi)
    picked = hits.groupBy(group, "p", "n", "frac").agg(
        F.max(F.when(covers_lo, F.col(value))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col(value))).alias("v_hi"),
    )
    return picked.select(
        group,
        "p",
        "n",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"),
    )


def quantile_columns(
    long_df: DataFrame, probabilities: dict[str, float], group: str = "feature", value: str = "value"
) -> DataFrame:
    """Quantiles pivoted to one row per group, one named column per probability."""
    q = exact_quantiles(long_df, list(probabilities.values()), group, value)
    aggs = [F.max(F.when(F.col("p") == F.lit(p), F.col("quantile"))).alias(name) for name, p in probabilities.items()]
    return q.groupBy(group).agg(*aggs)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per column with exact non-null counts: (feature, n, q1, q2, q3).

    Greenwald-Khanna sketches merge across partitions; each returned value is
    present in the column and its rank is within n / ``accuracy`` of the
    exact rank. Nulls and NaNs are ignored.
    """
    values = long_form(df, columns).where(F.col("value").isNotNull() & ~F.isnan(F.col("value")))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        values.groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("feature", "n", *[F.col("__q")[i].alias(f"q{i + 1}") for i in range(3)])
    )
