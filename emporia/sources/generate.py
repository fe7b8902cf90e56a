"""Synthetic tables of any size, generated on the executors.

Every random draw is a hash of (seed, row id, purpose), so a row's values
depend only on its id: the output is the same however the range is
partitioned, and a lost task recomputes exactly the rows it lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.features import MEASUREMENTS

_MANTISSA = 1 << 53


def uniform(seed: int, row: Column, *purpose: int) -> Column:
    """A uniform draw in (0, 1) from a hash of the seed, the row and a purpose tag."""
    h = F.xxhash64(F.lit(seed), row, *[F.lit(p) for p in purpose])
    bits = F.pmod(h, F.lit(_MANTISSA))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def normal(seed: int, row: Column, tag: int) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1, u2 = uniform(seed, row, tag, 0), uniform(seed, row, tag, 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


@dataclass(frozen=True)
class ClassSpec:
    """One generated class: its label, per-column means and deviations, and row count."""
    label: str
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int


def generate_specimens(
    spark: SparkSession,
    classes: Sequence[ClassSpec],
    columns: Sequence[str] = MEASUREMENTS,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """Labelled rows drawn from independent normals per class and column.

    Ids 0 .. n-1 are laid out class after class in the given order.
    """
    total = sum(c.rows for c in classes)
    ids = spark.range(0, total, numPartitions=num_partitions) if num_partitions else spark.range(0, total)
    row = F.col("id")
    bounds, start = [], 0
    for spec in classes:
        bounds.append((start, start + spec.rows, spec))
        start += spec.rows

    def by_class(pick) -> Column:
        expr = None
        for lo, hi, spec in bounds:
            cond = (row >= lo) & (row < hi)
            expr = F.when(cond, pick(spec)) if expr is None else expr.when(cond, pick(spec))
        return expr

    out = [row.alias("id")]
    for j, c in enumerate(columns):
        mean = by_class(lambda s, j=j: F.lit(float(s.means[j])))
        std = by_class(lambda s, j=j: F.lit(float(s.stds[j])))
        out.append((mean + std * normal(seed, row, j)).alias(c))
    out.append(by_class(lambda s: F.lit(s.label)).alias("class"))
    return ids.select(*out)


def generate_baskets(
    spark: SparkSession,
    n: int,
    pool: Sequence[str],
    groups: Sequence[tuple[Sequence[str], float]] = (),
    min_items: int = 3,
    max_items: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Baskets of ``min_items`` to ``max_items`` distinct pool items, plus item groups.

    Each basket ranks the pool by a hashed key and keeps the first m items;
    then each group is added with its probability. Items are sorted and distinct.
    """
    row = F.col("id")
    size = (
        F.floor(uniform(seed, row, 1_000_000) * F.lit(max_items - min_items + 1)).cast("int") + F.lit(min_items)
    )
    keyed = F.array(
        *[F.struct(uniform(seed, row, 2_000_000 + i).alias("k"), F.lit(item).alias("item")) for i, item in enumerate(pool)]
    )
    chosen = F.transform(F.slice(F.array_sort(keyed), 1, size), lambda s: s["item"])
    basket = chosen
    for g, (items, p) in enumerate(groups):
        add = F.array(*[F.lit(x) for x in items])
        basket = F.when(uniform(seed, row, 3_000_000 + g) < F.lit(p), F.array_union(basket, add)).otherwise(basket)
    return spark.range(0, n).select(row.alias("basket_id"), F.array_sort(F.array_distinct(basket)).alias("items"))
