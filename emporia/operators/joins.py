"""Joins whose broadcast side is bounded by a measured size, and skew-aware dimension joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.session import shuffle_partitions

# Largest table, in bytes, that is shipped whole to every executor.
BROADCAST_BYTES = 64 << 20


def measured_bytes(df: DataFrame) -> int:
    """Estimated size of the rows of ``df`` in memory, from the lengths of its texts and arrays."""
    size: Column = F.lit(0)
    for field in df.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0)) + 24
        elif isinstance(field.dataType, T.ArrayType):
            text = isinstance(field.dataType.elementType, T.StringType)
            inside = F.octet_length(F.array_join(field.name, "")) if text else F.lit(0)
            size = size + F.coalesce(inside, F.lit(0)) + 24 * (1 + F.greatest(F.size(field.name), F.lit(0)))
        else:
            size = size + 16
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows take at most ``max_bytes``.

    Meant for materialised dimensions, which are cheap to measure. Larger inputs
    are left to a shuffle join, where adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def hot_keys(facts: DataFrame, key: str, share: float | None = None) -> list:
    """Keys holding more than ``share`` of the rows (default: half a shuffle partition's share).

    One partially aggregated count; at most 1 / share keys can qualify, so the
    list is bounded.
    """
    parts = shuffle_partitions(facts.sparkSession)
    share = share if share is not None else 1.0 / (2 * parts)
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("__n") > F.lit(share * total)).collect()
    return [r[key] for r in rows]


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a dimension that has one row per key, robust to hot keys.

    A dimension within ``max_broadcast_bytes`` is broadcast. Otherwise the
    fact rows of hot keys are joined to their own few dimension rows by a
    broadcast join, and only the remaining rows take the shuffle join, so no
    task receives a hot key's rows.
    """
    cond: Column = facts[fact_key] == dim[dim_key]
    if measured_bytes(dim) <= max_broadcast_bytes:
        return facts.join(F.broadcast(dim), cond, how)
    hot = hot_keys(facts, fact_key)
    if not hot:
        return facts.join(dim, cond, how)
    marked = F.col(fact_key).isin(hot)
    hot_facts = facts.where(marked)
    cold_facts = facts.where(~marked | F.col(fact_key).isNull())
    hot_dim = dim.where(F.col(dim_key).isin(hot))
    return hot_facts.join(F.broadcast(hot_dim), hot_facts[fact_key] == hot_dim[dim_key], how).unionByName(
        cold_facts.join(dim, cold_facts[fact_key] == dim[dim_key], how)
    )
