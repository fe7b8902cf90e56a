"""As-of joins: for every row, the latest earlier value of the same keys.

A window per key would hand all rows of a frequent key to one task. Here the
rows are range-partitioned on key and order, so that partitions are of one size
and a frequent key simply spans several. The latest value is found inside each
partition; only for keys that span partitions it is carried on from the ones
before. There is at most one such key per partition border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import checkpoint_root, shuffle_partitions

_PART = "__part"


def with_latest(
    events: DataFrame, keys: list[str], order: list[str], value: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the rows of the same keys up to and including each row.

    ``order`` must leave no ties between rows that matter to each other. Keys
    must not be null. Rows without any such value get null.
    """
    checkpoint_root(events.sparkSession)
    parts = num_partitions or shuffle_partitions(events.sparkSession)
    ranged = events.repartitionByRange(parts, *keys, *order).withColumn(_PART, F.spark_partition_id())
    # pinned, as the borders between partitions come from a sample
    fixed = ranged.checkpoint(eager=True)
    inside = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = fixed.withColumn(out, F.last(value, ignorenulls=True).over(inside))

    key: Column = F.struct(*keys)
    borders = fixed.groupBy(_PART).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    lows = borders.select(F.col(_PART).alias("after"), F.col("low").alias("again"))
    spanning = borders.join(lows, (F.col("high") == F.col("again")) & (F.col(_PART) < F.col("after"))).select("high.*").distinct()
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    ends = fixed.join(F.broadcast(spanning), keys).groupBy(_PART, *keys).agg(last.alias("__end"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(_PART, *keys, F.last("__end", ignorenulls=True).over(before).alias("__carried"))
    joined = found.join(F.broadcast(carried), [_PART, *keys], "left")
    return joined.withColumn(out, F.coalesce(out, "__carried")).select(*events.columns, out)
