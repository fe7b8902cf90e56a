"""Gap-free surrogate keys and running totals in a global order.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned on the order instead, numbered
inside each partition, and shifted by the sizes of the partitions before
them. Only one number per partition reaches the driver.

Range bounds are sampled, so the partitioned rows are checkpointed to the
shared checkpoint folder before counting: later evaluations then see the same
rows in the same places, and a lost executor cannot renumber them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import checkpoint_root, shuffle_partitions

_PART = "__part"
_LOCAL = "__local"


def _partition_offsets(fixed: DataFrame, measure: Column) -> Column:
    """Expression giving, per partition, the total of ``measure`` before it."""
    rows = fixed.groupBy(_PART).agg(measure.alias("m")).collect()
    sizes = {r[_PART]: int(r["m"] or 0) for r in rows}
    n_parts = max(sizes) + 1 if sizes else 1
    ordered = [sizes.get(i, 0) for i in range(n_parts)]
    offsets = [0, *accumulate(ordered)][:n_parts]
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)


def with_dense_keys(
    df: DataFrame,
    order_by: list[Column | str],
    key_name: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering the rows start, start+1, ... in ``order_by``.

    Rows equal in the order get distinct consecutive keys in an unspecified
    order among themselves.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id is (partition << 33) + position in partition.
    local = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
    )
    fixed = local.checkpoint(eager=True)
    offset = _partition_offsets(fixed, F.count(F.lit(1)))
    return fixed.withColumn(key_name, (offset + F.col(_LOCAL) + F.lit(start)).cast("long")).drop(
        _PART, _LOCAL
    )


def with_running_total(
    df: DataFrame,
    order_by: list[Column | str],
    weight: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``, the total of ``weight`` over all rows up to and including this one.

    The order must be total (no ties) for the result to be well defined.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_by).withColumn(_PART, F.spark_partition_id())
    fixed = ranged.checkpoint(eager=True)
    offset = _partition_offsets(fixed, F.sum(F.col(weight)))
    w = (
        Window.partitionBy(_PART)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return fixed.withColumn(out, (offset + F.sum(F.col(weight)).over(w)).cast("long")).drop(_PART)
