"""Small pieces the training-data jobs share: readers, word rules, pinned and size-checked tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.session import checkpoint_root
from emporia.sources.tables import table_path

# White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Largest table, in bytes, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for what starts meanwhile; the earlier ones come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Bytes of a table that a Python worker gets at once. By default it is 64 MB, which a worker holds
# several times over: as Arrow batch, as pandas objects and in its results.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the text, page, conversation or vector tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The files outlive a lost executor, so later steps never recompute it and
    never see other rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """The side of a join, marked for broadcast if it has at most ``most`` measured bytes.

    ``df`` should be pinned: it is read once to be measured. A larger side is
    returned unmarked and takes a shuffle join, whose hot keys adaptive
    execution splits.
    """
    size: Column = F.lit(0)
    for field in df.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0)) + 24
        elif isinstance(field.dataType, T.ArrayType):
            size = size + 24 + 8 * F.greatest(F.size(field.name), F.lit(0))
        else:
            size = size + 16
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= most else df


class BitFilter:
    """Tells which whole numbers may be among those of a column, by one bit for each remainder.

    It has the same size however many there are. A number that was put in is
    always found; another one seldom.
    """

    ROW = 32_768  # bits in a row of Spark's bitmap functions

    def __init__(self, bits: int = 1 << 26):
        self.count, self.bits = bits, np.zeros(bits // 8, dtype=np.uint8)

    def add(self, numbers: DataFrame) -> BitFilter:
        """Put in the numbers of a table with one column of longs."""
        place = F.pmod(F.col(numbers.columns[0]), F.lit(self.count)) + 1  # these functions count from 1
        rows = numbers.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("row"))
        for r in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toLocalIterator():
            start = (r["row"] - 1) * self.ROW // 8
            self.bits[start : start + self.ROW // 8] |= np.frombuffer(r["bits"], dtype=np.uint8)
        return self

    def has(self, numbers: np.ndarray) -> np.ndarray:
        """Whether each of the longs may have been put in."""
        place = numbers.astype(np.int64, copy=False) % self.count
        return (self.bits[place >> 3] >> (place & 7) & 1).astype(bool)


def word_count(text: Column) -> Column:
    """Words of a text, as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
