"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target in words over its size says how often each of its documents
should be taken on average, say 2.3 times. Two copies are certain; whether a
third is taken is drawn. Independent draws would miss the target by chance, so
the fractions move together: three documents at a time shift along a direction
that changes neither the number of documents nor of words, until one of them is
decided. Each chunk of a source ends with at most two open documents, the open
ones of many chunks form the next, much smaller round, and the last one or two
are settled by whichever choice lands closest to the words still owed.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import pin, read, small_side, word_count
from emporia.operators.keys import with_dense_keys

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CHUNK_ROWS = 20_000
NEAR = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, share: float = 1.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    Sources take the weights in turn, in code-point order with null last. They
    share ``share`` of all words by weight, but none gets more than
    ``most_copies`` times its own size: what is over goes to the others by
    weight, until nobody is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_dense_keys(totals, [F.col("source").asc_nulls_last()], "rank", start=0)
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(table, (F.col("rank") % len(weights)).cast("int")))
    limit = F.col("source_size") * float(most_copies)
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    # raise the common rate until the sources below their limit take all that the others leave
    rate, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * rate
        now = ranked.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        full, rate = now["full"], max(0.0, total - now["given"]) / now["weight"]
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def cube_flight(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Move the chances until at most two are between 0 and 1.

    Every step keeps the sum of the chances and the sum of chance times size,
    and keeps each chance what it was on average.
    """
    chances = list(chances)
    open_ones: list[int] = []
    for i, chance in enumerate(chances):
        if not NEAR < chance < 1 - NEAR:
            chances[i] = float(round(chance))
            continue
        open_ones.append(i)
        while len(open_ones) == 3:
            a, b, c = (sizes[j] for j in open_ones)
            ways = (c - b, a - c, b - a)
            if not any(ways):
                ways = (1, -1, 0)
            up = min((1 - chances[j]) / w if w > 0 else chances[j] / -w for j, w in zip(open_ones, ways) if w)
            down = min(chances[j] / w if w > 0 else (1 - chances[j]) / -w for j, w in zip(open_ones, ways) if w)
            step = up if draw.random() * (up + down) < down else -down
            for j, w in zip(open_ones, ways):
                moved = chances[j] + step * w
                chances[j] = moved if NEAR < moved < 1 - NEAR else float(round(moved))
            open_ones = [j for j in open_ones if 0 < chances[j] < 1]
    return chances


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Settle the last open documents so that the words taken are closest to the words expected."""
    open_ones = [i for i, c in enumerate(chances) if 0 < c < 1]
    owed = sum(chances[i] * sizes[i] for i in open_ones)
    choices = [[i for n, i in enumerate(open_ones) if mask >> n & 1] for mask in range(1 << len(open_ones))]
    taken = min(choices, key=lambda chosen: abs(sum(sizes[i] for i in chosen) - owed))
    return [float(i in taken) if i in open_ones else c for i, c in enumerate(chances)]


def _move(last: bool, seed: int):
    def move(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["place", "doc_id", "size"], na_position="last")
        sizes = [int(x) for x in units["size"] * units["rows"]]
        chances = cube_flight(units["chance"].tolist(), sizes, random.Random(f"{seed}/{key}"))
        return units.assign(chance=land(chances, sizes) if last else chances)

    return move


def draw_mix(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``. Returns one row per
    distinct triple with its number of ``rows``, ``copies`` (for each of those
    rows), ``source_size`` and ``target``. Documents of size 0 are never taken.
    The draw depends on ids and sizes alone, so reruns agree however the rows
    are spread.
    """
    sizes = pin(docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    by_source = source_targets(sizes.withColumn("size", F.col("size") * F.col("rows")), **targets)
    by_source = by_source.withColumnRenamed("source", "__source")
    counts = sizes.groupBy(F.col("source").alias("__name")).agg(F.count(F.lit(1)).alias("units"))
    stats = pin(by_source.join(counts, F.col("__source").eqNullSafe(F.col("__name"))).drop("__name"))
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.when(F.col("size") > 0, mean).otherwise(0.0)
    units = (
        sizes.join(small_side(stats), F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("sure", F.floor(wanted + NEAR))
        .withColumn("chance", F.greatest(wanted - F.col("sure"), F.lit(0.0)))
        .withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
        .withColumn("chunks", F.ceil(F.col("units") / CHUNK_ROWS))
    )
    done = None
    most = stats.agg(F.max("units")).first()[0] or 0
    chunks = -(-most // CHUNK_ROWS)
    while True:
        last = chunks <= 1
        units = units.withColumn("chunk", F.pmod(F.col("place"), F.col("chunks")))
        moved = pin(units.groupBy("source", "chunk").applyInPandas(_move(last, seed), schema=units.schema))
        settled = moved if last else moved.where("chance <= 0 or chance >= 1")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        # each chunk left two open documents at most
        chunks = -(-2 * chunks // CHUNK_ROWS)
        units = moved.where("chance > 0 and chance < 1").withColumn(
            "chunks", F.ceil(2 * F.col("chunks") / CHUNK_ROWS)
        )
    copies = (F.col("sure") + F.col("chance")).cast("long")
    return done.select("doc_id", "source", "size", "rows", copies.alias("copies"), "source_size", "target")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its own columns."""
    whole = docs.select(F.struct("*").alias("__doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = pin(draw_mix(whole.select("doc_id", "source", "size")).where("copies > 0"))
    drawn = drawn.select(F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("size").alias("n"), "copies")
    same = whole["doc_id"].eqNullSafe(F.col("d")) & whole["source"].eqNullSafe(F.col("s")) & (whole["size"] == F.col("n"))
    taken = whole.join(small_side(drawn), same)
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("__doc.*")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = draw_mix(docs)
    each = drawn.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
    return each.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
