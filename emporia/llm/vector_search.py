"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

Vectors are dealt into shards. Each shard is cut into a tree of balls; no
vector in a ball can score more than centre and radius allow, so a ball whose
bound is below a query's current k-th score is skipped with all its vectors.
Every query first searches the shard it lies in itself. The k-th score found
there goes with it to all other shards, where most balls then fall at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.common import pin, read

SHARD_ROWS = 65_536
LEAST_SHARD_ROWS = 4_096
QUERY_BLOCK = 16_384
LEAF_ROWS = 128
# below every score; a power of two, so exact as a float too
NOTHING = -(2**62)

HITS = "query_id long, vec_id long, score long"


class BallTree:
    """Nested balls over the rows of a matrix, as flat lists of nodes."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(rows))
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        points = rows.astype(np.float64)
        todo = [(0, len(rows), None)]
        while todo:
            start, end, parent = todo.pop()
            own = points[self.order[start:end]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            node = len(self.spans)
            self.centres.append(centre)
            self.radii.append(away.max())
            self.spans.append((start, end))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if end - start > leaf_rows and away.max() > 0:
                # halve along the line from the outermost vector to the one farthest from it
                one = own[away.argmax()]
                other = own[((own - one) ** 2).sum(axis=1).argmax()]
                middle = start + (end - start) // 2
                by = np.argpartition(own @ (other - one), middle - start)
                self.order[start:end] = self.order[start:end][by]
                todo += [(start, middle, node), (middle, end, node)]


def top_k(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its k best rows, by score and then by smaller id.

    Rows with the query's own id are left out, and so are rows that score less
    than the query's floor. Unused places hold the score ``NOTHING``.
    """
    largest = max(np.abs(rows).max(initial=0), np.abs(queries).max(initial=0))
    # float products are exact while every sum fits 53 bits
    kind = np.float64 if rows.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    tree, rows, queries = BallTree(rows), rows.astype(kind), queries.astype(kind)
    best = np.full((len(queries), k), NOTHING, dtype=kind)
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    floors = floors.astype(kind)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))

    def bound(node: int, which: np.ndarray) -> np.ndarray:
        most = queries[which] @ tree.centres[node] + lengths[which] * tree.radii[node]
        return most + 1e-9 * np.abs(most) + 1e-6

    everyone = np.arange(len(queries))
    todo = [(0, everyone, bound(0, everyone))]
    while todo:
        node, which, most = todo.pop()
        which = which[most >= np.maximum(best[which, -1], floors[which])]
        if not len(which):
            continue
        if tree.children[node]:
            below = [(child, which, bound(child, which)) for child in tree.children[node]]
            todo += sorted(below, key=lambda x: x[2].mean())  # the most promising ball comes off first
            continue
        start, end = tree.spans[node]
        inside = tree.order[start:end]
        scores = queries[which] @ rows[inside].T
        scores[ids[inside][None, :] == query_ids[which][:, None]] = NOTHING
        better = scores.max(axis=1) >= np.maximum(best[which, -1], floors[which])
        which, scores = which[better], scores[better]
        both = np.hstack([best[which], scores])
        both_ids = np.hstack([best_ids[which], np.broadcast_to(ids[inside], scores.shape)])
        rank = np.lexsort((both_ids, -both), axis=1)[:, :k]
        best[which] = np.take_along_axis(both, rank, axis=1)
        best_ids[which] = np.take_along_axis(both_ids, rank, axis=1)
    return best_ids, best.astype(np.int64)


def _search(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        # an id that came twice lies in one shard with its copy, and counts once
        rows, queries = (x.sort_values("vec_id").drop_duplicates("vec_id") for x in (rows, queries))
        ids, scores = top_k(
            rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.int64), queries["vec_id"].to_numpy(),
            np.stack(queries["vector"]).astype(np.int64), queries["floor"].to_numpy(), k,
        )
        found = pd.DataFrame(
            {"query_id": np.repeat(queries["vec_id"].to_numpy(), k), "vec_id": ids.ravel(), "score": scores.ravel()}
        )
        return found[found["score"] != NOTHING]

    return search


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best other vectors for every vector that ``is_query`` marks.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are
    ranked by smaller id. Vectors are compared with those of their own
    dimension. Rows without an id or a vector take no part; of rows that share
    an id one counts. Scores must fit a long.
    """
    usable = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    usable = usable.withColumn("dim", F.size("vector")).where("dim > 0").withColumn("query", is_query)
    counts = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("q")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-counts["n"] // SHARD_ROWS), min(cores, counts["n"] // LEAST_SHARD_ROWS))
    blocks = max(1, -(-counts["q"] // QUERY_BLOCK))

    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    # columns of their own, as both sides come from one table
    queries = dealt.where("query").select(*[F.col(c).alias(c) for c in ("vec_id", "vector", "dim", "shard")])
    rows = dealt.drop("query")
    search = _search(k)

    home = queries.withColumn("floor", F.lit(NOTHING))
    near = pin(
        rows.groupBy("dim", "shard").cogroup(home.groupBy("dim", "shard")).applyInPandas(search, schema=HITS)
    )
    if shards > 1:
        kth = near.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
        floors = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").withColumn(
            "floor", F.when(F.col("n") == k, F.col("kth")).otherwise(NOTHING)
        )
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
        sent = floors.select(
            *[F.col(c).alias(c) for c in ("vec_id", "vector", "dim", "floor")], F.explode(others).alias("shard"),
            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        )
        met = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        keys = ["dim", "shard", "block"]
        far = met.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, schema=HITS)
        near = near.unionByName(far)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Embeddings that are null or hold a null, NaN or infinite component are left out.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(finite).select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled_vectors(read(spark, tables_dir, "embeddings"))
    return search_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
