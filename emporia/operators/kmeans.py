"""k-means that ends on a true fixed point, with a stable cluster numbering.

MLlib's KMeans (one k-means|| start, fixed seed) does the heavy lifting.
Its result is then checked with plain Euclidean distance: every row must sit in its nearest centre's cluster (ties to the
lower number) and every centre must be the mean of its rows. Any remaining
Lloyd steps run as sums per task until no row changes cluster; most of them
read only the rows that can still change. Clusters are finally numbered by ascending centre, compared coordinate by
coordinate. Only the k centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


Centre = tuple[float, ...]
# How many times its last move a centre may go on before all rows are read again.
_REACH = 16


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of each row to one centre, as a JVM expression."""
    total = None
    for c, v in zip(columns, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; the lower index wins a tie."""
    dists = [squared_distance(columns, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr.cast("int")


def nearest_squared_distance(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance of each row to its nearest centre."""
    dists = [squared_distance(columns, c) for c in centres]
    return F.least(*dists) if len(dists) > 1 else dists[0]


@dataclass
class KMeansFit:
    """A fitted clustering: sorted centres (index = cluster), sizes and inertia."""
    columns: list[str]
    centres: list[tuple[float, ...]]  # sorted ascending, index = cluster number
    sizes: list[int]
    inertia: float

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        return df.withColumn(out, nearest_centre(self.columns, self.centres))


def _distances(x: np.ndarray, centres: list[Centre]) -> np.ndarray:
    """Squared distance of each row to each centre, summed in column order as ``squared_distance`` does."""
    total = np.zeros((len(x), len(centres)))
    for values, places in zip(x.T, np.array(centres).T):
        step = values[:, None] - places
        total += step * step
    return total


def _in_doubt(d2: np.ndarray, reach: float) -> np.ndarray:
    """Rows that may change their cluster while no centre moves farther than ``reach``."""
    nearest = np.sqrt(np.partition(d2, 1, axis=1)[:, :2])
    # a little more than twice the reach, for rounding
    return nearest[:, 1] - nearest[:, 0] <= 2 * reach * (1 + 1e-6) + 1e-12


def _sums(
    data: DataFrame, columns: list[str], centres: list[Centre], before: list[Centre], reach: float | None = None
) -> tuple[np.ndarray, int]:
    """Per centre the number of its rows and their sums, and how many rows had another centre ``before``.

    With ``reach``, rows in doubt are left out. Each task adds up its own rows; as
    expressions the distances to many centres are too much code for the JVM to compile.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, other = np.zeros((len(centres), 1 + len(columns))), 0
        for batch in batches:
            x = batch[columns].to_numpy(dtype=float)
            d2 = _distances(x, centres)
            if reach is not None:
                certain = ~_in_doubt(d2, reach)
                x, d2 = x[certain], d2[certain]
            near = d2.argmin(axis=1)
            other += int((near != _distances(x, before).argmin(axis=1)).sum()) if before != centres else 0
            for i, weights in enumerate([None, *x.T]):
                total[:, i] += np.bincount(near, weights, len(centres))
        yield pd.DataFrame({"c": range(len(centres)), "total": list(total), "other": [other, *[0] * (len(centres) - 1)]})

    parts = data.select(*columns).mapInPandas(add, "c int, total array<double>, other long")
    sums = [F.sum(F.col("total")[i]) for i in range(1 + len(columns))]
    total, changed = np.zeros((len(centres), len(sums))), 0
    for r in parts.groupBy("c").agg(F.sum("other"), *sums).collect():
        total[r[0]], changed = r[2:], changed + r[1]
    return total, changed


def _rows_in_doubt(data: DataFrame, columns: list[str], centres: list[Centre], reach: float) -> DataFrame:
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_in_doubt(_distances(batch.to_numpy(dtype=float), centres), reach)]

    rows = data.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return rows.mapInPandas(keep, rows.schema)


def _farthest_move(a: list[Centre], b: list[Centre]) -> float:
    return float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum(axis=1)).max())


def _lloyd(data: DataFrame, columns: list[str], centres: list[Centre], max_steps: int) -> tuple[list[Centre], list[int]]:
    """Lloyd steps until no row changes cluster: the centres and the sizes of their clusters.

    Near the end the centres hardly move, and only rows about halfway between two
    of them can still change. So after a step over all rows, the steps that follow
    read such rows alone and add the sums of the others, until a centre has moved
    too far for that.
    """
    before, doubtful, certain = centres, None, 0.0
    start, reach = centres, 0.0
    try:
        for _ in range(max_steps):
            whole = doubtful is None
            total, changed = _sums(data if whole else doubtful, columns, centres, before)
            total = total + certain
            if (total[:, 0] == 0).any():
                empty = [i for i, n in enumerate(total[:, 0]) if n == 0]
                stats = {i: (int(t[0]), tuple((t[1:] / t[0]).tolist())) for i, t in enumerate(total) if t[0]}
                before = centres = sorted(_reseed(data, columns, centres, empty, stats))
                moved = None
            elif before is not centres and not changed:
                return centres, [int(n) for n in total[:, 0]]
            else:
                # ties go to the lower number, so numbers must be final before rows are compared
                means = [tuple(x) for x in (total[:, 1:] / total[:, :1]).tolist()]
                if means == centres:
                    return centres, [int(n) for n in total[:, 0]]
                moved = sorted(means)
                before, centres = (centres if moved == means else moved), moved
            if whole and moved is not None and before is not centres and len(centres) > 1:
                start, reach = before, _REACH * _farthest_move(before, centres)
                certain, _ = _sums(data, columns, start, start, reach)
                doubtful = _rows_in_doubt(data, columns, start, reach).persist(StorageLevel.MEMORY_AND_DISK)
            elif doubtful is not None and (before is centres or _farthest_move(start, centres) > reach):
                doubtful.unpersist()
                doubtful, certain = None, 0.0
        raise RuntimeError(f"k-means is not at a fixed point after {max_steps} steps")
    finally:
        if doubtful is not None:
            doubtful.unpersist()


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = 42,
    max_iter: int = 300,
    max_polish: int = 300,
    tol: float = 1e-4,
) -> KMeansFit:
    """Fit k-means on the complete rows of ``columns``.

    MLlib runs until its centres move less than ``tol``; the Lloyd steps that
    follow continue until no row changes cluster, so the result is an exact
    fixed point whatever ``tol`` is.
    """
    cols = list(columns)
    data = df.select(*cols).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = VectorAssembler(inputCols=cols, outputCol="__features").transform(data)
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__features", initMode="k-means||"
        ).fit(vectors)
        centres = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
        centres, sizes = _lloyd(data, cols, centres, max_polish)
        inertia = data.agg(F.sum(nearest_squared_distance(cols, centres))).first()[0]
        return KMeansFit(cols, centres, sizes, float(inertia or 0.0))
    finally:
        data.unpersist()


def _reseed(data: DataFrame, cols: list[str], centres, empty: list[int], stats) -> list[tuple[float, ...]]:
    """Move each empty centre to the point farthest from its current centre."""
    updated = [stats[i][1] if i in stats else centres[i] for i in range(len(centres))]
    far = (
        data.withColumn("__d", nearest_squared_distance(cols, updated))
        .orderBy(F.desc("__d"), *[F.asc(c) for c in cols])
        .limit(len(empty))
        .collect()
    )
    for slot, row in zip(empty, far):
        updated[slot] = tuple(float(row[c]) for c in cols)
    return updated
