"""k-means clusters of integer vectors, with most centroids ruled out on a short form of each vector.

The vectors are rotated onto their principal axes once. A few leading
coordinates are stored with the length of what they leave out. The distance
between two short forms, plus the squared difference of the lengths left out,
is never above the true distance. So a centroid whose bound exceeds the best
distance found so far is skipped; the few that survive are compared on the whole
integer vectors, which makes every assignment exact.

Only sums per centroid and axis reach the driver, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import pin, read
from emporia.llm.vector_search import scaled_vectors
from emporia.session import spread

# Rotated coordinates kept in the short form.
LEADING = 16
# Components beyond this could make a squared distance too large for a long.
LARGEST = 2**27
# Rounding of the float bound, as a share of the squared lengths that go into it.
SLACK = 1e-10

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The arrays of a column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Rotation:
    """The principal axes of the vectors and the short forms along them."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, leading: int = LEADING):
        self.centre = sums / max(count, 1)
        spread_out = products / max(count, 1) - np.outer(self.centre, self.centre)
        # eigh sorts by ascending spread
        self.axes = np.linalg.eigh(spread_out)[1][:, ::-1][:, :leading]

    def short(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of the rest."""
        moved = vectors - self.centre
        lead = moved @ self.axes
        # measured, not subtracted from the whole length, where rounding would be larger
        return lead, np.sqrt(((moved - lead @ self.axes.T) ** 2).sum(axis=1))


def nearest(
    vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and its squared distance."""
    centroid_lead, centroid_rest = rotation.short(centroids)
    own, others = (lead**2).sum(axis=1), (centroid_lead**2).sum(axis=1)
    bound = own[:, None] + others - 2 * lead @ centroid_lead.T + (rest[:, None] - centroid_rest) ** 2
    bound -= SLACK * ((own + rest**2)[:, None] + others + centroid_rest**2 + 1)

    def distance(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return ((vectors[rows] - centroids[to]) ** 2).sum(axis=1)

    cluster = bound.argmin(axis=1)
    best = distance(np.arange(len(vectors)), cluster)
    for number in range(len(centroids)):
        rows = np.flatnonzero((bound[:, number] <= best) & (cluster != number))
        found = distance(rows, np.full(len(rows), number))
        closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = number, found[closer]
    return cluster, best


def _moments(width: int):
    """Per partition: the count, the sums and the products of the components, and the largest one."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, largest = np.zeros(1 + width + width * width), 0
        for batch in batches:
            v = matrix(batch.column("vector"), width).astype(np.float64)
            total += np.concatenate([[len(v)], v.sum(axis=0), (v.T @ v).ravel()])
            largest = max(largest, np.abs(v).max(initial=0))
        place = np.arange(len(total) + 1)
        yield pa.RecordBatch.from_pydict({"place": place, "amount": np.append(total, largest)})

    return moments


def _short_forms(width: int, rotation: Rotation):
    def short_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            lead, rest = rotation.short(vectors)
            starts = np.arange(len(vectors) + 1, dtype=np.int32)
            arrays = [
                batch.column("vec_id"),
                pa.ListArray.from_arrays(starts * width, vectors.astype(np.int32).ravel()),
                pa.ListArray.from_arrays(starts * lead.shape[1], lead.ravel()),
                pa.array(rest),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "vector", "lead", "rest"])

    return short_forms


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation):
    vectors = matrix(batch.column("vector"), centroids.shape[1]).astype(np.int64)
    lead = matrix(batch.column("lead"), rotation.axes.shape[1])
    return vectors, *nearest(vectors, lead, batch.column("rest").to_numpy(), centroids, rotation)


def _cluster_sums(centroids: np.ndarray, rotation: Rotation):
    """Per partition: the sum of every component of every cluster; the last column counts vectors."""

    def cluster_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            vectors, cluster, _ = _assigned(batch, centroids, rotation)
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                sums[number] += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "amount": sums.ravel()})

    return cluster_sums


def _labels(centroids: np.ndarray, rotation: Rotation):
    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, rotation)
            arrays = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    return labels


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of every vector after so many rounds of k-means, and how tight the clusters are.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); other
    columns are left out. Rows without an id, and vectors that are null or not
    ``width`` long, take no part; rows that repeat an id each count. Centroids
    start as the vectors whose ids have the smallest hashes, all vectors if
    there are fewer than ``clusters``. A centroid moves to the rounded-down mean
    of its vectors; one without vectors stays. An empty table gives no rows.
    Components beyond 2**27 raise an error, as distances would not fit a long.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size("vector") == width) & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    usable = spread(usable)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(hashed, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)

    def totals(df: DataFrame, function, kind: str) -> np.ndarray:
        parts = df.mapInArrow(function, schema=f"place long, amount {kind}").groupBy("place")
        rows = parts.agg(F.sum("amount").alias("total"), F.max("amount").alias("most")).collect()
        rows.sort(key=lambda r: r["place"])
        return np.array([(r["total"], r["most"]) for r in rows])

    moments = totals(usable, _moments(width), "double")
    if moments[-1, 1] > LARGEST:
        raise ValueError(f"vectors hold components beyond {LARGEST}; scale them down")
    moments = moments[:-1, 0]
    rotation = Rotation(moments[0], moments[1 : width + 1], moments[width + 1 :].reshape(width, width))

    forms = "vec_id long, vector array<int>, lead array<double>, rest double"
    stored = pin(usable.mapInArrow(_short_forms(width, rotation), schema=forms))
    for _ in range(rounds):
        sums = totals(stored, _cluster_sums(centroids, rotation), "long")[:, 0].reshape(len(centroids), width + 1)
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
    labels = pin(stored.mapInArrow(_labels(centroids, rotation), schema="vec_id long, cluster int, distance long"))

    inertia = {r["cluster"]: r["d"] for r in labels.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(number, own, sum(inertia.values()), names[number]) for number, own in inertia.items()]
    fields = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    found = labels.join(F.broadcast(spark.createDataFrame(about, fields)), "cluster")  # one row per cluster
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings of 64 components, scaled to integers."""
    return cluster_vectors(scaled_vectors(read(spark, tables_dir, "embeddings")), width=64)
