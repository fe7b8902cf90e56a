"""k-means on integer vectors against a plain version that compares every pair. All vectors are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from emporia.llm import centroids
from emporia.llm.vector_search import scaled_vectors

SCHEMA = "label int, embedding array<float>, vec_id long, vector string"


def plain_clusters(rows: list[tuple[int, list[int]]], clusters: int, rounds: int) -> dict[tuple, tuple]:
    def square(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((square(v, c), i) for i, c in enumerate(centres)) for _, v in rows]

    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in rows)
    centres = [v for _, v in first[:clusters]]
    for _ in range(rounds):
        found = assign()
        for number in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(rows, found) if c == number]
            if own:
                centres[number] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = {n: sum(d for d, c in found if c == n) for _, n in found}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), names[c]) for (i, _), (d, c) in zip(rows, found))


@pytest.mark.parametrize(("width", "clusters"), [(3, 5), (24, 12), (1, 3)])
def test_clusters_equal_those_of_a_plain_version(spark, width, clusters):
    draw = random.Random(width)
    middles = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    vectors = [[round(m + draw.gauss(0, 0.3), 2) for m in draw.choice(middles)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * width] * 3  # copies, so ties
    rows = [(0, v, i, "x") for i, v in enumerate(vectors)] + [(0, vectors[5], 5, None)]  # one row comes twice
    odd = [None, [], [1.0] * (width + 1), [None] * width, [float("nan")] * width, [float("inf")] * width]
    table = spark.createDataFrame(rows + [(None, v, 9000 + i, None) for i, v in enumerate(odd)] + [(1, vectors[0], None, "x")], SCHEMA)
    found = centroids.cluster_vectors(scaled_vectors(table.repartition(5)), width, clusters, rounds=4)
    whole = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for _, v, i, _ in rows]
    assert sorted(map(tuple, found.collect())) == plain_clusters(whole, clusters, 4)


def test_fewer_vectors_than_clusters_and_none_at_all(spark):
    few = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, [-900, 7])], "vec_id long, vector array<long>")
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(few, 2).collect()}
    assert found[1]["cluster"] == found[2]["cluster"] != found[3]["cluster"] and found[1]["inertia"] == 0
    assert centroids.cluster_vectors(few.limit(0), 2).collect() == []


def test_far_vectors_still_compare_exactly_and_farther_ones_are_refused(spark):
    far = centroids.LARGEST - 3
    rows = [(i, [far + i % 3, -far, i]) for i in range(60)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 3, 7, rounds=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 7, 3)
    with pytest.raises(ValueError, match="scale them down"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [2**40])], "vec_id long, vector array<long>"), 1)
