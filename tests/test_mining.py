"""Clustering, classification and rule mining checked against brute force and known values."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.operators import kmeans
from emporia.operators.kmeans import fit_kmeans
from emporia.plans import clustering, features, rules_sql
from emporia.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_frame, spark_rows

M = list(features.MEASUREMENTS)


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


@pytest.mark.parametrize("k", [2, 3, 4])
def test_kmeans_is_a_fixed_point(spark, small_dir, k):
    scaled = jobs.scaled_features(spark, small_dir)
    fit = fit_kmeans(scaled, M, k)
    pdf = spark_rows(fit.assign(scaled))
    x = pdf[M].to_numpy(float)
    centres = np.array(fit.centres)
    assert list(map(tuple, centres)) == sorted(map(tuple, centres))
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(axis=1) == pdf["cluster"].to_numpy()).all()
    for c in range(k):
        members = x[pdf["cluster"].to_numpy() == c]
        assert len(members) == fit.sizes[c] > 0
        assert np.allclose(members.mean(axis=0), centres[c], rtol=1e-9, atol=1e-12)
    assert fit.inertia == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_k_sweep_scores_agree_with_their_fit(spark, small_dir):
    scaled = jobs.scaled_features(spark, small_dir).persist()
    sweep = {r["k"]: r for r in clustering.k_sweep(spark, scaled, (3,)).collect()}
    fit = fit_kmeans(scaled, M, 3)
    pdf = spark_rows(fit.assign(scaled))
    assert sweep[3]["inertia"] == pytest.approx(fit.inertia)
    assert sweep[3]["silhouette"] == pytest.approx(_brute_silhouette(pdf[M].to_numpy(float), pdf["cluster"].to_numpy()))


def test_pca_matches_numpy(spark, small_dir):
    scaled = jobs.scaled_features(spark, small_dir)
    pdf = spark_rows(scaled).sort_values("id")
    x = pdf[M].to_numpy(float)
    xc = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    proj = spark_rows(clustering.pca_projection(scaled)).sort_values("id")
    for j in range(2):
        v = vectors[:, j] * (1 if vectors[np.argmax(np.abs(vectors[:, j])), j] > 0 else -1)
        assert np.allclose(proj[f"pc{j + 1}"].to_numpy(), xc @ v, atol=1e-9)
    ratio = clustering.pca_variance_ratio(spark, scaled).first()
    assert ratio["ratio_pc1"] == pytest.approx(values[0] / values.sum())
    assert ratio["explained"] == pytest.approx((values[0] + values[1]) / values.sum())


def test_late_steps_read_only_rows_that_can_change(spark, monkeypatch):
    x = np.random.default_rng(5).uniform(0, 1, (4000, 2))
    df = spark.createDataFrame(x.tolist(), "x double, y double").persist()
    settled, _ = kmeans._lloyd(df, ["x", "y"], sorted(tuple(row) for row in x[:4].tolist()), 300)
    start = [(a + 0.002, b) for a, b in settled]
    read, sums = [], kmeans._sums
    monkeypatch.setattr(kmeans, "_sums", lambda data, *rest: read.append(data.count()) or sums(data, *rest))
    centres, sizes = kmeans._lloyd(df, ["x", "y"], start, 300)
    near = ((x[:, None] - np.array(centres)) ** 2).sum(-1).argmin(1)
    assert sizes == np.bincount(near).tolist()
    assert np.allclose(centres, [x[near == i].mean(0) for i in range(4)], rtol=0, atol=1e-12)
    assert sum(n < 2000 for n in read) > len(read) / 2


def _points(spark, n: int, seed: int):
    """Made-up points: most in a square, some of them copies, and a few far outside."""
    x = np.random.default_rng(seed).uniform(0, 1, (n, 2)).round(2)
    x[: n // 10] = x[0]
    x[-3:] *= 50
    rows = [(i, float(a), float(b), "ab"[i % 2]) for i, (a, b) in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, x double, y double, class string")


def test_a_split_moves_no_rows(spark):
    split = features.train_test_split(spark.range(1000))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ExistingRDD" not in plan
    order = spark.range(1000).orderBy(F.xxhash64(F.lit(42), "id"))
    assert {r["id"] for r in split.where("split = 'train'").collect()} == {r["id"] for r in order.take(800)}


@pytest.mark.parametrize("size", [0.2, 0.5, 0.9999])
def test_a_split_is_exact_with_equal_and_missing_keys(spark, size):
    df = spark.createDataFrame([(None,)] * 40 + [(7,)] * 40 + [(i,) for i in range(20)], "id long")
    split = spark_rows(features.with_split(df, size))["split"].value_counts()
    assert split.get("train", 0) == int(100 * (1 - size)) and split.sum() == 100


def test_tree_laws(spark, small_dir):
    nodes = spark_rows(jobs.decision_tree_nodes(spark, small_dir)).set_index("node_id")
    assert nodes["depth"].max() <= 4
    children = nodes[nodes["parent_id"].notna()].groupby("parent_id")["rows"].sum()
    for parent, total in children.items():
        assert nodes.loc[int(parent), "rows"] == total
    leaves = nodes[nodes["feature"].isna()]
    train_size = spark_rows(jobs.train_test_split(spark, small_dir)).query("split == 'train'").shape[0]
    assert leaves["rows"].sum() == train_size
    preds = spark_rows(jobs.decision_tree_predictions(spark, small_dir))
    assert set(preds["prediction"]) <= set(nodes["prediction"])


# ----------------------------------------------------------------- baskets


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_basket_items_and_pairs_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.basket_items(spark, tables_dir), duckdb_frame(tables_dir, rules_sql.BASKET_ITEMS_SQL))
    assert_same_rows(jobs.pair_rules(spark, tables_dir), duckdb_frame(tables_dir, rules_sql.PAIR_RULES_SQL))
    low = rules_sql.pair_rules_sql(0.05, 0.2)
    assert_same_rows(jobs.pair_rules(spark, tables_dir, 0.05, 0.2), duckdb_frame(tables_dir, low))


def _brute_rules(baskets: list[list[str]], min_support: float, min_confidence: float):
    sets = [set(x for x in b if x is not None) for b in baskets]
    n = len(sets)
    items = sorted(set().union(*sets)) if sets else []
    counts = {}
    frontier = [(i,) for i in items]
    while frontier:
        nxt = []
        for cand in frontier:
            c = sum(1 for s in sets if set(cand) <= s)
            if c / n >= min_support:
                counts[cand] = c
                nxt += [cand + (i,) for i in items if i > cand[-1]]
        frontier = nxt
    rules = {}
    for s, c in counts.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for x in itertools.combinations(s, r):
                y = tuple(i for i in s if i not in x)
                conf = c / counts[x]
                if conf >= min_confidence:
                    rules[(x, y)] = (c / n, conf, conf / (counts[y] / n))
    return counts, rules


def test_approx_quartiles_are_within_rank_error(spark, sf001_dir):
    got = spark_rows(jobs.approx_feature_quartiles(spark, sf001_dir)).set_index("feature")
    raw = spark_rows(read_table(spark, sf001_dir, "measurements"))
    for c in M:
        values = np.sort(raw[c].dropna().to_numpy())
        n = len(values)
        assert got.loc[c, "n"] == n
        for name, p in [("q1", 0.25), ("q2", 0.5), ("q3", 0.75)]:
            v = got.loc[c, name]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right") - 1
            target = p * (n - 1)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_generators_ignore_partitioning(spark):
    from emporia.sources import generate

    # classes and items are made up for the test
    kinds = [generate.ClassSpec(f"kind_{i}", (5.0 + i, 3.0, 1.5 + 2 * i, 0.5), (0.2,) * 4, 50) for i in range(3)]
    a = spark_rows(generate.generate_specimens(spark, kinds, num_partitions=1)).sort_values("id").reset_index(drop=True)
    b = spark_rows(generate.generate_specimens(spark, kinds, num_partitions=7)).sort_values("id").reset_index(drop=True)
    assert a.equals(b) and len(a) == 150
    means = a.groupby("class")["petal_length_cm"].mean()
    assert means["kind_0"] == pytest.approx(1.5, abs=0.15) and means["kind_2"] == pytest.approx(5.5, abs=0.15)
    baskets = spark_rows(generate.generate_baskets(spark, 400, [f"item{i:02}" for i in range(20)], [(("item00", "item01"), 0.4)]))
    sizes = baskets["items"].map(len)
    assert sizes.min() >= 3 and all(list(x) == sorted(set(x)) for x in baskets["items"])
    both = baskets["items"].map(lambda x: "item00" in x and "item01" in x).mean()
    assert 0.35 <= both <= 0.6
