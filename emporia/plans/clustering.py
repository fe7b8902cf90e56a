"""Clustering flows over scaled feature tables: fits, sweeps, projections and reports."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.kmeans import KMeansFit, fit_kmeans
from emporia.operators.metrics import adjusted_rand_index_value
from emporia.operators.pairwise import silhouette
from emporia.plans.features import LABEL, MEASUREMENTS


def kmeans_clusters(df: DataFrame, fit: KMeansFit, key: str = "id") -> DataFrame:
    """The cluster of every row: (key, cluster)."""
    return fit.assign(df).select(key, "cluster")


def kmeans_centres(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """One row per cluster: centre coordinates, size and the fit's inertia."""
    rows = [(i, *c, fit.sizes[i], fit.inertia) for i, c in enumerate(fit.centres)]
    schema = ", ".join(["cluster int", *[f"`{c}` double" for c in fit.columns], "size bigint", "inertia double"])
    return spark.createDataFrame(rows, schema)


def cluster_scatter(
    spark: SparkSession,
    df: DataFrame,
    fit: KMeansFit,
    x_col: str = "petal_length_cm",
    y_col: str = "petal_width_cm",
    key: str = "id",
) -> DataFrame:
    """Points and centres on two chosen columns, tagged by cluster."""
    points = fit.assign(df).select(
        F.lit("point").alias("kind"),
        F.col(key).cast("bigint").alias("id"),
        "cluster",
        F.col(x_col).alias("x"),
        F.col(y_col).alias("y"),
    )
    xi, yi = fit.columns.index(x_col), fit.columns.index(y_col)
    centres = spark.createDataFrame(
        [("centre", None, i, c[xi], c[yi]) for i, c in enumerate(fit.centres)],
        "kind string, id bigint, cluster int, x double, y double",
    )
    return points.unionByName(centres)


def stand_in_clusters(scaled: DataFrame, column: str = "petal_length_cm") -> DataFrame:
    """A fixed three-way cut of one scaled column: below 1/3, below 2/3, the rest."""
    c = F.col(column)
    return scaled.withColumn(
        "cluster", F.when(c < 1.0 / 3, 0).when(c < 2.0 / 3, 1).otherwise(2).cast("int")
    )


def k_sweep(
    spark: SparkSession,
    scaled: DataFrame,
    ks: Sequence[int] = (2, 3, 4),
    columns: Sequence[str] = MEASUREMENTS,
    label: str = LABEL,
    seed: int = 42,
) -> DataFrame:
    """(k, ari, silhouette, inertia) of one fit per k; each score from that fit."""
    rows = []
    for k in ks:
        fit = fit_kmeans(scaled, columns, k, seed=seed)
        assigned = fit.assign(scaled)
        ari = adjusted_rand_index_value(assigned, label, "cluster")
        sil, _ = silhouette(assigned, columns, "cluster")
        rows.append((int(k), ari, sil, fit.inertia))
    return spark.createDataFrame(rows, "k int, ari double, silhouette double, inertia double")


def elbow_inertia(
    spark: SparkSession,
    scaled: DataFrame,
    ks: Sequence[int] = tuple(range(2, 9)),
    columns: Sequence[str] = MEASUREMENTS,
    seed: int = 42,
) -> DataFrame:
    """Inertia of one k-means fit per k."""
    rows = [(int(k), fit_kmeans(scaled, columns, k, seed=seed).inertia) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def clustering_report(spark: SparkSession, sweep: DataFrame, k_primary: int = 3, data_option: str = "specimens") -> DataFrame:
    """One row: the primary k, its scores, and the whole sweep nested, ascending by k."""
    nested = sweep.agg(
        F.sort_array(F.collect_list(F.struct("k", "ari", "silhouette", "inertia"))).alias("experiment_results"),
        F.max(F.when(F.col("k") == k_primary, F.col("ari"))).alias("ari_k3"),
        F.max(F.when(F.col("k") == k_primary, F.col("silhouette"))).alias("silhouette_k3"),
    )
    return nested.select(
        F.lit(data_option).alias("data_option"),
        F.lit(k_primary).cast("int").alias("k_primary"),
        "ari_k3",
        "silhouette_k3",
        "experiment_results",
    )


def _principal_axes(df: DataFrame, columns: Sequence[str]):
    """Means, and the covariance eigenpairs in descending order, signed by convention."""
    cols = list(columns)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    p = len(cols)
    means = np.array([row[f"m{i}"] for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(p):
        lead = np.argmax(np.abs(vectors[:, j]))
        if vectors[lead, j] < 0:
            vectors[:, j] = -vectors[:, j]
    return means, values, vectors


def pca_projection(df: DataFrame, columns: Sequence[str] = MEASUREMENTS, key: str = "id", components: int = 2) -> DataFrame:
    """Coordinates of each centred row on the leading principal components."""
    cols = list(columns)
    means, _, vectors = _principal_axes(df, cols)
    outs = []
    for j in range(components):
        expr = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(means[i]))) * F.lit(float(vectors[i, j]))
            expr = term if expr is None else expr + term
        outs.append(expr.alias(f"pc{j + 1}"))
    return df.select(key, *outs)


def pca_variance_ratio(spark: SparkSession, df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Shares of total variance of the first two principal components, and their sum."""
    _, values, _ = _principal_axes(df, columns)
    total = float(np.clip(values, 0, None).sum())
    if total <= 0:
        row = (None, None, None)
    else:
        r1, r2 = float(max(values[0], 0) / total), float(max(values[1], 0) / total)
        row = (r1, r2, r1 + r2)
    return spark.createDataFrame([row], "ratio_pc1 double, ratio_pc2 double, explained double")
