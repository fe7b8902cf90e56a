"""Feature preparation against its SQL statement of the same rules, plus laws of the split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.plans import features, features_sql
from tests.compare import assert_same_rows, duckdb_frame, spark_rows

CASES = [
    ("labelled_features", features_sql.LABELLED_FEATURES_SQL),
    ("complete_specimens", features_sql.COMPLETE_SPECIMENS_SQL),
    ("feature_missing_counts", features_sql.FEATURE_MISSING_COUNTS_SQL),
    ("class_distribution", features_sql.CLASS_DISTRIBUTION_SQL),
    ("scaled_features", features_sql.SCALED_FEATURES_SQL),
    ("feature_ranges", features_sql.FEATURE_RANGES_SQL),
    ("species_one_hot", features_sql.SPECIES_ONE_HOT_SQL),
    ("feature_summary_stats", features_sql.FEATURE_SUMMARY_STATS_SQL),
    ("feature_correlation", features_sql.FEATURE_CORRELATION_SQL),
    ("iqr_outlier_counts", features_sql.IQR_OUTLIER_COUNTS_SQL),
    ("box_statistics", features_sql.BOX_STATISTICS_SQL),
    ("pairplot_bins", features_sql.PAIRPLOT_BINS_SQL),
    ("macro_classification_metrics", features_sql.MACRO_METRICS_STAND_IN_SQL),
    ("adjusted_rand_index_stand_in", features_sql.ADJUSTED_RAND_INDEX_STAND_IN_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duckdb_frame(tables_dir, sql))


def test_complete_specimens_reports_dropped(spark, odd_dir):
    report: dict = {}
    kept = jobs.complete_specimens(spark, odd_dir, report).count()
    total = jobs.labelled_features(spark, odd_dir).count()
    assert report["dropped"] == total - kept and report["dropped"] > 0


def test_quartiles_interpolate_between_neighbours(spark):
    # F8 case: 1, 2, 3, 4, 7 has upper fence 7 (no outlier); 1, 2, 3, 4, 8 has one.
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip([1, 2, 3, 4, 7], [1, 2, 3, 4, 8]))], "id long, a double, b double")
    out = {r["feature"]: r for r in features.iqr_outlier_counts(df, ["a", "b"]).collect()}
    assert out["a"]["upper_fence"] == 7.0 and out["a"]["outliers"] == 0
    assert out["b"]["outliers"] == 1


def test_constant_column_scales_to_zero_and_has_no_correlation(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0), (3, 5.0, 4.0)], "id long, c double, v double")
    scaled = features.scale_features(df, ["c", "v"]).collect()
    assert [r["c"] for r in scaled] == [0.0, 0.0, 0.0]
    corr = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in features.correlation_matrix(df, ["c", "v"]).collect()}
    assert corr[("c", "v")] is None and corr[("v", "v")] == pytest.approx(1.0)


def test_split_sizes_are_exact_and_independent_of_partitioning(spark, sf001_dir):
    complete = jobs.complete_specimens(spark, sf001_dir)
    n = complete.count()
    a = spark_rows(features.train_test_split(complete.repartition(1))).set_index("id")["split"]
    b = spark_rows(features.train_test_split(complete.repartition(7, "class"))).set_index("id")["split"]
    assert (a.sort_index() == b.sort_index()).all()
    assert (a == "train").sum() == int(n * 0.8)
    other = spark_rows(features.train_test_split(complete, seed=7)).set_index("id")["split"]
    assert not (other.sort_index() == a.sort_index()).all()


def test_split_rejects_bad_test_size(spark, small_dir):
    with pytest.raises(ValueError):
        features.train_test_split(jobs.complete_specimens(spark, small_dir), test_size=1.0)


def test_exact_split_of_150_rows(spark):
    df = spark.range(150).select(F.col("id"))
    counts = {r["split"]: r["count"] for r in features.train_test_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 120, "test": 30}
