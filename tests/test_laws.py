"""Laws that tie jobs together, and independence from partitioning."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.operators.keys import with_dense_keys
from emporia.operators.quantiles import exact_quantiles, long_form
from emporia.plans import features, olap, star_a
from emporia.sources.tables import read_raw_extract, read_table
from tests.compare import spark_rows


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v")).repartition(parts)
    keyed = with_dense_keys(df, [F.col("v").asc()], "k", num_partitions=parts)
    rows = sorted((r["v"], r["k"]) for r in keyed.collect())
    assert rows == [(v, v + 1) for v in range(500)]


def test_quantiles_do_not_depend_on_partitioning(spark, small_dir):
    values = long_form(read_table(spark, small_dir, "measurements"), features.MEASUREMENTS)
    a = {(r["feature"], r["p"]): r["quantile"] for r in exact_quantiles(values.repartition(1), [0.1, 0.5, 0.9]).collect()}
    b = {(r["feature"], r["p"]): r["quantile"] for r in exact_quantiles(values.repartition(7), [0.1, 0.5, 0.9]).collect()}
    assert a == b and len(a) == 12


def test_customer_dimension_does_not_depend_on_partitioning(spark, odd_dir):
    lines = star_a.trailing_year_lines(read_raw_extract(spark, odd_dir))
    one = sorted(map(tuple, star_a.customer_dimension(lines.repartition(1)).collect()))
    seven = sorted(map(tuple, star_a.customer_dimension(lines.repartition(7)).collect()))
    assert one == seven


def test_rollup_and_slice_share_one_grand_total(spark, odd_dir):
    star = star_a.build_sales_star(read_raw_extract(spark, odd_dir), with_fact_id=False, wide_fact=True)
    exact = lambda df: df.agg(F.sum("TotalSales")).first()[0]
    days = star.time_dim.select("DateKey")
    products = star.product_dim.select("ProductKey")
    assert exact(star.fact.join(days, "DateKey")) == exact(star.fact.join(products, "ProductKey"))
    by_fact = {r["category"]: r["total_sales"] for r in olap.sales_by_category_from_wide_fact(star.fact).collect()}
    by_dim = {r["category"]: r["total_sales"] for r in olap.sales_by_category(star.fact, star.product_dim).collect()}
    assert by_fact == by_dim


def test_report_sinks_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="emporia-sink-")
    stats = spark_rows(jobs.feature_summary_stats(spark, small_dir, csv_dir=f"{folder}/stats"))
    back = spark.read.option("header", True).option("inferSchema", True).csv(f"{folder}/stats").toPandas()
    assert sorted(back["feature"]) == sorted(stats["feature"])
    for _, row in stats.iterrows():
        other = back[back["feature"] == row["feature"]].iloc[0]
        assert other["q50"] == pytest.approx(row["q50"]) and other["count"] == row["count"]
    report = jobs.preprocessing_report(spark, small_dir, out_dir=f"{folder}/report").first()
    written = spark.read.json(f"{folder}/report/report").first()
    assert written["n_rows"] == report["n_rows"] and list(written["class_labels"]) == list(report["class_labels"])


def test_dimension_join_splits_hot_keys(spark):
    from emporia.operators.joins import dimension_join, hot_keys

    # made-up facts: key 1 holds half the rows
    facts = spark.createDataFrame([(1 if i % 2 == 0 else i, i) for i in range(2000)], "k long, v long")
    dim = spark.createDataFrame([(i, f"name{i}") for i in range(2000)], "dk long, name string")
    assert hot_keys(facts, "k") == [1]
    split = dimension_join(facts, dim, "k", "dk", max_broadcast_bytes=0)
    plain = facts.join(dim, facts["k"] == dim["dk"])
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    left = dimension_join(facts.union(spark.createDataFrame([(None, -1)], "k long, v long")), dim, "k", "dk", "left", 0)
    assert left.count() == 2001
