"""Inputs that once gave wrong rows or stopped a job. All lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.functions.text import parse_timestamp_strict
from emporia.operators.kmeans import fit_kmeans, nearest_centre
from emporia.plans.features import correlation_matrix
from emporia.plans.star_a import clean_sales_lines, rejected_sales_lines
from emporia.plans.star_b import clean_returns_lines, quarantined_returns_lines
from emporia.plans.warehouse import read_sales_star
from emporia.sources import star_store
from emporia.sources.tables import RAW_EXTRACT_SCHEMA


@pytest.mark.parametrize(
    "name",
    ["stream_daily_sales", "stream_net_sales_by_country_quarter", "stream_return_rate_by_category", "stream_fact_append",
     "stream_hourly_sales_watermarked"],
)
def test_streams_read_a_folder_of_parts_like_one_file(spark, small_dir, tmp_path, name):
    lines = spark.read.schema(RAW_EXTRACT_SCHEMA).parquet(f"{small_dir}/invoice_lines.parquet").where("line_no < 1500")
    lines.coalesce(1).write.parquet(str(tmp_path / "parts"))
    part = next((tmp_path / "parts").glob("part-*.parquet"))
    (tmp_path / "one").mkdir()
    part.rename(tmp_path / "one" / "invoice_lines.parquet")
    lines.repartitionByRange(3, "line_no").write.parquet(str(tmp_path / "many" / "invoice_lines.parquet"))
    run = getattr(jobs, name)
    one, many = (sorted(map(str, run(spark, str(tmp_path / x)).collect())) for x in ("one", "many"))
    assert one and one == many


@pytest.mark.parametrize(
    "text", ["2023-05-01 10:00:60", "2023-05-01 10:00:00\n", "0000-01-01 10:00:00", "2023-02-30 10:00:00"]
)
def test_dates_that_are_none(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_timestamp_strict("t")).first()[0] is None


def test_an_amount_too_large_is_set_aside(spark):
    row = (1, "536365", "85123A", "MUG", "9000000000000000", "2023-05-01 10:00:00", "90000000000000.00", 7, "Norway")
    raw = spark.createDataFrame([row, (2, *row[1:4], "3", row[5], "2.50", *row[7:])], RAW_EXTRACT_SCHEMA)
    assert [r["line_no"] for r in clean_sales_lines(raw).collect()] == [2]
    assert [(r["line_no"], r["reason"]) for r in rejected_sales_lines(raw).collect()] == [(1, "amount_too_large")]
    assert [r["line_no"] for r in clean_returns_lines(raw).collect()] == [2]
    assert [(r["line_no"], r["reason"]) for r in quarantined_returns_lines(raw).collect()] == [(1, "amount_too_large")]


def test_a_constant_column_has_no_correlation(spark):
    df = spark.range(0, 700, numPartitions=7).select(F.lit(5.1).alias("a"), F.col("id").cast("double").alias("b"))
    found = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert found[("a", "a")] is None and found[("a", "b")] is None and found[("b", "b")] == 1.0


def test_every_centre_is_the_mean_of_its_rows_with_ties(spark):
    df = spark.createDataFrame([(8.0,), (8.0,), (5.0,), (3.0,)], "x double")
    for seed in range(4):
        fit = fit_kmeans(df, ["x"], 2, seed=seed)
        means = df.groupBy(nearest_centre(["x"], fit.centres).alias("c")).agg(F.avg("x").alias("m")).orderBy("c").collect()
        assert [(r["m"],) for r in means] == fit.centres


def test_generated_rows_are_as_many_as_asked_for(spark, small_dir):
    assert jobs.generate_specimens(spark, small_dir, rows=1003).count() == 1003


def test_a_load_between_two_reads_does_not_mix_stars(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "stars")
    names = ["CustomerDim", "ProductDim", "TimeDim", "SalesFact"]

    def publish(n):
        star_store.publish_star(root, {x: spark.range(n).withColumn("SalesMonth", F.lit(1)) for x in names})

    publish(1)
    from emporia.plans import warehouse

    first_read = star_store.read_star_table

    def read_then_load(*args):
        table = first_read(*args)
        publish(2)
        return table

    monkeypatch.setattr(warehouse, "read_star_table", read_then_load)
    assert {t.count() for t in read_sales_star(spark, root).values() if t is not None} == {1}
