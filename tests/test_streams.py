"""Streaming totals equal the batch answer, also after a stop and a restart."""

from __future__ import annotations

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.plans import star_b_sql
from emporia.sources.tables import read_raw_extract
from emporia.streaming import sales_streams as streams
from tests.compare import assert_same_rows, duckdb_frame, spark_rows

CASES = [
    ("stream_net_sales_by_country_quarter", star_b_sql.NET_SALES_BY_COUNTRY_QUARTER_ALL_SQL),
    ("stream_return_rate_by_category", star_b_sql.RETURN_RATE_BY_LINE_CATEGORY_SQL),
    ("stream_daily_sales", star_b_sql.DAILY_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duckdb_frame(odd_dir, sql))


def _split_extract(spark, tables_dir: str, parts: int) -> str:
    """Write the extract as several files, in line order, into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="emporia-extract-")
    raw = read_raw_extract(spark, tables_dir)
    bounds = raw.agg(F.min("line_no"), F.max("line_no")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = raw.where((F.col("line_no") >= lo + i * step) & (F.col("line_no") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_resume_after_stop_counts_every_line_once(spark, odd_dir):
    source_root = _split_extract(spark, odd_dir, 4)
    out = tempfile.mkdtemp(prefix="emporia-stream-")
    paths = streams.StreamPaths(out)
    # first run: a continuous query stopped after its first batches
    source = streams.read_extract_stream(spark, source_root + "/*", "*.parquet", files_per_batch=1)
    first = streams.net_sales_by_country_quarter_stream(source, paths, available_now=False)
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    # second run resumes from the checkpoint and reads the rest
    source = streams.read_extract_stream(spark, source_root + "/*", "*.parquet", files_per_batch=1)
    streams.run_to_completion(streams.net_sales_by_country_quarter_stream(source, paths))
    got = streams.net_sales_by_country_quarter_report(spark, paths)
    assert_same_rows(got, duckdb_frame(odd_dir, star_b_sql.NET_SALES_BY_COUNTRY_QUARTER_ALL_SQL))


def test_quarantine_holds_unparseable_lines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="emporia-stream-")
    jobs.stream_net_sales_by_country_quarter(spark, odd_dir, out_root=out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected = duckdb_frame(odd_dir, star_b_sql.STAR_B_CTES + "SELECT count(*) AS n FROM judged WHERE reason IS NOT NULL")
    assert quarantined.count() == int(expected["n"][0]) > 0


def test_hourly_windows_and_late_lines_account_for_every_dated_line(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="emporia-stream-")
    windows = jobs.stream_hourly_sales_watermarked(spark, odd_dir, out_root=out, delay="2 hours")
    partial = spark.read.parquet(f"{out}/changes").agg(F.sum("lines")).first()[0]
    late = spark.read.parquet(f"{out}/late").count()
    dated = duckdb_frame(odd_dir, star_b_sql.STAR_B_CTES + "SELECT count(*) AS n FROM lines WHERE invoice_ts IS NOT NULL")
    assert partial + late == int(dated["n"][0])
    assert windows.where(F.col("lines") <= 0).count() == 0
    assert spark_rows(windows).shape[0] > 0


def test_fact_append_over_several_batches(spark, odd_dir):
    from emporia.streaming import fact_append

    source_root = _split_extract(spark, odd_dir, 3)
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="emporia-append-"))
    source = streams.read_extract_stream(spark, source_root + "/*", "*.parquet", files_per_batch=1)
    streams.run_to_completion(fact_append.start_fact_append(source, paths))
    tables = {name: fact_append.read_appended(spark, paths, name) for name in fact_append.TABLES}
    expected = duckdb_frame(odd_dir, star_b_sql.STAR_B_ETL_SQL).set_index("table_name")["row_count"]
    for name, df in tables.items():
        assert df.count() == expected[name], name
    for name, key in [("DimGeography", "geography_key"), ("DimProduct", "product_key"), ("FactSales", "fact_sales_key")]:
        stats = tables[name].agg(F.min(key), F.max(key), F.countDistinct(key), F.count(F.lit(1))).first()
        assert (stats[0], stats[1], stats[2]) == (1, stats[3], stats[3]), name
    fact = tables["FactSales"]
    for dim, key in [("DimProduct", "product_key"), ("DimCustomer", "customer_key"), ("DimGeography", "geography_key"), ("DimDate", "date_key")]:
        assert fact.join(tables[dim].select(key), key, "left_anti").count() == 0, dim


def test_empty_source_gives_empty_reports(spark):
    empty = tempfile.mkdtemp(prefix="emporia-empty-")
    for name in ("stream_net_sales_by_country_quarter", "stream_return_rate_by_category", "stream_daily_sales", "stream_hourly_sales_watermarked"):
        out = getattr(jobs, name)(spark, empty)
        assert out.count() == 0, name
    counts = {r["table_name"]: r["row_count"] for r in jobs.stream_fact_append(spark, empty).collect()}
    assert set(counts.values()) == {0}


def test_hourly_stream_sets_unparseable_lines_aside(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="emporia-stream-")
    jobs.stream_hourly_sales_watermarked(spark, odd_dir, out_root=out)
    expected = duckdb_frame(odd_dir, star_b_sql.STAR_B_CTES + "SELECT count(*) AS n FROM judged WHERE reason IS NOT NULL")
    assert spark.read.parquet(f"{out}/quarantine").count() == int(expected["n"][0])
