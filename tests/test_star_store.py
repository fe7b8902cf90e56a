"""Stored stars are replaced as a whole, and a rerun gives the same star."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from emporia import jobs
from emporia.plans import warehouse
from emporia.sources.star_store import latest_run, publish_star, read_star_table


def test_unfinished_run_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="emporia-star-")
    first = publish_star(root, {"T": spark.range(3)})
    # a load that stopped before its commit marker: tables written, no marker
    spark.range(10).write.parquet(f"{root}/run-99999999T999999999999-stopped/T")
    assert latest_run(spark, root) == first
    assert read_star_table(spark, root, "T").count() == 3
    second = publish_star(root, {"T": spark.range(5)})
    assert latest_run(spark, root) == second and read_star_table(spark, root, "T").count() == 5


def test_missing_star_reads_as_none(spark):
    root = tempfile.mkdtemp(prefix="emporia-star-")
    assert latest_run(spark, root) is None
    assert read_star_table(spark, root, "SalesFact") is None


def test_rerun_gives_the_same_star(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="emporia-star-")
    counts_a = jobs.star_a_etl(spark, odd_dir, root=root).first()
    tables_a = {n: df for n, df in warehouse.read_sales_star(spark, root).items()}
    snapshot = {n: sorted(map(tuple, df.collect())) for n, df in tables_a.items()}
    counts_b = jobs.star_a_etl(spark, odd_dir, root=root).first()
    tables_b = warehouse.read_sales_star(spark, root)
    assert counts_a == counts_b
    for name, rows in snapshot.items():
        assert sorted(map(tuple, tables_b[name].collect())) == rows, name
    fact = tables_b["SalesFact"]
    assert fact.agg(F.sum("TotalSales")).first()[0] == tables_b["CustomerDim"].agg(F.sum("customer_total_sales")).first()[0]
    assert counts_b["fact"] <= counts_b["last_year"] <= counts_b["cleaned"] <= counts_b["raw"]


def test_sanity_checks_fail_softly_without_tables(spark):
    checks = {r["check_name"]: r["passed"] for r in warehouse.sales_star_sanity_checks(spark, {}).collect()}
    assert len(checks) == 8 and not any(checks.values())


def test_first_committed_star_skips_empty_locations(spark):
    from emporia.sources.star_store import first_committed_star

    empty, full = tempfile.mkdtemp(prefix="emporia-star-"), tempfile.mkdtemp(prefix="emporia-star-")
    publish_star(full, {"T": spark.range(2)})
    assert first_committed_star(spark, [empty, full]) == full
    assert first_committed_star(spark, [empty]) is None


def test_reports_agree_on_a_stored_star_and_on_the_extract(spark, odd_dir, tmp_path):
    sales, returns = f"{tmp_path}/sales", f"{tmp_path}/returns"
    jobs.star_a_etl(spark, odd_dir, root=sales)
    jobs.star_b_etl(spark, odd_dir, root=returns)
    for root, reports in (
        (sales, (jobs.sales_by_country_quarter, jobs.country_monthly_sales, jobs.sales_by_category, jobs.top_countries)),
        (returns, (jobs.fact_quality_counts, jobs.category_sales_by_quarter, jobs.return_rate_by_category, jobs.net_sales_by_geography)),
    ):
        for report in reports:
            stored = report(spark, odd_dir, root=root).collect()
            assert stored and stored == report(spark, odd_dir).collect(), report.__name__


def test_single_tables_are_stored_as_they_are_returned(spark, odd_dir, tmp_path):
    for job in (jobs.star_a_sales_fact, jobs.star_b_customer_dim, jobs.invoice_line_rejects):
        folder = f"{tmp_path}/{job.__name__}"
        returned = job(spark, odd_dir, out_dir=folder)
        assert 0 < returned.count() == spark.read.parquet(folder).count()
