"""The returns-aware star against its SQL statement of the same rules, in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.plans import star_a_sql, star_b_sql
from tests.compare import assert_same_rows, duckdb_frame, spark_rows

CASES = [
    ("star_b_clean_lines", star_b_sql.STAR_B_CLEAN_LINES_SQL),
    ("star_b_date_dim", star_b_sql.STAR_B_DATE_DIM_SQL),
    ("star_b_geography_dim", star_b_sql.STAR_B_GEOGRAPHY_DIM_SQL),
    ("star_b_customer_dim", star_b_sql.STAR_B_CUSTOMER_DIM_SQL),
    ("star_b_product_dim", star_b_sql.STAR_B_PRODUCT_DIM_SQL),
    ("star_b_etl", star_b_sql.STAR_B_ETL_SQL),
    ("fact_quality_counts", star_b_sql.FACT_QUALITY_COUNTS_SQL),
    ("category_sales_by_quarter", star_b_sql.CATEGORY_SALES_BY_QUARTER_SQL),
    ("return_rate_by_category", star_b_sql.RETURN_RATE_BY_CATEGORY_SQL),
    ("net_sales_by_geography", star_b_sql.NET_SALES_BY_GEOGRAPHY_SQL),
    ("star_a_etl", star_a_sql.STAR_A_ETL_SQL),
    ("star_a_key_coverage", star_a_sql.STAR_A_KEY_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duckdb_frame(tables_dir, sql))


def test_fact_matches_sql_apart_from_load_time(spark, odd_dir):
    fact = jobs.star_b_sales_fact(spark, odd_dir)
    assert fact.select(F.countDistinct("load_timestamp")).first()[0] == 1
    expected = duckdb_frame(odd_dir, star_b_sql.STAR_B_SALES_FACT_WITHOUT_LOAD_TIME_SQL)
    assert_same_rows(fact.drop("load_timestamp"), expected)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    got = spark_rows(jobs.approx_distinct_customers_by_country(spark, odd_dir)).set_index("country")
    exact = duckdb_frame(
        odd_dir,
        star_b_sql.STAR_B_CTES
        + "SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,"
        " count(*) AS lines FROM lines WHERE country IS NOT NULL GROUP BY country",
    ).set_index("country")
    assert sorted(got.index) == sorted(exact.index)
    for country, row in exact.iterrows():
        assert got.loc[country, "lines"] == row["lines"]
        for col in ("customers", "invoices"):
            assert abs(got.loc[country, col] - row[col]) <= 0.05 * row[col], (country, col)


def test_sanity_checks_pass_and_report_runs(spark, small_dir):
    checks = spark_rows(jobs.olap_sanity_checks(spark, small_dir))
    assert len(checks) == 8 and checks["passed"].all()
    report = spark_rows(jobs.olap_report(spark, small_dir))
    assert report["passed"].all()
