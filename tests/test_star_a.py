"""The sales-only star against its SQL statement of the same rules, in DuckDB."""

from __future__ import annotations

import pytest

from emporia import jobs
from emporia.plans import star_a_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("star_a_clean_lines", star_a_sql.STAR_A_CLEAN_LINES_SQL),
    ("invoice_line_rejects", star_a_sql.INVOICE_LINE_REJECTS_SQL),
    ("star_a_window", star_a_sql.STAR_A_WINDOW_SQL),
    ("star_a_customer_dim", star_a_sql.STAR_A_CUSTOMER_DIM_SQL),
    ("star_a_product_dim", star_a_sql.STAR_A_PRODUCT_DIM_SQL),
    ("star_a_time_dim", star_a_sql.STAR_A_TIME_DIM_SQL),
    ("star_a_sales_fact", star_a_sql.STAR_A_SALES_FACT_SQL),
    ("sales_by_country_quarter", star_a_sql.SALES_BY_COUNTRY_QUARTER_SQL),
    ("country_monthly_sales", star_a_sql.COUNTRY_MONTHLY_SALES_SQL),
    ("sales_by_category", star_a_sql.SALES_BY_CATEGORY_SQL),
    ("sales_by_category_from_fact", star_a_sql.SALES_BY_CATEGORY_FROM_FACT_SQL),
    ("top_countries", star_a_sql.TOP_COUNTRIES_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duckdb_frame(tables_dir, sql))
