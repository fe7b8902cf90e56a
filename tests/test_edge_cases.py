"""Hand-built invoice lines that hit each cleaning and warehouse rule.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from emporia.plans import olap, star_a, star_b
from emporia.sources.tables import RAW_EXTRACT_SCHEMA


def raw(spark, rows):
    """Rows as (line_no, invoice, code, description, quantity, date, price, customer, country)."""
    return spark.createDataFrame(rows, RAW_EXTRACT_SCHEMA)


def line(n, qty="1", when="2011-06-01 10:00:00", price="1.00", code="10001", desc="PLAIN THING", cust=1, country="Veloria", inv=None):
    return (n, inv or str(500000 + n), code, desc, qty, when, price, cust, country)


def test_quantity_text_rules(spark):
    df = raw(spark, [line(1, "0"), line(2, "abc"), line(3, "2.7"), line(4, "-1"), line(5, None), line(6, " 3 ")])
    got = {r["line_no"]: r["quantity"] for r in star_a.clean_sales_lines(df).collect()}
    assert got == {1: 0, 2: 0, 3: 2, 6: 3}
    reasons = {r["line_no"]: r["reason"] for r in star_a.rejected_sales_lines(df).collect()}
    assert reasons == {4: "negative_quantity", 5: "missing_field"}


def test_price_and_date_rules(spark):
    df = raw(
        spark,
        [
            line(1, price="0"),
            line(2, price="abc"),
            line(3, price="0.001"),
            line(4, when="never"),
            line(5, when="2023-02-30 10:00:00"),
            line(6, when="31/12/2023 09:15"),
            line(7, price="1,25"),
        ],
    )
    kept = star_a.clean_sales_lines(df).collect()
    assert [r["line_no"] for r in kept] == [3]
    assert float(kept[0]["unit_price"]) == pytest.approx(0.001)
    reasons = {r["line_no"]: r["reason"] for r in star_a.rejected_sales_lines(df).collect()}
    assert reasons == {1: "nonpositive_price", 2: "nonpositive_price", 4: "bad_date", 5: "bad_date", 6: "bad_date", 7: "nonpositive_price"}


def test_null_description_and_padded_code_reach_the_fact(spark):
    df = raw(spark, [line(1, code="\t20002\t", desc=None), line(2, code="20002", desc=None)])
    star = star_a.build_sales_star(df)
    fact = star.fact.collect()
    assert len(fact) == 2 and len({r["ProductKey"] for r in fact}) == 1
    product = star.product_dim.collect()
    assert [(p["StockCode"], p["Description"], p["Category"]) for p in product] == [("20002", None, "Other")]


def test_window_moves_to_the_newest_midnight(spark):
    df = raw(spark, [line(1, when="2011-06-01 10:00:00"), line(2, when="2011-12-09 12:50:00")])
    bounds = star_a.window_bounds(star_a.clean_sales_lines(df), datetime(2025, 8, 12))
    assert bounds.start == datetime(2010, 12, 9) and bounds.end == datetime(2011, 12, 9)
    assert bounds.lines_in_window == 1 and bounds.lines_total == 2


def test_window_anchor_stays_when_data_is_exactly_thirty_days_old(spark):
    df = raw(spark, [line(1, when="2025-07-13 00:00:00")])
    bounds = star_a.window_bounds(star_a.clean_sales_lines(df), datetime(2025, 8, 12))
    assert bounds.end == datetime(2025, 8, 12)


def test_empty_window_keeps_every_line(spark):
    df = raw(spark, [line(1, when="2011-06-01 10:00:00"), line(2, when="2011-07-01 11:00:00")])
    bounds = star_a.window_bounds(star_a.clean_sales_lines(df), datetime(1990, 1, 1))
    assert bounds.everything and bounds.lines_in_window == 2 and bounds.start == datetime(2011, 6, 1)


def test_anonymous_only_product(spark):
    df = raw(spark, [line(1, code="30003", cust=None), line(2, code="40004", cust=7)])
    a = star_a.build_sales_star(df)
    assert {r["StockCode"] for r in a.product_dim.collect()} == {"30003", "40004"}
    assert a.fact.count() == 1
    b = star_b.build_returns_star(df)
    keys = {r["product_key"]: r["customer_key"] for r in b.fact.collect()}
    products = {r["stock_code"]: r["product_key"] for r in b.product_dim.collect()}
    assert keys[products["30003"]] == 0


def test_keywords_match_inside_words(spark):
    df = raw(spark, [line(1, desc="FILLED JAR"), line(2, code="2", desc="MUG BAG"), line(3, code="3", desc=None), line(4, code="4", desc="cardigan")])
    a = {r["StockCode"]: r["Category"] for r in star_a.build_sales_star(df).product_dim.collect()}
    assert a == {"10001": "Electronics", "2": "Other", "3": "Other", "4": "Other"}
    b = {r["stock_code"]: r["category"] for r in star_b.product_dimension(star_b.clean_returns_lines(df)).collect()}
    assert b == {"10001": "Other", "2": "Mugs", "3": "Other", "4": "Cards"}


def test_country_tie_goes_to_the_smallest(spark):
    df = raw(spark, [line(1, country="France", cust=9), line(2, country="Austria", cust=9)])
    assert star_a.build_sales_star(df).customer_dim.first()["Country"] == "Austria"
    lines = star_b.clean_returns_lines(df)
    geo = star_b.geography_dimension(lines)
    customer = star_b.customer_dimension(lines, geo).where(F.col("customer_key") == 1).first()
    austria = geo.where(F.col("country") == "Austria").first()["geography_key"]
    assert customer["geography_key"] == austria


def test_code_with_two_descriptions(spark):
    df = raw(spark, [line(1, desc="RED MUG"), line(2, desc="RED MUG LARGE"), line(3, desc="RED MUG")])
    a = star_a.build_sales_star(df, wide_fact=True)
    assert a.product_dim.count() == 2
    by_category = olap.sales_by_category_from_wide_fact(a.fact).collect()
    assert sum(r["total_sales"] for r in by_category) == pytest.approx(3.0)
    b = star_b.build_returns_star(df)
    assert b.product_dim.count() == 2
    assert {r["product_key"] for r in b.fact.collect()} == {2}


def test_calendars(spark):
    df = raw(spark, [line(1, when="2010-12-31 10:00:00"), line(2, when="2011-01-03 10:00:00")])
    assert star_a.time_dimension(star_a.clean_sales_lines(df)).count() == 2
    days = {r["full_date"]: r for r in star_b.date_dimension(star_b.clean_returns_lines(df)).collect()}
    assert len(days) == 4
    new_year = days[date(2011, 1, 1)]
    assert (new_year["week_of_year"], new_year["day_of_week"], new_year["is_weekend"]) == (52, 6, 1)
    assert new_year["month_name"] == "January" and new_year["date_key"] == 20110101


def test_return_only_category_sorts_last(spark):
    df = raw(spark, [line(1, qty="-2", desc="BLUE CANDLE"), line(2, code="2", qty="5", desc="GREEN MUG")])
    star = star_b.build_returns_star(df)
    rows = olap.return_rate_by_category(star.fact, star.product_dim).collect()
    assert [r["category"] for r in rows] == ["Mugs", "Candles"]
    assert rows[1]["return_rate"] is None and rows[1]["units_returned"] == 2


def test_returns_star_quarantines_unparseable_text(spark):
    df = raw(spark, [line(1, qty="1O"), line(2, price="n/a"), line(3, when="not recorded"), line(4, qty=None), line(5)])
    reasons = {r["line_no"]: r["reason"] for r in star_b.quarantined_returns_lines(df).collect()}
    assert reasons == {1: "bad_quantity", 2: "bad_price", 3: "bad_date"}
    kept = {r["line_no"]: r for r in star_b.clean_returns_lines(df).collect()}
    assert set(kept) == {4, 5} and kept[4]["quantity"] is None and kept[4]["sales_amount"] is None
