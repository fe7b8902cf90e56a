"""Fixed OLAP reports over the two stars.

Money is summed as exact decimals, rounded half away from zero and only then
turned into doubles, so the figures do not depend on partitioning. Every
ordered report carries a total order, with nulls placed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.categories import ELECTRONICS_KEYWORDS, keyword_flag
from emporia.functions.money import exact_total, rounded_total
from emporia.operators.joins import broadcast_if_small

# ---------------------------------------------------------------- sales-only star


def sales_by_country_quarter(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Roll-up of fact totals by country, year and quarter, largest first (no subtotals)."""
    days = broadcast_if_small(time_dim.select("DateKey", "Year", "Quarter"))
    return (
        fact.join(days, "DateKey")
        .groupBy("Country", "Year", "Quarter")
        .agg(rounded_total(F.col("TotalSales")).alias("total_sales"))
        .orderBy(
            F.desc("total_sales"),
            F.asc_nulls_last("Country"),
            F.asc_nulls_last("Year"),
            F.asc_nulls_last("Quarter"),
        )
    )


def country_monthly_sales(fact: DataFrame, time_dim: DataFrame, country: str = "Veloria") -> DataFrame:
    """Drill-down to unrounded monthly totals of one country, in date order."""
    days = broadcast_if_small(time_dim.select("DateKey", "Year", "Month"))
    return (
        fact.where(F.col("Country") == F.lit(country))
        .join(days, "DateKey")
        .groupBy("Year", "Month")
        .agg(exact_total(F.col("TotalSales")).alias("monthly_sales"))
        .orderBy("Year", "Month")
    )


def sales_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Slice of fact totals by product category, largest first."""
    products = broadcast_if_small(product_dim.select("ProductKey", "Category"))
    return (
        fact.join(products, "ProductKey")
        .groupBy(F.col("Category").alias("category"))
        .agg(rounded_total(F.col("TotalSales")).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("category"))
    )


def sales_by_category_from_wide_fact(
    wide_fact: DataFrame, keywords: tuple[str, ...] = ELECTRONICS_KEYWORDS
) -> DataFrame:
    """Category totals when no product dimension is stored.

    The category is derived from each fact row's own description, so a sale
    counts once however many descriptions its code has.
    """
    return (
        wide_fact.groupBy(keyword_flag(F.col("Description"), keywords).alias("category"))
        .agg(rounded_total(F.col("TotalSales")).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("category"))
    )


def top_countries(fact: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` countries with the largest totals over all dates."""
    return (
        fact.groupBy("Country")
        .agg(rounded_total(F.col("TotalSales")).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("Country"))
        .limit(n)
    )


# ------------------------------------------------------------ returns-aware star


def category_sales_by_quarter(fact: DataFrame, date_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sales without returns by year, quarter and category."""
    days = broadcast_if_small(date_dim.select("date_key", "year", "quarter"))
    products = broadcast_if_small(product_dim.select("product_key", "category"))
    return (
        fact.where(F.col("is_return") == 0)
        .join(days, "date_key")
        .join(products, "product_key")
        .groupBy("year", "quarter", "category")
        .agg(rounded_total(F.col("sales_amount")).alias("total_sales"))
        .orderBy("year", "quarter", "category")
    )


def return_rate_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Units returned, units sold and their ratio per category; unknown rates last."""
    products = broadcast_if_small(product_dim.select("product_key", "category"))
    q = F.col("quantity")
    grouped = (
        fact.join(products, "product_key")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_return") == 1, -q)), F.lit(0)).cast("bigint").alias("units_returned"),
            F.coalesce(F.sum(F.when(F.col("is_return") == 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        )
    )
    return grouped.withColumn("return_rate", return_rate(F.col("units_returned"), F.col("units_sold"))).orderBy(
        F.desc_nulls_last("return_rate"), F.asc("category")
    )


def return_rate(returned, sold):
    """returned / sold rounded half away from zero to 4 places; null when nothing sold."""
    ratio = returned.cast("decimal(38,0)") / sold.cast("decimal(38,0)")
    return F.when(sold != 0, F.round(ratio, 4).cast("double"))


def net_sales_by_geography(
    fact: DataFrame, date_dim: DataFrame, geography_dim: DataFrame, limit: int | None = 20
) -> DataFrame:
    """Net sales, returns included, by country, year and quarter; the first ``limit`` rows."""
    days = broadcast_if_small(date_dim.select("date_key", "year", "quarter"))
    places = broadcast_if_small(geography_dim.select("geography_key", "country"))
    out = (
        fact.join(days, "date_key")
        .join(places, "geography_key")
        .groupBy("country", "year", "quarter")
        .agg(rounded_total(F.col("sales_amount")).alias("net_sales"))
        .orderBy(F.asc_nulls_last("country"), "year", "quarter")
    )
    return out.limit(limit) if limit is not None else out
