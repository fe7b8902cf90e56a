"""A cube over the stored sales-only star: every total a dashboard drills into, worked out once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import rounded_total
from emporia.operators.joins import broadcast_if_small

PERIODS = {"month": ["Year", "Quarter", "Month"], "quarter": ["Year", "Quarter"], "year": ["Year"], "all": []}
LEVEL = ["all_countries", "Country", "all_categories", "Category", "period", "Year", "Quarter", "Month"]
BASE = ["Country", "Category", "Year", "Quarter", "Month"]


def _levels() -> Column:
    """All combinations of one or all countries, one or all categories, and a period."""

    def kept(name: str, wanted: bool) -> Column:
        return (F.col(name) if wanted else F.lit(None).cast("string" if name in BASE[:2] else "int")).alias(name)

    return F.array(
        *[
            F.struct(
                F.lit(int(not country)).alias("all_countries"),
                kept("Country", country),
                F.lit(int(not category)).alias("all_categories"),
                kept("Category", category),
                F.lit(period).alias("period"),
                *[kept(name, name in filled) for name in BASE[2:]],
            )
            for country in (True, False)
            for category in (True, False)
            for period, filled in PERIODS.items()
        ]
    )


def _at_every_level(rows: DataFrame, *measures: str) -> DataFrame:
    return rows.select(F.explode(_levels()).alias("level"), *measures).select("level.*", *measures)


def sales_cube(fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Sales, units, customers and invoices by country, category and period, with every subtotal.

    The fact is read once and reduced to one row per month, country, category,
    customer and invoice. Sums are rolled up from its monthly totals. Customers
    and invoices cannot be summed, as one may appear in several months or
    categories, so their distinct rows are rolled up and counted once per level.
    """
    products = broadcast_if_small(product_dim.select("ProductKey", "Category"))
    days = broadcast_if_small(time_dim.select("DateKey", *[F.col(c).cast("int").alias(c) for c in BASE[2:]]))
    lines = fact.join(products, "ProductKey").join(days, "DateKey")
    base = lines.groupBy(*BASE, "CustomerKey", "InvoiceNo").agg(F.sum("TotalSales").alias("sales"), F.sum("Quantity").alias("units"))
    base = base.checkpoint(eager=True)

    monthly = base.groupBy(*BASE).agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    totals = _at_every_level(monthly, "sales", "units").groupBy(*LEVEL).agg(
        rounded_total(F.col("sales")).alias("total_sales"), F.sum("units").alias("units")
    )
    cube = totals
    for column, measure in (("CustomerKey", "customers"), ("InvoiceNo", "invoices")):
        once = _at_every_level(base.select(*BASE, column).distinct(), column).distinct()
        counted = once.groupBy(*LEVEL).agg(F.count(column).alias(measure))
        cube = cube.unionByName(counted, allowMissingColumns=True)
    # per level one row of each kind; grouping also brings together levels that hold nulls
    return cube.groupBy(*LEVEL).agg(
        F.max("total_sales").alias("total_sales"),
        F.max("units").cast("bigint").alias("units"),
        F.max("customers").cast("bigint").alias("customers"),
        F.max("invoices").cast("bigint").alias("invoices"),
    )
