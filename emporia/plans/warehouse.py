"""Whole warehouse loads and the checks that run against stored stars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans import olap, star_a, star_b
from emporia.session import checkpoint_root
from emporia.sources.star_store import latest_run, publish_star, read_star_table

SALES_STAR_TABLES = ("CustomerDim", "ProductDim", "TimeDim", "SalesFact")
RETURNS_STAR_TABLES = ("DimDate", "DimGeography", "DimProduct", "DimCustomer", "FactSales")


def load_sales_star(raw: DataFrame, root: str, anchor: datetime = star_a.DEFAULT_ANCHOR) -> DataFrame:
    """Clean, window, build and store the sales-only star under ``root``.

    The previous star is replaced as a whole (see ``star_store``); rejected
    raw lines are stored beside it with their reason. Returns one row of
    counts: raw, cleaned, last_year, customers, products, dates, fact.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    raw_rows = raw.count()
    star = star_a.build_sales_star(raw, anchor)
    fact = star.fact.withColumn("SalesMonth", (F.col("DateKey") / 100).cast("int"))
    publish_star(
        root,
        {
            "CustomerDim": star.customer_dim,
            "ProductDim": star.product_dim,
            "TimeDim": star.time_dim,
            "SalesFact": fact,
            "rejects": star_a.rejected_sales_lines(raw, with_raw_fields=True),
        },
        partition_by={"SalesFact": ["SalesMonth"]},
        sort_within={"SalesFact": ["DateKey", "FactID"]},
    )
    counts = [
        raw_rows,
        star.bounds.lines_total,
        star.bounds.lines_in_window,
        star.customer_dim.count(),
        star.product_dim.count(),
        star.time_dim.count(),
        star.fact.count(),
    ]
    return spark.createDataFrame(
        [tuple(counts)],
        "raw bigint, cleaned bigint, last_year bigint, customers bigint, products bigint, dates bigint, fact bigint",
    )


def _read_star(spark: SparkSession, root: str, names: tuple[str, ...], month: str) -> dict[str, DataFrame | None]:
    folder = latest_run(spark, root)  # once, so that a load in between cannot mix two stars
    tables = {name: read_star_table(spark, root, name, folder) for name in names}
    return {name: None if table is None else table.drop(month) for name, table in tables.items()}


def read_sales_star(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The newest stored sales-only star; a missing table maps to None."""
    return _read_star(spark, root, SALES_STAR_TABLES, "SalesMonth")


def read_returns_star(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The newest stored returns-aware star; a missing table maps to None."""
    return _read_star(spark, root, RETURNS_STAR_TABLES, "sales_month")


def load_returns_star(raw: DataFrame, root: str, load_ts: datetime | None = None) -> DataFrame:
    """Clean, build and store the returns-aware star; one row count per stored table.

    Quarantined raw lines are stored beside the star with their reason.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    star = star_b.build_returns_star(raw, load_ts=load_ts)
    fact = star.fact.withColumn("sales_month", (F.col("date_key") / 100).cast("int"))
    tables = {
        "DimDate": star.date_dim,
        "DimGeography": star.geography_dim,
        "DimProduct": star.product_dim,
        "DimCustomer": star.customer_dim,
        "FactSales": fact,
    }
    publish_star(
        root,
        {**tables, "quarantine": star_b.quarantined_returns_lines(raw)},
        partition_by={"FactSales": ["sales_month"]},
        sort_within={"FactSales": ["date_key", "fact_sales_key"]},
    )
    counts = [
        ("DimDate", star.date_dim.count()),
        ("DimGeography", star.geography_dim.count()),
        ("DimProduct", star.product_dim.count()),
        ("DimCustomer", star.customer_dim.count()),
        ("FactSales", star.fact.count()),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def key_coverage(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows per foreign key whose value is null or missing from its dimension.

    ``dims`` maps a fact column to (dimension, key column). Each check is a
    left anti join against the distinct dimension keys.
    """
    parts = []
    for fact_col, (dim, dim_col) in dims.items():
        keys = dim.select(F.col(dim_col).alias("__k")).distinct()
        orphans = fact.select(F.col(fact_col).alias("__k")).join(keys, "__k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(fact_col).alias("key_name"), "orphan_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_star_key_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphaned CustomerKey, ProductKey and DateKey rows of a sales-only star."""
    return key_coverage(
        tables["SalesFact"],
        {
            "CustomerKey": (tables["CustomerDim"], "CustomerKey"),
            "ProductKey": (tables["ProductDim"], "ProductKey"),
            "DateKey": (tables["TimeDim"], "DateKey"),
        },
    )


def sales_star_sanity_checks(
    spark: SparkSession, tables: dict[str, DataFrame | None], country: str = "Veloria"
) -> DataFrame:
    """Non-empty tables and reports, and no negative category total.

    A missing table makes the checks that need it fail instead of the job.
    """
    def nonempty(df: DataFrame | None) -> bool:
        return df is not None and not df.isEmpty()

    fact, days, products = tables.get("SalesFact"), tables.get("TimeDim"), tables.get("ProductDim")
    results = [
        ("customer_dim_nonempty", nonempty(tables.get("CustomerDim"))),
        ("product_dim_nonempty", nonempty(products)),
        ("time_dim_nonempty", nonempty(days)),
        ("fact_nonempty", nonempty(fact)),
    ]
    have_time = fact is not None and days is not None
    have_products = fact is not None and products is not None
    results.append(("rollup_nonempty", have_time and nonempty(olap.sales_by_country_quarter(fact, days))))
    results.append(
        ("drilldown_nonempty", have_time and nonempty(olap.country_monthly_sales(fact, days, country)))
    )
    categories = olap.sales_by_category(fact, products) if have_products else None
    results.append(("category_nonempty", nonempty(categories)))
    results.append(
        (
            "category_nonnegative",
            categories is not None and categories.where(F.col("total_sales") < 0).isEmpty(),
        )
    )
    return spark.createDataFrame(results, "check_name string, passed boolean")


def sales_star_report(
    spark: SparkSession, tables: dict[str, DataFrame | None], country: str = "Veloria", top_n: int = 12
) -> DataFrame:
    """The analysis over a stored sales-only star, summarised one row per step.

    Steps: probe the required tables, then the roll-up, the drill-down for
    ``country``, the category slice and the top countries, then the sanity
    checks. Each row gives the step, its row count, the sum of its money
    column (null where it has none) and whether the step passed.
    """
    fact, days, products = tables.get("SalesFact"), tables.get("TimeDim"), tables.get("ProductDim")
    rows: list[tuple[str, int | None, float | None, bool]] = []
    for name in SALES_STAR_TABLES:
        df = tables.get(name)
        rows.append((f"table:{name}", None if df is None else df.count(), None, df is not None))

    def summarise(step: str, df: DataFrame | None, money: str) -> None:
        if df is None:
            rows.append((step, None, None, False))
            return
        r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(money).alias("s")).first()
        rows.append((step, int(r["n"]), None if r["s"] is None else float(r["s"]), int(r["n"]) > 0))

    ok = fact is not None and days is not None
    summarise("rollup", olap.sales_by_country_quarter(fact, days) if ok else None, "total_sales")
    summarise("drilldown", olap.country_monthly_sales(fact, days, country) if ok else None, "monthly_sales")
    summarise(
        "slice",
        olap.sales_by_category(fact, products) if fact is not None and products is not None else None,
        "total_sales",
    )
    summarise("top_countries", olap.top_countries(fact, top_n) if fact is not None else None, "total_sales")
    checks = sales_star_sanity_checks(spark, tables, country).collect()
    rows.append(("sanity_checks", len(checks), None, all(c["passed"] for c in checks)))
    return spark.createDataFrame(rows, "step string, rows bigint, total double, passed boolean")
