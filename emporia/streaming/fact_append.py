"""Append arriving lines to the returns-aware fact, growing its dimensions.

Each micro-batch of raw lines is cleaned with the returns-aware rules; lines
that fail go to quarantine. Countries, customers and products not seen in
earlier batches get new keys after the current largest key (countries and
customers in ascending order, products in first-seen line order), every day
of the batch's date range that is missing is added to the calendar, and the
batch's dated lines with a country are appended to the fact with keys
continuing after the largest fact key.

Every table is a folder of ``batch=N`` parts. A batch reads only the parts of
earlier batches and overwrites its own, so replaying a batch after a failure
reproduces exactly the same rows and keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emporia.functions.categories import first_keyword_category
from emporia.operators.grouping import dominant_value
from emporia.operators.keys import with_dense_keys
from emporia.plans import star_b
from emporia.streaming.sales_streams import StreamPaths

TABLES = ("DimDate", "DimGeography", "DimCustomer", "DimProduct", "FactSales")
DATE_SCHEMA = (
    "date_key int, full_date date, day int, month int, month_name string, quarter int, year int, "
    "week_of_year int, day_of_week int, is_weekend int"
)


def _earlier(spark: SparkSession, paths: StreamPaths, name: str, batch_id: int, schema: str) -> DataFrame:
    try:
        parts = spark.read.parquet(f"{paths.root}/{name}")
        return parts.where(F.col("batch") < batch_id).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def _write(df: DataFrame, paths: StreamPaths, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{paths.root}/{name}/batch={batch_id}")


def append_batch(raw_batch: DataFrame, batch_id: int, paths: StreamPaths, load_ts: datetime | None = None) -> None:
    """Apply one micro-batch: quarantine, grow the dimensions, append the fact."""
    spark = raw_batch.sparkSession
    load_ts = load_ts or datetime.now()
    _write(star_b.quarantined_returns_lines(raw_batch), paths, "quarantine", batch_id)
    lines = star_b.clean_returns_lines(raw_batch).checkpoint(eager=True)

    dates = _earlier(spark, paths, "DimDate", batch_id, DATE_SCHEMA)
    geo = _earlier(spark, paths, "DimGeography", batch_id, "geography_key bigint, country string, region string")
    customers = _earlier(
        spark, paths, "DimCustomer", batch_id,
        "customer_key bigint, customer_id bigint, customer_name string, gender string, birth_year int, "
        "geography_key bigint, customer_since_date_key int, segment string",
    )
    products = _earlier(
        spark, paths, "DimProduct", batch_id,
        "product_key bigint, stock_code string, description string, category string, subcategory string, "
        "unit_of_measure string, first_sale_date_key int, is_active int",
    )

    # calendar: every day of the combined range not yet present
    new_days = star_b.date_dimension(
        lines.select("invoice_ts").unionByName(
            dates.select(F.col("full_date").cast("timestamp_ntz").alias("invoice_ts"))
        )
    ).join(dates.select("date_key"), "date_key", "left_anti")
    _write(new_days, paths, "DimDate", batch_id)

    # countries
    seen = lines.where(F.col("country").isNotNull()).select("country").distinct()
    fresh = seen.join(geo.select("country"), "country", "left_anti")
    new_geo = with_dense_keys(fresh, [F.col("country").asc()], "geography_key", start=_max_key(geo, "geography_key") + 1)
    new_geo = new_geo.select("geography_key", "country", F.lit(None).cast("string").alias("region"))
    _write(new_geo, paths, "DimGeography", batch_id)
    all_geo = geo.unionByName(new_geo)

    # customers (the anonymous member 0 is created with the first batch)
    known = lines.where(F.col("customer_id").isNotNull())
    ids = known.select("customer_id").distinct().join(
        customers.where(F.col("customer_key") != 0).select("customer_id"), "customer_id", "left_anti"
    )
    usual = dominant_value(known, ["customer_id"], "country", "country")
    with_geo = ids.join(usual, "customer_id", "left").join(all_geo.select("country", "geography_key"), "country", "left")
    start = max(_max_key(customers, "customer_key"), 0) + 1
    keyed = with_dense_keys(with_geo, [F.col("customer_id").asc()], "customer_key", start=start)
    new_customers = keyed.select(
        "customer_key",
        "customer_id",
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("int").alias("birth_year"),
        "geography_key",
        F.lit(None).cast("int").alias("customer_since_date_key"),
        F.lit("Retail").alias("segment"),
    )
    if customers.where(F.col("customer_key") == 0).isEmpty():
        anonymous = spark.createDataFrame([(0, None, "Anonymous", None, None, None, None, "Retail")], new_customers.schema)
        new_customers = new_customers.unionByName(anonymous)
    _write(new_customers, paths, "DimCustomer", batch_id)
    all_customers = customers.unionByName(new_customers)

    # products
    pairs = lines.groupBy("stock_code", "description").agg(F.min("line_no").alias("__first_line"))
    fresh_pairs = pairs.join(
        products.select("stock_code", "description"), ["stock_code", "description"], "left_anti"
    )
    keyed = with_dense_keys(
        fresh_pairs, [F.col("__first_line").asc()], "product_key", start=_max_key(products, "product_key") + 1
    )
    new_products = keyed.select(
        "product_key",
        "stock_code",
        "description",
        first_keyword_category(F.col("description")).alias("category"),
        F.lit(None).cast("string").alias("subcategory"),
        F.lit("each").alias("unit_of_measure"),
        F.lit(None).cast("int").alias("first_sale_date_key"),
        F.lit(1).cast("int").alias("is_active"),
    )
    _write(new_products, paths, "DimProduct", batch_id)
    all_products = products.unionByName(new_products)

    # fact rows of this batch
    earlier_fact = _earlier(spark, paths, "FactSales", batch_id, "fact_sales_key bigint")
    start = _max_key(earlier_fact, "fact_sales_key") + 1
    fact = star_b.sales_fact(lines, all_products, all_customers, all_geo, load_ts, key_start=start)
    _write(fact, paths, "FactSales", batch_id)
    lines.unpersist()


def start_fact_append(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the continuous append; one ``append_batch`` per micro-batch."""
    writer = raw_stream.writeStream.foreachBatch(lambda df, bid: append_batch(df, bid, paths)).option(
        "checkpointLocation", paths.checkpoint("fact-append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_appended(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame | None:
    """All appended parts of one table, or None before the first batch."""
    try:
        return spark.read.parquet(f"{paths.root}/{name}").drop("batch")
    except AnalysisException:
        return None
