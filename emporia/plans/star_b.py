"""The returns-aware star: every line over all dates, four dimensions and a fact.

Rules of this warehouse:
  * returns and free or negative prices are kept; a line is flagged as a
    return when its quantity is negative, and carries signed and absolute
    amounts;
  * lines whose quantity, price or date text cannot be parsed are quarantined
    (set aside with a reason), never silently changed;
  * anonymous lines belong to the customer with key 0;
  * products are keyed in first-seen order, and a code with several
    descriptions points all its facts at the highest of its keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import date_key, full_month_name, iso_weekday, is_weekend
from emporia.functions.categories import PRODUCT_FAMILY_KEYWORDS, first_keyword_category
from emporia.functions.text import (
    MONEY,
    line_amount,
    parse_money,
    parse_timestamp_strict,
    parse_whole_number,
    strip_ws,
)
from emporia.operators.grouping import dominant_value
from emporia.operators.joins import broadcast_if_small, dimension_join
from emporia.operators.keys import with_dense_keys
from emporia.session import checkpoint_root, spread

QUARANTINE_QUANTITY = "bad_quantity"
QUARANTINE_PRICE = "bad_price"
QUARANTINE_DATE = "bad_date"
QUARANTINE_AMOUNT = "amount_too_large"


def parse_returns_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with a key, typed values and ``quarantine_reason`` (null when clean).

    Lines without an invoice number or stock code are dropped first. A text
    value that is present but does not parse sends the line to quarantine;
    a missing value simply stays missing.
    """
    keyed = spread(raw).where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    qty = parse_whole_number("quantity")
    price = parse_money("unit_price")
    ts = parse_timestamp_strict("invoice_date")
    reason = (
        F.when(F.col("quantity").isNotNull() & F.col("qty").isNull(), F.lit(QUARANTINE_QUANTITY))
        .when(F.col("unit_price").isNotNull() & F.col("price").isNull(), F.lit(QUARANTINE_PRICE))
        .when(F.col("invoice_date").isNotNull() & F.col("invoice_ts").isNull(), F.lit(QUARANTINE_DATE))
        .when((F.col("qty") + F.col("price")).isNotNull() & line_amount("qty", "price").isNull(), F.lit(QUARANTINE_AMOUNT))
    )
    return (
        keyed.withColumn("qty", qty)
        .withColumn("price", price)
        .withColumn("invoice_ts", ts)
        .withColumn("quarantine_reason", reason)
    )


def _returns_projection(parsed: DataFrame) -> DataFrame:
    amount = line_amount("qty", "price")
    return parsed.select(
        "line_no",
        strip_ws("invoice_no").alias("invoice_no"),
        strip_ws("stock_code").alias("stock_code"),
        F.coalesce(strip_ws("description"), F.lit("Unknown")).alias("description"),
        F.col("qty").alias("quantity"),
        "invoice_ts",
        F.col("price").alias("unit_price"),
        "customer_id",
        strip_ws("country").alias("country"),
        F.when(F.col("qty") < 0, 1).otherwise(0).cast("int").alias("is_return"),
        amount.alias("sales_amount"),
        F.abs(amount).cast(MONEY).alias("sales_amount_abs"),
    )


def clean_returns_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines of the returns-aware warehouse, re-sent copies included."""
    parsed = parse_returns_lines(raw)
    return _returns_projection(parsed.where(F.col("quarantine_reason").isNull()))


def quarantined_returns_lines(raw: DataFrame) -> DataFrame:
    """The raw lines set aside by the returns-aware cleaning, with their reason."""
    parsed = parse_returns_lines(raw).where(F.col("quarantine_reason").isNotNull())
    return parsed.select(*raw.columns, F.col("quarantine_reason").alias("reason"))


def date_dimension(lines: DataFrame) -> DataFrame:
    """DimDate: every day from the first to the last invoice day, days without sales too.

    The day range is generated from one aggregate row, so its size follows the
    time span, not the number of lines.
    """
    span = lines.where(F.col("invoice_ts").isNotNull()).agg(
        F.min(F.to_date("invoice_ts")).alias("lo"), F.max(F.to_date("invoice_ts")).alias("hi")
    )
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        full_month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("week_of_year"),
        iso_weekday(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def geography_dimension(lines: DataFrame) -> DataFrame:
    """DimGeography: distinct countries keyed in code-point order; region left empty."""
    countries = lines.where(F.col("country").isNotNull()).select("country").distinct()
    keyed = with_dense_keys(countries, [F.col("country").asc()], "geography_key")
    return keyed.select("geography_key", "country", F.lit(None).cast("string").alias("region"))


def customer_dimension(lines: DataFrame, geography_dim: DataFrame) -> DataFrame:
    """DimCustomer: known customers keyed by ascending id, plus the anonymous key 0.

    A customer's geography is that of the country on most of its lines
    (returns included, ties to the smallest country).
    """
    known = lines.where(F.col("customer_id").isNotNull())
    ids = known.select("customer_id").distinct()
    usual = dominant_value(known, ["customer_id"], "country", "country")
    places = broadcast_if_small(geography_dim.select("country", "geography_key"))
    with_geo = ids.join(usual, "customer_id", "left").join(places, "country", "left")
    keyed = with_dense_keys(with_geo, [F.col("customer_id").asc()], "customer_key")
    customers = keyed.select(
        "customer_key",
        "customer_id",
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("int").alias("birth_year"),
        "geography_key",
        F.lit(None).cast("int").alias("customer_since_date_key"),
        F.lit("Retail").alias("segment"),
    )
    anonymous = lines.sparkSession.createDataFrame(
        [(0, None, "Anonymous", None, None, None, None, "Retail")], customers.schema
    )
    return customers.unionByName(anonymous)


def product_dimension(
    lines: DataFrame, rules: tuple[tuple[str, str], ...] = PRODUCT_FAMILY_KEYWORDS
) -> DataFrame:
    """DimProduct: one row per (code, description), keyed by the first line it appears on."""
    pairs = lines.groupBy("stock_code", "description").agg(F.min("line_no").alias("__first_line"))
    keyed = with_dense_keys(pairs, [F.col("__first_line").asc()], "product_key")
    return keyed.select(
        "product_key",
        "stock_code",
        "description",
        first_keyword_category(F.col("description"), rules).alias("category"),
        F.lit(None).cast("string").alias("subcategory"),
        F.lit("each").alias("unit_of_measure"),
        F.lit(None).cast("int").alias("first_sale_date_key"),
        F.lit(1).cast("int").alias("is_active"),
    )


def _ts_now_literal(load_ts: datetime) -> Column:
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def sales_fact(
    lines: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    geography_dim: DataFrame,
    load_ts: datetime | None = None,
    with_fact_key: bool = True,
    key_start: int = 1,
) -> DataFrame:
    """FactSales: every cleaned line with a date and a country, with all four keys.

    The product key is the highest key among the rows of the line's code,
    whatever its description; anonymous lines get customer key 0. All rows
    carry one load time, fixed when the plan is built.
    """
    load_ts = load_ts or datetime.now()
    latest_product = broadcast_if_small(
        product_dim.groupBy("stock_code").agg(F.max("product_key").alias("product_key"))
    )
    customers = customer_dim.where(F.col("customer_key") != 0).select(
        F.col("customer_id").alias("__customer"), "customer_key"
    )
    places = broadcast_if_small(geography_dim.select("country", "geography_key"))
    rows = lines.where(F.col("invoice_ts").isNotNull() & F.col("country").isNotNull())
    with_product = rows.join(latest_product, "stock_code").join(places, "country")
    joined = dimension_join(with_product, customers, "customer_id", "__customer", "left").drop("__customer")
    fact = joined.select(
        "line_no",
        date_key(F.to_date("invoice_ts")).alias("date_key"),
        "product_key",
        F.coalesce(F.col("customer_key"), F.lit(0).cast("bigint")).alias("customer_key"),
        "geography_key",
        "invoice_no",
        "quantity",
        "unit_price",
        "sales_amount",
        "sales_amount_abs",
        "is_return",
        _ts_now_literal(load_ts).alias("load_timestamp"),
    )
    cols = [c for c in fact.columns if c != "line_no"]
    if not with_fact_key:
        return fact.select(F.lit(None).cast("bigint").alias("fact_sales_key"), *cols)
    keyed = with_dense_keys(fact, [F.col("line_no").asc()], "fact_sales_key", start=key_start)
    return keyed.select("fact_sales_key", *cols)


@dataclass
class ReturnsStar:
    """The returns-aware star's cleaned lines, dimensions and fact."""
    lines: DataFrame
    date_dim: DataFrame
    geography_dim: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    fact: DataFrame


def build_returns_star(
    raw: DataFrame,
    load_ts: datetime | None = None,
    with_fact_key: bool = True,
    pin_lines: bool = True,
) -> ReturnsStar:
    """Build the whole returns-aware star from a raw extract."""
    lines = clean_returns_lines(raw)
    if pin_lines:
        checkpoint_root(raw.sparkSession)
        lines = lines.checkpoint(eager=True)
    dates = date_dimension(lines)
    geography = geography_dimension(lines)
    customers = customer_dimension(lines, geography)
    products = product_dimension(lines)
    fact = sales_fact(lines, products, customers, geography, load_ts, with_fact_key)
    return ReturnsStar(lines, dates, geography, customers, products, fact)


def fact_quality_counts(fact: DataFrame) -> DataFrame:
    """Rows of the fact that break its own rules, counted in one scan.

    amount_consistency: sales_amount differs from quantity * unit_price (nulls
    never count); null_fks: any of the four keys missing; return_flag: the
    flag contradicts the sign of the quantity (zero or null never counts).
    """
    q = F.col("quantity")
    product = (q * F.col("unit_price")).cast(MONEY)
    keys = ["date_key", "product_key", "customer_key", "geography_key"]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flag = F.col("is_return")
    return fact.agg(
        F.count_if(F.col("sales_amount") != product).alias("amount_consistency"),
        F.count_if(any_null).alias("null_fks"),
        F.count_if(((q < 0) & (flag == 0)) | ((q > 0) & (flag == 1))).alias("return_flag"),
    )


def approx_distinct_by_country(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers and invoices per country, with exact line counts.

    HyperLogLog++ sketches merge across partitions, so the cost is one
    partially aggregated shuffle whatever the data size.
    """
    return (
        lines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.approx_count_distinct("customer_id", relative_error).alias("customers"),
            F.approx_count_distinct("invoice_no", relative_error).alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
