"""The sales-only star: cleaned sales of the trailing year, three dimensions and a fact.

Rules of this warehouse:
  * returns (negative quantities) and free or negative prices are dropped;
  * only the trailing 365 days are kept, anchored on a given day, or on the
    newest day when the data are more than 30 days older than the anchor;
  * anonymous lines count in the product and date dimensions but not in the
    fact, whose rows need a known customer.

Every builder takes and returns DataFrames; nothing is collected except the
window bounds (one row) and per-partition counts inside the key operator.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import date_key, iso_weekday, is_weekend, short_month_name
from emporia.functions.categories import ELECTRONICS_KEYWORDS, keyword_flag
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

DEFAULT_ANCHOR = datetime(2025, 8, 12)
STALE_AFTER = timedelta(days=30)
WINDOW_LENGTH = timedelta(days=365)

REJECT_MISSING = "missing_field"
REJECT_BAD_DATE = "bad_date"
REJECT_NEGATIVE_QUANTITY = "negative_quantity"
REJECT_NONPOSITIVE_PRICE = "nonpositive_price"
REJECT_AMOUNT = "amount_too_large"


def _ts_literal(value: datetime) -> Column:
    """A timestamp_ntz literal, independent of the session and driver time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed values and the reject reason of every raw line, parsed in parallel."""
    raw = spread(raw)
    return _parse_sales_lines(raw)


def _parse_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed values of every raw line plus ``reject_reason`` (null when kept).

    The reason is the first rule the line fails: a required field missing, a
    date not in the one accepted layout, a negative quantity, a price not
    above zero, an amount too large to hold. Unparseable quantities and prices count as 0.
    """
    required = ["invoice_no", "stock_code", "quantity", "unit_price", "invoice_date"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    ts = parse_timestamp_strict("invoice_date")
    qty = F.coalesce(parse_whole_number("quantity"), F.lit(0).cast("bigint"))
    price = F.coalesce(parse_money("unit_price"), F.lit(0).cast(MONEY))
    reason = (
        F.when(missing, F.lit(REJECT_MISSING))
        .when(F.col("invoice_ts").isNull(), F.lit(REJECT_BAD_DATE))
        .when(F.col("qty") < 0, F.lit(REJECT_NEGATIVE_QUANTITY))
        .when(F.col("price") <= 0, F.lit(REJECT_NONPOSITIVE_PRICE))
        .when(line_amount("qty", "price").isNull(), F.lit(REJECT_AMOUNT))
    )
    return (
        raw.withColumn("invoice_ts", ts)
        .withColumn("qty", qty)
        .withColumn("price", price)
        .withColumn("reject_reason", reason)
    )


def _clean_projection(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "line_no",
        strip_ws("invoice_no").alias("invoice_no"),
        strip_ws("stock_code").alias("stock_code"),
        strip_ws("description").alias("description"),
        F.col("qty").alias("quantity"),
        "invoice_ts",
        F.col("price").alias("unit_price"),
        F.coalesce(F.col("customer_id"), F.lit(-1).cast("bigint")).alias("customer_id"),
        strip_ws("country").alias("country"),
        line_amount("qty", "price").alias("total_sales"),
    )


def clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines of the sales-only warehouse, one per surviving raw line."""
    parsed = parse_sales_lines(raw)
    return _clean_projection(parsed.where(F.col("reject_reason").isNull()))


def rejected_sales_lines(raw: DataFrame, with_raw_fields: bool = False) -> DataFrame:
    """Raw lines the sales-only cleaning drops, each with its first failing rule."""
    parsed = parse_sales_lines(raw).where(F.col("reject_reason").isNotNull())
    cols = raw.columns if with_raw_fields else ["line_no"]
    return parsed.select(*cols, F.col("reject_reason").alias("reason"))


@dataclass(frozen=True)
class WindowBounds:
    """The trailing-year window: its bounds and how many lines it holds."""
    start: datetime | None
    end: datetime
    lines_in_window: int
    lines_total: int
    everything: bool  # True when the window was empty and all lines are kept


def window_bounds(cleaned: DataFrame, anchor: datetime = DEFAULT_ANCHOR) -> WindowBounds:
    """Find the trailing-year window of cleaned lines.

    If the newest line is more than 30 days before ``anchor`` the anchor moves
    to midnight of the newest line's day. The window is [anchor - 365 days,
    anchor], both ends included. An empty window keeps every line, starting at
    midnight of the oldest line's day.
    """
    stats = cleaned.agg(
        F.max("invoice_ts").alias("newest"),
        F.min("invoice_ts").alias("oldest"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    total = int(stats["n"])
    newest, oldest = stats["newest"], stats["oldest"]
    end = anchor
    if newest is not None and newest < anchor - STALE_AFTER:
        end = datetime(newest.year, newest.month, newest.day)
    start = end - WINDOW_LENGTH
    inside = (
        cleaned.where(F.col("invoice_ts").between(_ts_literal(start), _ts_literal(end))).count()
        if total
        else 0
    )
    if inside == 0:
        first_day = datetime(oldest.year, oldest.month, oldest.day) if oldest else None
        return WindowBounds(first_day, end, total, total, True)
    return WindowBounds(start, end, inside, total, False)


def apply_window(cleaned: DataFrame, bounds: WindowBounds) -> DataFrame:
    """Cleaned lines inside the window (all of them when the window was empty)."""
    if bounds.everything:
        return cleaned
    return cleaned.where(
        F.col("invoice_ts").between(_ts_literal(bounds.start), _ts_literal(bounds.end))
    )


def window_summary(spark: SparkSession, bounds: WindowBounds) -> DataFrame:
    """One row describing the window: start, end, lines inside, lines in total."""
    start = "NULL" if bounds.start is None else f"TIMESTAMP_NTZ '{bounds.start:%Y-%m-%d %H:%M:%S}'"
    return spark.sql(
        f"SELECT {start} AS window_start, "
        f"TIMESTAMP_NTZ '{bounds.end:%Y-%m-%d %H:%M:%S}' AS window_end, "
        f"CAST({bounds.lines_in_window} AS BIGINT) AS lines_in_window, "
        f"CAST({bounds.lines_total} AS BIGINT) AS lines_total"
    )


def pinned_clean_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines checkpointed to the shared folder, so the raw text is parsed once."""
    checkpoint_root(raw.sparkSession)
    return clean_sales_lines(raw).checkpoint(eager=True)


def trailing_year_lines(raw: DataFrame, anchor: datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Cleaned lines inside the window."""
    cleaned = pinned_clean_lines(raw)
    return apply_window(cleaned, window_bounds(cleaned, anchor))


def _line_totals(lines: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias(f"{prefix}_total_quantity"),
        F.sum("total_sales").cast(MONEY).alias(f"{prefix}_total_sales"),
        F.countDistinct("invoice_no").alias("__invoices"),
        F.min("invoice_ts").alias("__first"),
        F.max("invoice_ts").alias("__last"),
    )


def customer_dimension(window_lines: DataFrame) -> DataFrame:
    """CustomerDim: one row per known customer of the window, keyed by ascending id."""
    known = window_lines.where(F.col("customer_id") != -1)
    totals = _line_totals(known, ["customer_id"], "customer")
    country = dominant_value(known, ["customer_id"], "country", "Country")
    dim = totals.join(country, "customer_id", "left")
    keyed = with_dense_keys(dim, [F.col("customer_id").asc()], "CustomerKey")
    return keyed.select(
        "CustomerKey",
        F.col("customer_id").alias("CustomerIDOriginal"),
        "Country",
        "customer_total_quantity",
        "customer_total_sales",
        F.col("__invoices").alias("invoice_count"),
        F.col("__first").alias("first_purchase_date"),
        F.col("__last").alias("last_purchase_date"),
    )


def product_dimension(
    window_lines: DataFrame, keywords: tuple[str, ...] = ELECTRONICS_KEYWORDS
) -> DataFrame:
    """ProductDim: one row per (code, description) of the window, anonymous sales included."""
    totals = _line_totals(window_lines, ["stock_code", "description"], "product")
    keyed = with_dense_keys(
        totals,
        [F.col("stock_code").asc_nulls_last(), F.col("description").asc_nulls_last()],
        "ProductKey",
    )
    return keyed.select(
        "ProductKey",
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        keyword_flag(F.col("description"), keywords).alias("Category"),
        "product_total_quantity",
        "product_total_sales",
        F.col("__invoices").alias("distinct_invoices"),
        F.col("__first").alias("first_sale_date"),
        F.col("__last").alias("last_sale_date"),
    )


def time_dimension(window_lines: DataFrame) -> DataFrame:
    """TimeDim: one row per calendar day that has a window line."""
    days = window_lines.select(F.to_date("invoice_ts").alias("Date")).distinct()
    d = F.col("Date")
    return days.select(
        date_key(d).alias("DateKey"),
        d,
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        short_month_name(d).alias("MonthName"),
        F.dayofmonth(d).alias("Day"),
        iso_weekday(d).alias("DayOfWeek"),
        is_weekend(d).alias("IsWeekend"),
    )


def sales_fact(
    window_lines: DataFrame,
    customer_dim: DataFrame,
    product_dim: DataFrame,
    with_fact_id: bool = True,
    wide: bool = False,
) -> DataFrame:
    """SalesFact: window lines of known customers with their dimension keys.

    Customers are joined with ``dimension_join``, which keeps a customer
    holding a large share of the lines out of any single task when the
    dimension is too large to broadcast. Products match on code and
    description with nulls matching nulls; the date key is the line's day. Re-sent copies stay separate rows. FactID
    numbers rows by ascending line_no; reports that never read it can skip
    that global numbering with ``with_fact_id=False``. ``wide`` keeps the
    cleaned code and description on the fact.
    """
    known = window_lines.where(F.col("customer_id") != -1)
    customers = customer_dim.select("CustomerIDOriginal", "CustomerKey")
    products = broadcast_if_small(product_dim.select("StockCode", "Description", "ProductKey"))
    with_customer = dimension_join(known, customers, "customer_id", "CustomerIDOriginal")
    joined = with_customer.join(
        products,
        (with_customer["stock_code"] == products["StockCode"])
        & with_customer["description"].eqNullSafe(products["Description"]),
    )
    fact = joined.select(
        with_customer["line_no"],
        with_customer["invoice_no"].alias("InvoiceNo"),
        "ProductKey",
        "CustomerKey",
        date_key(F.to_date(with_customer["invoice_ts"])).alias("DateKey"),
        with_customer["quantity"].alias("Quantity"),
        with_customer["unit_price"].alias("UnitPrice"),
        with_customer["total_sales"].alias("TotalSales"),
        with_customer["country"].alias("Country"),
        *(
            [with_customer["stock_code"].alias("StockCode"), with_customer["description"].alias("Description")]
            if wide
            else []
        ),
    )
    extra = ["StockCode", "Description"] if wide else []
    cols = ["InvoiceNo", "ProductKey", "CustomerKey", "DateKey", "Quantity", "UnitPrice", "TotalSales", "Country", *extra]
    if not with_fact_id:
        return fact.select(F.lit(None).cast("bigint").alias("FactID"), *cols)
    keyed = with_dense_keys(fact, [F.col("line_no").asc()], "FactID")
    return keyed.select("FactID", *cols)


def report_fact(raw: DataFrame, anchor: datetime = DEFAULT_ANCHOR) -> tuple[DataFrame, DataFrame]:
    """The fact and the days of the window as reports read them, straight from an extract.

    Only the columns of reports are kept and pinned, and no dimension is built
    or numbered: each row has its own description in place of a product key.
    """
    checkpoint_root(raw.sparkSession)
    in_fact = (F.col("customer_id") != -1) & F.col("stock_code").isNotNull()
    cleaned = clean_sales_lines(raw).select(
        "invoice_ts", "country", "description", "total_sales", in_fact.alias("in_fact")
    )
    cleaned = cleaned.checkpoint(eager=True)
    lines = apply_window(cleaned, window_bounds(cleaned, anchor))
    fact = lines.where("in_fact").select(
        date_key(F.to_date("invoice_ts")).alias("DateKey"),
        F.col("country").alias("Country"),
        F.col("description").alias("Description"),
        F.col("total_sales").alias("TotalSales"),
    )
    return fact, time_dimension(lines)


@dataclass
class SalesStar:
    """The sales-only star's window lines, dimensions, fact and window bounds."""
    window_lines: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    time_dim: DataFrame
    fact: DataFrame
    bounds: WindowBounds


def build_sales_star(
    raw: DataFrame,
    anchor: datetime = DEFAULT_ANCHOR,
    with_fact_id: bool = True,
    wide_fact: bool = False,
    pin_window: bool = True,
) -> SalesStar:
    """Build the whole sales-only star from a raw extract.

    With ``pin_window`` the cleaned lines are checkpointed once, since the
    window bounds, every dimension and the fact read them; the raw text is
    then parsed a single time.
    """
    cleaned = pinned_clean_lines(raw) if pin_window else clean_sales_lines(raw)
    bounds = window_bounds(cleaned, anchor)
    lines = apply_window(cleaned, bounds)
    customers = customer_dimension(lines)
    products = product_dimension(lines)
    days = time_dimension(lines)
    fact = sales_fact(lines, customers, products, with_fact_id=with_fact_id, wide=wide_fact)
    return SalesStar(lines, customers, products, days, fact, bounds)
