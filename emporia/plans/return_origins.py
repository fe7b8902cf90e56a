"""Which sale a returned line most likely undoes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.asof import with_latest
from emporia.operators.joins import broadcast_if_small

KEYS = ["customer_id", "stock_code"]


def return_origins(lines: DataFrame) -> DataFrame:
    """One row per returned line with the customer's latest earlier sale of the product.

    ``lines`` are cleaned lines of the returns-aware warehouse. Re-sent copies
    of a line count once. A sale at the return's own time counts as earlier; of
    several at one time, the one with the highest line number is taken.
    Anonymous returns, returns without a time and returns without such a sale
    have no origin.
    """
    price = F.col("unit_price")
    returns = lines.where("is_return = 1").dropDuplicates(["line_no"]).select("line_no", *KEYS, "invoice_ts", "unit_price")
    returns = returns.checkpoint(eager=True)
    traced = F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    sale = F.struct("line_no", F.col("invoice_ts").alias("sold"), price.alias("paid"))
    # only products that the customer has returned can matter
    returned = broadcast_if_small(returns.where(traced).select(*KEYS).distinct())
    sales = lines.where("quantity > 0 and invoice_ts is not null").join(returned, KEYS, "left_semi")
    events = sales.select(*KEYS, "invoice_ts", F.lit(0).alias("kind"), "line_no", "unit_price", sale.alias("sale"))
    asked = returns.where(traced).select(
        *KEYS, "invoice_ts", F.lit(1).alias("kind"), "line_no", "unit_price", F.lit(None).cast(events.schema["sale"].dataType).alias("sale")
    )
    found = with_latest(events.unionByName(asked), KEYS, ["invoice_ts", "kind", "line_no"], "sale", "origin").where("kind = 1")
    untraced = returns.where(~traced).withColumn("origin", F.lit(None).cast(events.schema["sale"].dataType))
    columns = ["line_no", *KEYS, "invoice_ts", "unit_price", "origin"]
    return found.select(*columns).unionByName(untraced.select(*columns)).select(
        F.col("line_no").alias("return_line_no"),
        *KEYS,
        F.col("origin.line_no").alias("sale_line_no"),
        F.datediff("invoice_ts", "origin.sold").alias("days_to_return"),
        (price - F.col("origin.paid")).cast("decimal(18,4)").alias("price_difference"),
    )
