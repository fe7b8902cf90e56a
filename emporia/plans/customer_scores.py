"""Customers scored in fifths by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.joins import broadcast_if_small
from emporia.operators.keys import with_running_total


def fifths(rows: DataFrame, key: str, measures: dict[str, str]) -> DataFrame:
    """``key`` and a score from 1 to 5 per measure, by the share of rows with a strictly worse value.

    ``measures`` maps the name of a score to a column, or to ``-column`` where
    less is better. Equal values score equally. Only distinct values are put in
    order, those of all measures in one pass over range partitions.
    """
    signed = {
        score: (-F.col(column[1:]) if column.startswith("-") else F.col(column)).cast("decimal(38,4)")
        for score, column in measures.items()
    }
    pairs = F.array(*[F.struct(F.lit(score).alias("score"), value.alias("value")) for score, value in signed.items()])
    values = rows.select(key, F.explode(pairs).alias("x")).select(key, "x.*")
    counts = values.groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = with_running_total(counts, ["score", "value"], "n", "up_to")
    # every measure has a value for each row, so the measures before add as many rows each
    total = rows.count()
    before = F.create_map(*[F.lit(x) for i, score in enumerate(sorted(measures)) for x in (score, i * total)])
    worse = F.col("up_to") - F.col("n") - before[F.col("score")]
    # in whole numbers, as a rounded quotient could cross a border
    scored = ordered.select("score", "value", (F.call_function("div", 5 * worse, F.lit(max(total, 1))) + 1).cast("int").alias("fifth"))
    found = values.join(broadcast_if_small(scored), ["score", "value"])
    return found.groupBy(key).agg(*[F.max(F.when(F.col("score") == s, F.col("fifth"))).alias(s) for s in measures])


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer of the sales-only fact, each with its score."""
    day = F.to_date(F.col("DateKey").cast("string"), "yyyyMMdd")
    customers = fact.groupBy("CustomerKey").agg(
        F.max(day).alias("last_day"),
        F.countDistinct("InvoiceNo").alias("frequency"),
        F.sum("TotalSales").cast("decimal(38,4)").alias("monetary"),
    ).checkpoint(eager=True)
    newest = customers.agg(F.max("last_day")).first()[0]
    measured = customers.select("CustomerKey", F.datediff(F.lit(newest), "last_day").alias("recency_days"), "frequency", "monetary")
    scores = fifths(measured, "CustomerKey", {"r_score": "-recency_days", "f_score": "frequency", "m_score": "monetary"})
    return measured.join(scores, "CustomerKey")
