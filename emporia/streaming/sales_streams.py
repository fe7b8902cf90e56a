"""Sales reports kept up to date from a stream of raw invoice lines.

Pattern shared by the running totals:
  * the extract folder is read as a file stream with a declared schema;
  * each line is cleaned with the returns-aware rules; lines that fail are
    written to a quarantine folder by a second query on the same source;
  * a stateful streaming aggregation keeps the totals per key (the state
    store lives in the query's checkpoint), emitting changed keys in
    ``update`` mode;
  * ``foreachBatch`` writes each micro-batch's changed keys to its own
    ``batch=N`` folder with overwrite, so replaying a batch after a failure
    rewrites the same folder and nothing is counted twice;
  * the report reads the changelog and keeps the newest row per key.

No watermark is set on these totals because late lines must still reach
their own day or quarter however late they arrive; their state grows with the
number of keys. The hourly report uses an explicit event-time watermark
instead and sets late lines aside.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emporia.functions.categories import first_keyword_category
from emporia.functions.money import rounded_total
from emporia.plans import star_b
from emporia.plans.olap import return_rate
from emporia.sources.tables import RAW_EXTRACT_SCHEMA


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoints."""

    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_extract_stream(
    spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw extract files arriving in ``source_dir``, read in arrival order.

    ``file_pattern`` may match files, or folders of part files as Spark writes
    them; all parts of a matching folder are read.

    By default each micro-batch takes every file that has arrived;
    ``files_per_batch`` caps that to bound the size of a batch.
    """
    reader = spark.readStream.schema(RAW_EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_pattern}")


def _changelog_writer(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def start_quarantine(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append lines that fail the returns-aware cleaning to the quarantine folder."""
    rejected = star_b.parse_returns_lines(raw_stream).where(F.col("quarantine_reason").isNotNull())
    out = rejected.select(*RAW_EXTRACT_SCHEMA.fieldNames(), F.col("quarantine_reason").alias("reason"))
    writer = out.writeStream.format("parquet").option("path", paths.quarantine).option(
        "checkpointLocation", paths.checkpoint("quarantine")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_running_totals(
    raw_stream: DataFrame,
    keys: Sequence[Column],
    aggregates: Sequence[Column],
    paths: StreamPaths,
    available_now: bool = True,
    name: str = "totals",
):
    """Stateful totals per key over cleaned lines, written as an idempotent changelog."""
    lines = star_b.clean_returns_lines(raw_stream)
    totals = lines.groupBy(*keys).agg(*aggregates)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(paths.changes))
        .option("checkpointLocation", paths.checkpoint(name))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_totals(spark: SparkSession, paths: StreamPaths, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest emitted row per key from the changelog (empty, with ``schema``, before any batch)."""
    try:
        changes = spark.read.parquet(paths.changes)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return changes.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", "batch")


def run_to_completion(*queries) -> None:
    """Wait for each started query to finish reading what has arrived."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- the reports


def net_sales_by_country_quarter_stream(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Net amount and line count per (country, year, quarter); rows without either are reported out."""
    keys = [F.col("country"), F.year("invoice_ts").alias("year"), F.quarter("invoice_ts").alias("quarter")]
    aggs = [F.sum("sales_amount").alias("net_amount"), F.count(F.lit(1)).alias("lines")]
    return start_running_totals(raw_stream, keys, aggs, paths, available_now, name="country-quarter")


def net_sales_by_country_quarter_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current net sales and line counts per country and quarter."""
    totals = current_totals(
        spark, paths, ["country", "year", "quarter"],
        "country string, year int, quarter int, net_amount decimal(28,4), lines bigint",
    )
    return totals.where(F.col("country").isNotNull() & F.col("year").isNotNull()).select(
        "country",
        "year",
        "quarter",
        F.round("net_amount", 2).cast("double").alias("net_sales"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def return_rate_by_category_stream(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Running units returned and sold per category of each line's own description."""
    q = F.col("quantity")
    keys = [first_keyword_category(F.col("description")).alias("category")]
    aggs = [
        F.sum(F.when(F.col("is_return") == 1, -q)).alias("returned"),
        F.sum(F.when(F.col("is_return") == 0, q)).alias("sold"),
    ]
    return start_running_totals(raw_stream, keys, aggs, paths, available_now, name="category")


def return_rate_by_category_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current units returned, units sold and return rate per category."""
    totals = current_totals(spark, paths, ["category"], "category string, returned bigint, sold bigint")
    returned = F.coalesce(F.col("returned"), F.lit(0)).cast("bigint")
    sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return totals.select(
        "category",
        returned.alias("units_returned"),
        sold.alias("units_sold"),
        return_rate(returned, sold).alias("return_rate"),
    )


def daily_sales_stream(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Totals per (day, invoice); the daily report adds them up and counts invoices."""
    keys = [F.to_date("invoice_ts").alias("sales_date"), F.col("invoice_no")]
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("net_amount"),
        F.count_if(F.col("is_return") == 1).alias("returns"),
    ]
    return start_running_totals(raw_stream, keys, aggs, paths, available_now, name="daily")


def daily_sales_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current daily lines, invoices, units, net sales and returns."""
    totals = current_totals(
        spark, paths, ["sales_date", "invoice_no"],
        "sales_date date, invoice_no string, lines bigint, units bigint, net_amount decimal(28,4), returns bigint",
    )
    return (
        totals.where(F.col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("units").cast("bigint").alias("units"),
            rounded_total(F.col("net_amount")).alias("net_sales"),
            F.sum("returns").cast("bigint").alias("returns"),
        )
    )


# ------------------------------------------------------- hourly, watermarked


def start_hourly_watermarked(
    raw_stream: DataFrame, paths: StreamPaths, delay: str = "2 hours", available_now: bool = True
):
    """Hourly windows of net sales closed by an event-time watermark.

    Each micro-batch compares its lines with the watermark in force when it
    started: the newest event time of all earlier batches minus ``delay``
    (the rule Spark's own watermark follows). Lines older than that are
    written to the late folder; the others add to per-batch hourly partials.
    Every batch also records its newest event time, so the watermark survives
    restarts; all writes are keyed by batch id and therefore idempotent.
    """
    spark = raw_stream.sparkSession
    delay_expr = F.expr(f"INTERVAL {delay}")
    marks_path = f"{paths.root}/marks"

    def process(batch: DataFrame, batch_id: int) -> None:
        try:
            marks = spark.read.parquet(marks_path).where(F.col("batch") < batch_id)
            newest = marks.agg(F.max("newest")).first()[0]
        except AnalysisException:
            newest = None
        star_b.quarantined_returns_lines(batch).write.mode("overwrite").parquet(
            f"{paths.quarantine}/batch={batch_id}"
        )
        lines = star_b.clean_returns_lines(batch).where(F.col("invoice_ts").isNotNull()).persist()
        if newest is None:
            on_time, late = lines, lines.limit(0)
        else:
            wm = F.lit(newest.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") - delay_expr
            on_time, late = lines.where(F.col("invoice_ts") >= wm), lines.where(F.col("invoice_ts") < wm)
        late.write.mode("overwrite").parquet(f"{paths.late}/batch={batch_id}")
        hourly = on_time.groupBy(F.window("invoice_ts", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("net_amount")
        )
        hourly.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "net_amount"
        ).write.mode("overwrite").parquet(f"{paths.changes}/batch={batch_id}")
        lines.agg(F.max("invoice_ts").alias("newest")).write.mode("overwrite").parquet(
            f"{marks_path}/batch={batch_id}"
        )
        lines.unpersist()

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint("hourly"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_sales_report(spark: SparkSession, paths: StreamPaths, delay: str = "2 hours") -> DataFrame:
    """Closed hourly windows: those ending at or before the final watermark."""
    try:
        partials = spark.read.parquet(paths.changes)
        newest = spark.read.parquet(f"{paths.root}/marks").agg(F.max("newest")).first()[0]
    except AnalysisException:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, lines bigint, net_sales double"
        )
    windows = partials.groupBy("window_start", "window_end").agg(
        F.sum("lines").cast("bigint").alias("lines"), rounded_total(F.col("net_amount")).alias("net_sales")
    )
    if newest is None:
        return windows.limit(0)
    wm = F.lit(newest.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
    return windows.where(F.col("window_end") <= wm)
