"""Storing a star as Parquet tables that are replaced as a whole.

Plain Parquet has no multi-table commit, so each load writes a new run
folder under the star's root and, only after every table is written, a small
commit marker. Readers take the newest run that has a marker; a load that
stops half-way leaves an unmarked folder that no reader sees, and a rerun
simply writes a fresh run. Old runs are kept; removing them is left to the
operator's retention policy.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emporia.session import shuffle_partitions

MARKER = "_committed"


def new_run_id() -> str:
    """A run id that sorts by time and cannot collide between runs."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_star(
    root: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    sort_within: dict[str, list[str]] | None = None,
    run_id: str | None = None,
) -> str:
    """Write ``tables`` under a new run folder of ``root`` and commit it; return the folder."""
    if not tables:
        raise ValueError("a star needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    folder = f"{root.rstrip('/')}/run-{run_id}"
    for name, df in tables.items():
        cols = (partition_by or {}).get(name) or []
        order = (sort_within or {}).get(name) or []
        out = df
        if cols:
            # Range partitions on (partition columns, sort columns) keep every task
            # the same size and each task's files inside one or two partition
            # folders; hashing on the partition column alone would send a whole
            # month to one task.
            parts = shuffle_partitions(spark)
            out = out.repartitionByRange(parts, *cols, *order)
        if cols or order:
            out = out.sortWithinPartitions(*cols, *order)
        writer = out.write.mode("errorifexists")
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{folder}/{name}")
    marker = spark.createDataFrame(
        [(run_id, json.dumps(sorted(tables)), datetime.now(timezone.utc).isoformat())],
        "run_id string, tables string, committed_at string",
    )
    marker.coalesce(1).write.mode("errorifexists").json(f"{folder}/{MARKER}")
    return folder


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run folder under ``root``, or None."""
    try:
        markers = spark.read.schema("run_id string, tables string, committed_at string").json(
            f"{root.rstrip('/')}/run-*/{MARKER}"
        )
        row = markers.agg(F.max("run_id").alias("run_id")).first()
    except AnalysisException:
        return None
    if row is None or row["run_id"] is None:
        return None
    return f"{root.rstrip('/')}/run-{row['run_id']}"


def read_star_table(spark: SparkSession, root: str, name: str, folder: str | None = None) -> DataFrame | None:
    """One table of a committed star, or None when it is absent.

    ``folder`` is the star's run folder, the newest one by default. Look it up
    once and pass it on to read several tables of the same star.
    """
    folder = folder or latest_run(spark, root)
    if folder is None:
        return None
    try:
        return spark.read.parquet(f"{folder}/{name}")
    except AnalysisException:
        return None


def first_committed_star(spark: SparkSession, roots: list[str]) -> str | None:
    """The first of several candidate star locations that holds a committed star."""
    for root in roots:
        if latest_run(spark, root) is not None:
            return root
    return None
