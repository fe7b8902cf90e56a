"""Exact copies found as documents arrive, with state on disk that is never dropped.

Three streams run one after the other; each resumes from its own checkpoint:

* ``digests``: every arriving document becomes a small row with the digest of
  its text and a locator, the file and row where the text can be read again.
* ``groups``: state keyed by digest, in RocksDB on the executors' disks, keeps
  for each text how many documents have it, which one stays, and the locator of
  the first that came. It has no watermark, so a copy is found however late it
  comes. Rows are combined before they are dealt out, so a text that a third of
  all documents share is a few rows by then.
* ``hits``: documents that share their digest are compared byte by byte with
  the text behind the locator. Those that differ after all are set aside with
  their text and grouped by it.

Texts are equal when they are the same apart from white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emporia.llm.common import pin, settings, small_side
from emporia.session import scratch_path
from emporia.sources.tables import table_path

ARRIVALS = "doc_id long, n_chars long, digest string, came timestamp, file string, row long"
LOCATOR = "struct<file:string,row:long>"
GROUPS = f"digest string, size long, keep struct<less:long,doc_id:long,at:{LOCATOR}>, held struct<came:timestamp,at:{LOCATOR}>"
DIFFERING = "digest string, file string, row long, text string"

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # one memory budget for all state partitions of an executor
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def without_gaps(text: Column) -> Column:
    """The text without white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


class ExactCopies:
    """Groups of equal texts among the documents that have arrived at ``documents``.

    ``documents`` is the path of a Parquet table (``doc_id``, ``text``; other
    columns are not read) that new files may join at any time. All that the
    streams keep lies under ``folder``. ``files_per_batch`` bounds how much one
    step takes; by default it is all that is new.
    """

    def __init__(
        self,
        spark: SparkSession,
        documents: str,
        folder: str,
        files_per_batch: int | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark, self.documents, self.folder = spark, documents, folder
        self.files_per_batch, self.digest = files_per_batch, digest

    def update(self) -> None:
        """Take in every file that is new since the last call."""
        with settings(self.spark, STATE_ON_DISK):
            self._run("digests", self._located(self._stream("doc_id long, text string", f"{self.documents}*")))
            arrivals = self._stream(ARRIVALS, f"{self.folder}/digests")
            self._run("groups", self._grouped(arrivals), self._log("groups"))
            self._run("hits", arrivals, self._compare)

    def _stream(self, schema: str, path: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def _run(self, name: str, stream: DataFrame, each: Callable[[DataFrame, int], None] | None = None) -> None:
        writer = stream.writeStream.option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
        if each is None:
            writer = writer.format("parquet").option("path", f"{self.folder}/{name}")
        else:
            writer = writer.outputMode("update").foreachBatch(each)
        writer.trigger(availableNow=True).start().awaitTermination()

    def _log(self, name: str) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, number: int) -> None:
            # a step that is repeated after a failure writes its own folder anew
            batch.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={number}")

        return write

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException:  # nothing has arrived yet
            return self.spark.createDataFrame([], schema)

    def _located(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
            self.digest(without_gaps(F.col("text"))).alias("digest"),
            F.current_timestamp().alias("came"),  # one time for all that arrive in a step
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )

    @staticmethod
    def _grouped(arrivals: DataFrame, *more: str) -> DataFrame:
        """Per digest the documents, the one that stays, and the first that came."""
        at = F.struct("file", "row")
        keep = F.struct((-F.col("n_chars")).alias("less"), "doc_id", at.alias("at"))
        held = F.struct("came", at.alias("at"))
        found = arrivals.groupBy("digest", *more)
        return found.agg(F.count(F.lit(1)).alias("size"), F.min(keep).alias("keep"), F.min(held).alias("held"))

    def groups(self) -> DataFrame:
        """The newest state of every digest."""
        newest = F.max_by(F.struct("size", "keep", "held"), "size").alias("x")
        return self._read("groups", GROUPS).groupBy("digest").agg(newest).select("digest", "x.*")

    def _compare(self, arrivals: DataFrame, number: int) -> None:
        """Log the arrivals whose text is not the one their digest stands for."""
        shared = small_side(pin(self.groups().where("size > 1").select("digest", F.col("held.at").alias("held"))))
        hits = pin(arrivals.join(shared, "digest").select("digest", "held", F.struct("file", "row").alias("at")))
        wanted = hits.select("digest", "at", (F.col("at") == F.col("held")).alias("first"))
        earlier = hits.select("digest", F.col("held").alias("at"), F.lit(True).alias("first"))
        wanted = pin(wanted.unionByName(earlier).distinct().select("digest", "at.*", "first"))
        texts = self.spark.read.schema("text string").parquet(self.documents)
        texts = texts.select("text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        found = texts.join(small_side(wanted), ["file", "row"])
        found = found.select("digest", "file", "row", "first", without_gaps(F.col("text")).alias("text"))
        first = found.where("first").select("digest", F.col("text").alias("held_text"))
        differing = found.where("not first").join(first, "digest").where("text != held_text")
        self._log("differing")(differing.select("digest", "file", "row", "text"), number)

    def copies(self) -> DataFrame:
        """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Of equal texts the one with the most characters stays, white space
        counted, then the one with the smallest id; of repeated rows the first.
        A null text counts as empty, and empty texts are equal. A table without
        rows gives none.
        """
        arrivals, groups = self._read("digests", ARRIVALS), self.groups()
        differing = pin(self._read("differing", DIFFERING).distinct())
        kept = F.col("keep.at") == F.struct("file", "row")
        result = ["doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"), kept.alias("kept"), "digest"]
        if differing.isEmpty():
            return arrivals.join(groups, "digest").select(*result)
        # digests that stand for several texts: group their documents by the text itself
        several = small_side(pin(differing.select("digest").distinct()))
        plain = arrivals.join(several, "digest", "left_anti").join(groups, "digest").select(*result)
        members = pin(arrivals.join(several, "digest").join(differing, ["digest", "file", "row"], "left"))
        own = self._grouped(members, "text").withColumnRenamed("digest", "d").withColumnRenamed("text", "t")
        apart = members.join(own, (F.col("digest") == F.col("d")) & F.col("text").eqNullSafe(F.col("t")))
        return plain.unionByName(apart.select(*result))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays, over the whole table."""
    found = ExactCopies(spark, table_path(tables_dir, "documents"), scratch_path(spark, "exact-copies"))
    found.update()
    return found.copies().withColumnRenamed("digest", "text_sha256")
