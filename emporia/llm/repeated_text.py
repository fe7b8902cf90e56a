"""Removing long passages that occur more than once anywhere in the corpus.

Sorting every suffix up to a fixed depth would put equal windows of that many
bytes next to each other. Here the suffixes are sorted digit by digit, the
most significant digit first, and a suffix leaves as soon as its group has one
member, so almost nothing is carried to full depth:

1. The first digit of a window is its lowest-hashed short stretch. Neighbouring
   windows share it, so a whole run of windows is one row, some 75 bytes apart.
   A window can only be repeated where this stretch is.
2. In a run, all windows are settled at once if the run as a whole occurs
   again. Runs that differ from the others of their group are cut finer: first
   into a few windows, where what these have in common is the next digit, and
   at last into single windows, whose digit is all their bytes.

Groups that are equal at full depth are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import BATCH, pin, read, settings, small_side
from emporia.llm.rolling_hash import StretchHashes

WINDOW = 200
GRAM = 50
# windows per part after each pass; the first pass takes whole runs
FINER = (12, 1)
# places within a buffer fit in the low bits of a hash
PLACE_BITS = 20
BUFFER = 1_000_000

PART = "core long, whole long, key long, at long, windows int, lead int, weight int"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def _frame(batch: pd.DataFrame, row: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    columns = {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()}
    return pd.DataFrame(columns | {"key": batch["key"].to_numpy()[row]})


def _buffers(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of a batch with their bytes laid end to end, up to ``BUFFER`` bytes, and the end of each."""
    lengths = batch["bytes"].map(len).to_numpy(dtype=np.int64)
    first, held = 0, 0
    for i, n in enumerate([*lengths.tolist(), BUFFER + 1]):
        if held + n > BUFFER and i > first:
            data = np.frombuffer(b"".join(batch["bytes"].iloc[first:i]), dtype=np.uint8)
            yield batch.iloc[first:i], data, np.cumsum(lengths[first:i])
            first, held = i, 0
        held += n


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of neighbouring windows that have the same lowest-hashed stretch of ``GRAM`` bytes."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    for rows, data, ends in (x for batch in batches for x in _buffers(batch)):
        if len(data) < WINDOW:
            continue
        hashes = StretchHashes(data)
        grams = hashes.windows(GRAM)
        # of equal stretches the last counts, so its place is part of the value
        placed = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
        owner = (low - (sliding_min(placed, WINDOW - GRAM + 1) & low)).astype(np.int64)
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(owner)]
        start = np.flatnonzero(np.arange(len(owner)) + WINDOW <= ends[row])
        if not len(start):
            continue
        row, owner = row[start], owner[start]
        first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(row) != 0)))
        last = start[np.append(first[1:], len(start)) - 1]
        start, row, owner = start[first], row[first], owner[first]
        begins = ends - np.diff(ends, prepend=0)
        yield _frame(
            rows, row, core=grams[owner], whole=hashes.of(start, last + WINDOW),
            at=rows["at"].to_numpy()[row] + start - begins[row], windows=last - start + 1, lead=owner - start,
            weight=np.ones(len(row), dtype=np.int32),
        )


def _parts(width: int):
    """Cut stretches into parts of up to ``width`` windows, in step with the stretch they were grouped by."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, ends in (x for batch in batches for x in _buffers(batch)):
            hashes = StretchHashes(data)
            lead, windows = (rows[c].to_numpy(dtype=np.int64) for c in ("lead", "windows"))
            least = (lead - windows + 1) // width
            count = lead // width - least + 1
            row = np.repeat(np.arange(len(rows)), count)
            block = least[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            # a window is told by how far before its lowest-hashed stretch it starts
            most = np.minimum(lead[row], block * width + width - 1)
            least = np.maximum((lead - windows + 1)[row], block * width)
            gram = (ends - np.diff(ends, prepend=0) + lead)[row]
            yield _frame(
                rows, row, core=hashes.of(gram - block * width, gram - (block + 1) * width + 1 + WINDOW),
                whole=hashes.of(gram - most, gram - least + WINDOW), at=rows["at"].to_numpy()[row] + lead[row] - most,
                windows=most - least + 1, lead=most, weight=rows["weight"].to_numpy()[row],
            )

    return parts


def _segments(texts: DataFrame) -> DataFrame:
    """``key``, ``at`` and ``bytes``: texts in overlapping segments, so that each window lies in one whole."""
    step = BUFFER - WINDOW
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("bytes") - 1, F.lit(0)), F.lit(step))
    cut = texts.where(F.octet_length("bytes") >= WINDOW).withColumn("at", F.explode(starts))
    piece = F.substring("bytes", F.col("at") + 1, F.lit(step + WINDOW - 1))
    return cut.select("key", F.col("at").cast("long").alias("at"), piece.alias("bytes"))


def _stretches(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """The bytes of ``parts``, read from the texts again."""
    place = F.struct("at", "windows", "lead", "weight")
    wanted = small_side(pin(parts.groupBy("key").agg(F.collect_list(place).alias("parts"))))
    found = texts.join(wanted, "key").withColumn("part", F.explode("parts"))
    piece = F.substring("bytes", F.col("part.at").cast("int") + 1, F.col("part.windows") + WINDOW - 1)
    return found.select("key", "part.*", piece.alias("bytes"))


def _sift(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the parts whose windows are all repeated, and those that need a finer look."""
    cores = pin(parts.groupBy("core").agg(F.sum("weight").alias("n")).where("n > 1").select("core"))
    alive = pin(parts.join(small_side(cores), "core"))
    place = F.struct("key", "at", "windows", "lead")
    kinds = pin(alive.groupBy("core", "whole").agg(F.sum("weight").alias("n"), F.min(place).alias("first")))
    again = kinds.where("n > 1").select("core", "whole")
    repeated = alive.join(small_side(again), ["core", "whole"]).select("key", "at", "windows")
    mixed = pin(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core"))
    # one example of each kind is compared further; one that occurs twice counts for two
    weight = F.least(F.col("n"), F.lit(2)).cast("int").alias("weight")
    return repeated, kinds.join(small_side(mixed), "core").select("first.*", weight)


def _merge(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans as one, in order: start, end, start, end ..."""

    def merged(pairs: np.ndarray) -> np.ndarray:
        pairs = np.stack(pairs)
        starts, ends = pairs[np.argsort(pairs[:, 0], kind="stable")].T
        reach = np.maximum.accumulate(ends)
        new = np.append(True, starts[1:] > reach[:-1])
        return np.column_stack([starts[new], reach[np.append(new[1:], True)]]).ravel()

    return spans.map(merged)


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart; rows that repeat both id and text share it, and their fate."""
    return F.xxhash64(doc_id, text)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key`` and ``removed`` (start, end, start, end ... in bytes) of texts with repeated passages."""
    texts = docs.select(text_key().alias("key"), F.col("text").cast("binary").alias("bytes"))
    repeated, open_parts = _sift(_segments(texts).mapInPandas(_runs, schema=PART))
    for width in FINER:
        finer = _stretches(texts, open_parts).mapInPandas(_parts(width), schema=PART)
        more, open_parts = _sift(finer)
        repeated = repeated.unionByName(more)
    span = F.array(F.col("at"), F.col("at") + F.col("windows") + (WINDOW - 1))
    merge = F.pandas_udf(_merge, "array<long>")
    return repeated.groupBy("key").agg(F.collect_list(span).alias("spans")).select("key", merge("spans").alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every text each byte within a ``WINDOW``-byte string that starts anywhere else too.

    Adds ``removed`` (start, end, start, end ... of the removed runs, in bytes)
    and ``kept`` (the remaining bytes, joined). All copies go, the first one
    included, and what repeats is judged on the texts as they came. A null text
    counts as empty.
    """
    with settings(docs.sparkSession, BATCH):
        spans = pin(repeated_spans(docs))
    spans = small_side(spans).withColumnRenamed("key", "__key")
    found = docs.join(spans, text_key() == F.col("__key"), "left").drop("__key")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    removed = F.coalesce("removed", F.array().cast("array<long>"))
    # what stays lies between an end and the next start
    edges = F.concat(F.array(F.lit(0).cast("long")), F.col("removed"), F.array(size))
    data = F.col("text").cast("binary")

    def gap(i: Column) -> Column:
        start = F.get(F.col("__edges"), 2 * i)
        return F.substring(data, (start + 1).cast("int"), (F.get(F.col("__edges"), 2 * i + 1) - start).cast("int")).cast("string")

    gaps = F.transform(F.sequence(F.lit(0), (F.size("removed") / 2).cast("int")), gap)
    kept = F.when(F.size("removed") == 0, data).otherwise(F.array_join(gaps, "").cast("binary"))
    return (
        found.withColumn("removed", removed)
        .withColumn("__edges", edges)
        .withColumn("kept", F.coalesce(kept, F.lit(b"")))
        .drop("__edges")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages.

    A character of which a passage took some bytes goes with it. Documents with
    nothing left are dropped, ``n_chars`` follows the text where there is one.
    """
    whole = docs.select(F.struct("*").alias("__doc"), "doc_id", "text")

    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda x: bytes(x).decode("utf-8", "ignore"))

    left = remove_repeats(whole)
    touched = F.size("removed") > 0
    text = F.when(touched, F.pandas_udf(decode, "string")(F.when(touched, F.col("kept")).otherwise(F.lit(b""))))
    left = left.withColumn("__text", F.coalesce(text, F.col("text")))
    new = {"text": F.col("__text"), "n_chars": F.length("__text").cast("long")}
    fields = [
        F.when(touched, new[c]).otherwise(F.col(f"__doc.{c}")).alias(c) if c in new else F.col(f"__doc.{c}")
        for c in docs.columns
    ]
    return left.where(~touched | (F.octet_length("kept") > 0)).select(*fields)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    edges = F.col("removed")
    total = F.aggregate(edges, F.lit(0).cast("long"), lambda acc, x: x - acc)
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total.alias("n_removed"),
        (F.size(edges) / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
