"""WARC archives in Zstandard form: one frame per record, the dictionary in a leading skippable frame.

Both ways run through Spark's own file sources, so archives can live in any
store that Spark can reach, and a task that is lost while writing leaves no
half archive behind. Records are written as lines of a text file whose line
separator is an empty skippable frame: every Zstandard reader steps over it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import pin, read, small_side
from emporia.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 16_384
# records, and bytes of each, that an archive's dictionary is trained on
SAMPLE_ROWS, SAMPLE_BYTES = 200, 4_096
CHUNK = 1 << 16

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{refers_to}>",
        "WARC-Profile": None
        if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for one archive, or none where the samples are too few or too much alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _frames(date: str):
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        dictionary = _train([x[:SAMPLE_BYTES] for x in first["payload"].iloc[:SAMPLE_ROWS]])
        if dictionary:
            body = dictionary.as_bytes()
            yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(body)) + body]})
        press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for batch in chain([first], batches):
            fields = zip(batch["record_id"], batch["uri"], batch["payload"], batch["refers_to"])
            yield pd.DataFrame({"frame": [press.compress(_build(*record, date)) for record in fields]})

    return frames


def write_archives(records: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``record_id``, ``uri``, ``payload`` (binary) and ``refers_to`` as archives, one per partition.

    A record with a ``refers_to`` becomes a revisit without its payload. A null
    payload counts as empty.
    """
    fields = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    frames = fields.mapInPandas(_frames(date), schema="frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame, decoded one at a time with the archive's dictionary."""
    data, at = memoryview(archive), 0
    unpack = zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"archive ends within a frame, at byte {at}")
        magic, length = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                body = bytes(data[8 : 8 + length])
                if body[:4] == zstandard.FRAME_HEADER:  # the dictionary itself may be compressed
                    body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body))
            at += 8 + length
            continue
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("archive ends within a frame")
            piece = data[at : at + CHUNK]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``error`` says what is wrong with one that breaks the format."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = dict.fromkeys(x.split()[0] for x in RECORD.split(", "))
    if not found or not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return fields | {"error": "no WARC header"}
    warc = _headers(head)
    fields |= {
        "record_id": warc.get("warc-record-id", "").strip("<>") or None,
        "record_type": warc.get("warc-type"),
        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": warc.get("warc-target-uri"),
        "date": warc.get("warc-date"),
        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [x for x in ("record_id", "record_type", "date") if not fields[x]]
    if missing or not warc.get("content-length", "").isdigit():
        return fields | {"error": f"missing or bad header: {', '.join(missing) or 'content-length'}"}
    if len(rest) != int(warc["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return fields | {"error": f"{len(rest) - 4} bytes in the block, {warc['content-length']} declared"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = _headers(http).get("content-length", "")
    fields["payload_bytes"] = int(declared) if declared.isdigit() else len(payload)
    if fields["record_type"] == "revisit":
        return fields
    if fields["payload_bytes"] != len(payload):
        return fields | {"error": f"{len(payload)} bytes of payload, {declared} declared"}
    if fields["payload_digest"] not in (None, digest(payload)):
        return fields | {"error": "payload does not match its digest"}
    return fields | {"payload": payload}


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["content"]:
            rows, held = [], 0
            for record in read_frames(archive):
                rows.append(parse_record(record))
                held += len(record)
                if held > 8 << 20:
                    yield pd.DataFrame(rows)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of every archive under ``path``.

    Headers, lengths and digests are checked; a record that fails keeps its row
    and says why in ``error``. An archive that breaks off within a frame stops
    the read. Revisits have no payload, but its length and digest.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_parse, schema=RECORD)


def link_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``), equal payloads stored once.

    Of the pages with the same payload of at least ``least_bytes`` the one with
    the largest id is a response; the others refer to it. Rows repeating that
    id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    groups = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.col("sha").alias("same"))
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    linked = hashed.join(small_side(pin(groups)), F.col("sha") == F.col("same"), "left")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    other = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return linked.select(
        urn("page_id").alias("record_id"), F.col("url").alias("uri"), "payload", F.when(other, urn("holder")).alias("refers_to")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and describe the record of each page."""
    path = scratch_path(spark, "archives")
    write_archives(link_revisits(read(spark, tables_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "error",
    )
