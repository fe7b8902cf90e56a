"""Packing documents into training sequences of fixed length, with little padding.

Documents are cut into pieces that fill a sequence, plus one remainder each.
Remainders are packed first-fit decreasing: longest first, each into the first
open sequence with room. A tournament tree over the free room of the open
sequences finds that one in a few steps. Groups of pieces drawn by hash are
packed independently, so no task sees more than its group.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import read

SEQUENCE = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# text bytes per group of pieces: some ten thousand documents
GROUP_BYTES = 64 << 20

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. Words with the space before them are tokenized independently of each other.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TokenIds(dict):
    """Token ids of words, as bytes of little-endian unsigned 32-bit numbers, remembered by word.

    Tokens that the tokenizer's JSON file adds to the ranks, such as
    ``<|endoftext|>``, keep their own ids wherever a text spells them.
    """

    MOST = 300_000

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        with open(f"{os.path.splitext(vocabulary)[0]}.json", encoding="utf-8") as tokenizer:
            added = json.load(tokenizer)["added_tokens"]
        self.added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.borders = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        # every second part is an added token
        parts = self.borders.split(text)
        ids = [b"".join(map(self.__getitem__, UNITS.findall(part))) for part in parts[::2]]
        ids[1:] = [self.added[token] + after for token, after in zip(parts[1::2], ids[1:])]
        return b"".join(ids)


def _cut(vocabulary: str, length: int, end_id: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenIds(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.of(text) + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, total, piece))
                held += len(ids)
                if held > 8 << 20:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return cut


def cut_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize ``text`` and cut it into pieces of at most ``length`` ids.

    Each document ends with ``end_id``; a null text is just that. ``ids`` holds
    little-endian unsigned 32-bit numbers. ``vocabulary`` is the path of a
    tokenizer's rank file on the machines that run the tasks, with its JSON
    file beside it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # ids stay nullable objects in pandas, so that long ones lose no digits beside a null
    keyed = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = PIECE.replace("doc_id long", "doc_id string")
    pieces = keyed.mapInPandas(_cut(vocabulary, length, end_id), schema=schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


class OpenSequences:
    """Tournament tree over free room: each inner node holds the most room below it."""

    def __init__(self, places: int, length: int):
        self.leaves = 1 << max(0, places - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def take(self, need: int) -> tuple[int, int]:
        """Put ``need`` ids into the first sequence with room: its number, and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < need:
                node += 1
        place, had = node - self.leaves, room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return place, had


def first_fit_decreasing(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, longest first, the first sequence that has room, and the place in it."""
    sequences, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    tree = OpenSequences(len(lengths), length)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequences[i], had = tree.take(int(lengths[i]))
        offsets[i] = length - had
    return sequences, offsets


def pack_pieces(pieces: DataFrame, groups: int, length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` ids.

    Pieces are dealt to ``groups`` by a hash of document and start, and each
    group is packed by itself. Other columns are carried along.
    """
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    names = pieces.columns

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "length"], ignore_index=True)
        sequences, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group[names].assign(sequence_id=(int(key[0]) << 32) + sequences, offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(pack, schema=schema)


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Groups for a table of documents, so that a group holds about ``group_bytes`` of text."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    return max(1, -(-total // group_bytes))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training sequences: every piece with its token ids, its sequence and its place there."""
    pieces = cut_documents(docs, vocabulary or vocabulary_path())
    return pack_pieces(pieces, group_count(docs))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = cut_documents(docs, vocabulary_path())
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, group_count(docs))
