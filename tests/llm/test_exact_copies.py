"""Exact copies across several arrivals, against grouping in plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from emporia.llm import exact_copies

SCHEMA = "size long, doc_id long, text string, digest string"


def plain(text: str | None) -> str:
    return re.sub(r"[ \t-\r]", "", text or "")


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list[tuple]] = {}
    for _, doc_id, text, _ in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id))
    found = []
    for text, own in groups.items():
        for i, (_, doc_id) in enumerate(sorted(own)):
            found.append((doc_id, min(own)[1], len(own), i == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found)


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    texts = ["a b", "ab", " a\u000bb\r", "a b", "é ", "é", None, "", " \n", "ß" * 70_000, "ß" * 70_000 + " ", "x" * 300]
    rows = [(7, i, draw.choice(texts), "other") for i in range(150)] + [(7, 1000 + i, "mass copied", None) for i in range(200)]
    return rows + [rows[0], rows[0]] + [(0, 2000 + i, f"alone {i}", "") for i in range(30)]


@pytest.mark.parametrize("weak", [False, True])
def test_copies_over_several_arrivals(spark, tmp_path, weak):
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    documents, digest = f"{tmp_path}/documents.parquet", exact_copies.sha256
    if weak:  # so few digests that many texts share one
        digest = lambda text: (F.char_length(text) % 3).cast("string")
    copies = exact_copies.ExactCopies(spark, documents, f"{tmp_path}/state", files_per_batch=2, digest=digest)
    for start in range(0, len(rows), 150):
        part = rows[start : start + 150]
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(documents)
        copies.update()
        found = sorted(map(tuple, copies.copies().collect()))
        wanted = expected(rows[: start + 150])
        if weak:
            found, wanted = [r[:4] for r in found], [r[:4] for r in wanted]
        assert found == sorted(wanted)
    copies.update()  # nothing new
    assert copies.copies().count() == len(rows)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_copies.document_copies(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and found.collect() == []
