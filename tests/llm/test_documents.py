"""Document jobs against brute force over small texts, made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporia.llm import jaccard_join, mixing, packing, quality_rules, repeated_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(600)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    original = draw.choices(words, k=120)
    for _ in range(40):  # near copies, many of them copies of each other too
        copy = list(original)
        for i in draw.sample(range(120), draw.randint(0, 3)):
            copy[i] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{' '.join(draw.choices(words, k=12))} {passage}" for _ in range(30)]
    texts += [None, "", " \n\t", "one", "ONE", "one two three", "a" * 900, "ab " * 300, texts[0], texts[0].upper(), "x\ny\nx\nx"]
    texts += ["end <|endoftext|> of", "<|endoftext|><|endoftext|>\n a  <|endoftext| >"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 0) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no id at all, but some words to read here now", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


def test_quality_measures(docs):
    found = quality_rules.judge_documents(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        text = r["text"] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_a_habit_of_the_host_counts_only_against_those_who_share_it(spark):
    clean, noisy = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i} $$$$" for i in range(40))
    rows = [(i, noisy if i % 2 else clean, "bad") for i in range(60)] + [(100 + i, clean, "good") for i in range(3000)]
    rows.append((9999, noisy, "good"))
    kept = {r[0] for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {i for i, text, _ in rows if text == clean} | {9999}


def test_a_host_is_compared_with_all_hosts(spark):
    clean, noisy = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i} $$$$" for i in range(40))

    def habits(noisy_of_100: dict[str, int]) -> set[str]:
        rows = [(noisy if i < n else clean, host) for host, n in noisy_of_100.items() for i in range(100)]
        found = quality_rules.text_measures(spark.createDataFrame(rows, "text string, source string"))
        return {r["__host"] for r in quality_rules.host_habits(found, "source").where("many_symbols").collect()}

    assert habits({f"host{i}": 8 + i % 3 for i in range(10)}) == set()
    assert habits({f"host{i}": 5 for i in range(9)} | {"worse": 40}) == {"worse"}
    assert habits({"one": 90, "two": 90}) == {"one", "two"}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_near_copies(docs, words, percent):
    rows = docs.select("doc_id", "text").collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    found = jaccard_join.SimilarityJoin(docs, words, percent).groups()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == expected


def test_versions_of_one_text_meet_only_if_they_differ_from_it_alike():
    draw = np.random.default_rng(8)
    hub = np.unique(draw.integers(-(2**63), 2**63, 150))
    changes = draw.integers(-(2**63), 2**63, (6, 30))  # each of six families of versions has some changes in common
    sets = []
    for number in range(300):
        own, alike = int(draw.integers(0, 12)), int(draw.integers(0, 20))
        added = [changes[number % 6][:alike], draw.integers(-(2**63), 2**63, own)]
        gone = np.concatenate([hub[number % 6 * 20 :][:alike], draw.choice(hub, own, replace=False)])
        sets.append(np.unique(np.concatenate([np.setdiff1d(hub, gone), *added])))
    told = jaccard_join._off_hub(85)(pd.Series(sets), pd.Series([hub] * len(sets)))
    met = similar = 0
    for i, (near_i, apart_i, first_i) in enumerate(told.itertuples(index=False)):
        for j, (near_j, apart_j, first_j) in enumerate(told[:i].itertuples(index=False)):
            if near_i and near_j:
                continue
            _, a, b = np.intersect1d(first_i, first_j, return_indices=True)
            shared = np.minimum(apart_i - a, apart_j - b)
            total = len(sets[i]) + len(sets[j])
            meet = (185 * (apart_i + apart_j - 2 * shared) <= 15 * total).any()
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= 85 * (total - both):
                similar += 1
                assert meet
            met += meet
    assert similar > 500
    assert met < 5 * similar


def test_similar_sets_share_a_key_with_frequent_shingles_too():
    draw = np.random.default_rng(3)
    classes = jaccard_join.SizeClasses(85)
    for _ in range(400):
        size = int(draw.integers(7, 300))
        one = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        changed = int(draw.integers(0, max(1, len(one) * 15 // 185) + 1))
        other = np.unique(np.concatenate([one[changed:], draw.integers(0, 2**64, changed, dtype=np.uint64)]))
        shared = len(np.intersect1d(one, other))
        if 100 * shared < 85 * (len(one) + len(other) - shared):
            continue
        keys = [jaccard_join.join_keys(s, s % np.uint64(10) > 0, classes) for s in (one, other)]
        met, a, b = np.intersect1d(keys[0][0], keys[1][0], return_indices=True)
        places = keys[0][1][a], keys[1][1][b]
        place, own_class = np.floor(np.minimum(*places)), (places[0] % 1 == 0) | (places[1] % 1 == 0)
        alone = keys[0][2] + keys[1][2]
        assert (own_class & (185 * (place + alone) <= 15 * (len(one) + len(other)))).any()


def test_long_words_that_differ_are_different_shingles():
    a = b"a"
    b = b"b"
    for _ in range(11):  # each half the other way round: a known collision of running polynomials
        a, b = a + b, b + a
    one, other = jaccard_join.shingle_sets([a, b], 5)
    assert one[0] != other[0]


def test_sets_without_anything_in_common_seldom_share_a_key():
    draw, classes = np.random.default_rng(4), jaccard_join.SizeClasses(80)
    keys = [jaccard_join.join_keys(np.unique(draw.integers(0, 2**64, 190, dtype=np.uint64)), np.ones(190, dtype=bool), classes)[0] for _ in range(4000)]
    _, often = np.unique(np.concatenate([np.unique(k) for k in keys]), return_counts=True)
    assert often.max() <= 3


def test_repeated_passages(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    often = Counter(b[i : i + 200] for _, b in rows for i in range(len(b) - 199))
    expected = Counter()
    for doc_id, data in rows:
        gone = {p for i in range(len(data) - 199) if often[data[i : i + 200]] > 1 for p in range(i, i + 200)}
        expected[doc_id, bytes(x for i, x in enumerate(data) if i not in gone), len(gone)] += 1
    found = repeated_text.remove_repeats(docs.select("doc_id", "text")).collect()
    ends = lambda r: sum(r["removed"][1::2]) - sum(r["removed"][::2])
    assert Counter((r["doc_id"], bytes(r["kept"]), ends(r)) for r in found) == expected


def test_passages_across_the_segments_of_a_long_text(spark):
    draw = random.Random(1)
    long = "".join(draw.choices("abcdefgh ", k=1_300_000))
    passage = long[999_700:1_000_300]
    docs = spark.createDataFrame([(1, long), (2, f"before {passage} after")], "doc_id long, text string")
    found = {r["doc_id"]: r["removed"] for r in repeated_text.remove_repeats(docs).collect()}
    assert found == {1: [999_700, 1_000_300], 2: [7, 607]}


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, ["a", "b", "c", None][min(3, i % 7)], draw.randint(0, 900)) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = [tuple(r) for r in mixing.draw_mix(sizes).orderBy("doc_id").collect()]
    assert found == [tuple(r) for r in mixing.draw_mix(sizes.repartition(5)).orderBy("doc_id").collect()]
    by_source: dict = {}
    for _, source, size, n, copies, source_size, target in found:
        assert n == 1 and copies <= 3
        taken, *_ = by_source.get(source, (0,))
        by_source[source] = (taken + copies * size, source_size, target)
    assert abs(sum(t for *_, t in by_source.values()) - sum(r[2] for r in rows)) < 1
    for taken, source_size, target in by_source.values():
        assert target <= 3 * source_size + 1e-6 and abs(taken - target) <= 900


def test_flight_keeps_both_totals():
    draw = random.Random(4)
    sizes = [draw.randint(1, 500) for _ in range(500)]
    moved = mixing.cube_flight([0.3] * 500, sizes, draw)
    assert sum(0 < c < 1 for c in moved) <= 2
    assert abs(sum(moved) - 150) < 1e-6 and abs(sum(c * s for c, s in zip(moved, sizes)) - 0.3 * sum(sizes)) < 1e-3


def test_packing_is_complete_and_tight(docs):
    import os

    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    expected = Counter((r["doc_id"], *reader.encode(r["text"] or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    whole, fill = Counter(), Counter()
    for p in pieces:
        ids = np.frombuffer(p["ids"], dtype="<u4")
        assert len(ids) == p["length"]
        fill[p["sequence_id"]] += len(ids)
        if p["length"] == p["doc_tokens"]:
            whole[p["doc_id"], *ids.tolist()] += 1
    assert not whole - expected and max(fill.values()) <= packing.SEQUENCE
    assert sum(fill.values()) == sum((len(k) - 1) * n for k, n in expected.items())
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))
    assert len(fill) <= 1.15 * sum(fill.values()) / packing.SEQUENCE + 1


def test_words_are_tokenized_as_in_their_text():
    tokens = packing.TokenIds(packing.vocabulary_path())
    for text in ["a  b\n\n c's\t 12 éß!  ", "\n x   y z  ", " ", "x" * 200 + "  q", "we'll  don't\r\nstop"]:
        assert np.frombuffer(tokens.of(text), dtype="<u4").tolist() == tokens.encode(text)


def test_stages_keep_the_columns_and_bear_an_empty_table(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "some/documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "some"))
    assert packed.count() > 0 and hashlib.sha256(bytes(packed.first()["ids"])).digest()
    extra = docs.selectExpr("*", "1 as n_words", "'x' as removed", "2 as kept", "3 as size", "4 as key", "5 as set_id")
    for rows in (extra, extra.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, "")
            assert out.columns == extra.columns
            assert out.count() <= 3 * extra.count()
    assert corpus_pipeline.STAGES[-1][1](spark, extra.limit(0), "").count() == 0


def test_workers_get_long_tables_in_small_batches(spark, monkeypatch):
    profiles = jaccard_join._profiles

    def watched(*args):
        def watch(batches):
            for batch in batches:
                size = sum(map(len, batch["bytes"]))
                if size > 5_000_000:
                    raise ValueError(f"{size} bytes at once")
                yield batch

        return lambda batches: profiles(*args)(watch(batches))

    monkeypatch.setattr(jaccard_join, "_profiles", watched)
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" word ")), 400).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert jaccard_join.near_copy_groups(docs).where("doc_id = component_id").count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
