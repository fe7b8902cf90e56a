"""Near copies of documents: a similarity join on word shingles, and the groups it links.

Two documents are linked when their sets of shingles overlap enough. Comparing
all pairs is out of the question, so documents meet only under keys that
similar ones must share:

* All shingles have one order, frequent ones last. Of two similar sets, the
  first few shingles of either must have one in common. A rare one is a key by
  itself, and few documents have it.
* Where these first shingles include frequent ones, as in text made of shared
  passages, single shingles would bring together everybody who has the passage.
  There the prefix is extended to all frequent shingles of the document. They
  are dealt into one class more than two similar sets can differ in, so one
  class at least is the same in both, and each class is a key as a combination.

Whoever shares a key is a candidate. First everybody is compared with one
document per key, which joins the members of large groups of copies in steps
that grow with the group, not with its square; then documents are compared
across the groups that remain under a key. Every link is verified on the full
sets. Documents with equal sets are one class throughout.

Many versions of one text that are too far apart to be linked stay a crowd under
their keys. They are compared with one of them, the hub. Two similar sets that are
not both similar to the hub differ from it in the same shingles, at least in part,
and of a crowd only those that do are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import BATCH, BitFilter, pin, read, settings, small_side
from emporia.llm.repeated_text import text_key
from emporia.llm.rolling_hash import StretchHashes, mix
from emporia.session import stored

# The usual measure of a near copy: shingles of five words, a similarity of 0.8.
WORDS, PERCENT = 5, 80
# A shingle in more documents than this counts as frequent, and so do the few others that
# share its bit in a filter of fixed size. Any choice that is the same for all sets is right.
FREQUENT = 16
# Bytes of text hashed at once; the hashes take some fifty times as much memory.
BUFFER = 250_000
# Longer words are hashed by themselves: the running polynomial has known collisions there.
LONG_WORD = 256
# Ways to deal frequent shingles into parts, tried while a part comes out empty.
DEALS = 8
# Bits of the filter for keys that several sets have.
KEY_BITS = 1 << 28
# Times that everybody is compared with one set per key, another one each time.
ROUNDS = 3
# More sets than this under one key are a crowd.
CROWD = 256
# The place of a key that is a single shingle: it counts for every pair.
ANY_PLACE = -float(1 << 40)
# What an entry under a key tells about its set.
FIELDS = ("set_id", "n", "alone", "place", "root")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.random.default_rng(31).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its distinct shingles, in ascending order.

    A-Z count as lower case. A text with fewer words than a shingle has one
    shingle of them all; a text without words has none.
    """
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts[last]) < BUFFER):
            held += len(texts[last]) + 1
            last += 1
        data = _LOWER[np.frombuffer(b" ".join(texts[first:last]) + b" ", dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(_GAP[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = StretchHashes(data).of(starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            word = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8)
            hashes[i] = int.from_bytes(word.digest(), "little")
        sizes = np.fromiter((len(t) + 1 for t in texts[first:last]), dtype=np.int64, count=last - first)
        bounds = np.searchsorted(starts, np.cumsum(sizes)).tolist()
        count = max(0, len(hashes) - words + 1)
        whole = np.zeros(count, dtype=np.uint64)
        for i in range(words):
            whole += hashes[i : i + count] * _ODD[i]
        whole = mix(whole)
        begin = 0
        for end in bounds:
            if end - begin >= words:
                yield np.unique(whole[begin : end - words + 1])
            elif end > begin:
                few = hashes[begin:end] * _ODD[: end - begin]
                yield mix(np.array([few.sum(dtype=np.uint64) + _ODD[63] * np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
            begin = end
        first = last


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set of this size a similar set must share one of."""
    return size - -(-percent * size // 100) + 1


class SizeClasses:
    """Ranges of set sizes, such that similar sets are in the same or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.largest = percent, [1]

    def of(self, size: int) -> int:
        while self.largest[-1] < size:
            self.largest.append(max(self.largest[-1] + 1, self.largest[-1] * 100 // self.percent))
        return int(np.searchsorted(self.largest, size))

    def parts(self, number: int) -> int:
        """One more than the shingles in which two similar sets of the class can differ."""
        self.of(self.largest[-1] + 1) if number >= len(self.largest) else None
        return 2 * self.largest[number] * (100 - self.percent) // (100 + self.percent) + 1


def join_keys(shingles: np.ndarray, frequent: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray, int]:
    """The keys of a set, the place of each key, and how many rare shingles stand alone.

    ``frequent`` marks the frequent shingles. Similar sets share a rare
    shingle that is a key, or else none of their rare shingles at all. In the
    second case their frequent ones differ in so many fewer places, and of the
    combinations only the first few are needed: a pair counts under a key if
    its place and what stands alone in both stay within the shingles in which
    the two may differ. Half a place more marks the keys that are there to meet
    larger sets; two sets that both have such a key meet under another one.

    Empty parts say nothing and are no keys; the place of a key counts the filled
    ones before it. A set with too few filled parts is dealt again in another way.
    Two such sets meet there, and a set with enough of them meets either kind.
    """
    needed = prefix_length(len(shingles), classes.percent)
    rare = shingles[~frequent][:needed]
    if len(rare) == needed:
        return rare, np.full(needed, ANY_PLACE), 0
    common, own = shingles[frequent], classes.of(len(shingles))
    keys, places = [rare], [np.full(len(rare), ANY_PLACE)]
    for number in (own, own + 1):
        parts = classes.parts(number)
        used, later = max(0, parts - len(rare)), 0.5 if number > own else 0.0
        parts += parts // 8  # some come out empty
        for deal in range(DEALS):
            salt = np.uint64((number << 32) + (deal << 24))
            part = (mix(common + salt) % np.uint64(parts)).astype(np.int64)
            combined = np.arange(parts, dtype=np.uint64) + salt
            np.add.at(combined, part, common * _ODD[62])
            filled = np.flatnonzero(np.bincount(part, minlength=parts))[:used]
            keys.append(mix(combined[filled] ^ _ODD[61]))
            places.append(np.arange(len(filled)) + later)
            if len(filled) == used:
                break
        else:
            keys.append(mix(np.array([number], dtype=np.uint64) ^ _ODD[59]))
            places.append(np.array([later]))
    return np.concatenate(keys), np.concatenate(places), len(rare)


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit for each value of the lowest bits, flipped by every shingle that has it.

    Two sets differ in at least as many shingles as their bits differ in.
    """
    size = max(64, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """Differing parity bits; the longer of the two is folded to the length of the shorter."""
    a, b = (np.frombuffer(x, dtype=np.uint8) for x in sorted((one, other), key=len))
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _to_count(words: int, percent: int, frequent=None):
    """Shingles whose frequency matters: the first ones of a set by hash, with some to spare.

    Given those found frequent so far, the others of the sets where too few of
    the first ones are rare.
    """

    def to_count(texts: pd.Series) -> pd.Series:
        found = []
        for shingles in shingle_sets(texts.tolist(), words):
            needed = prefix_length(len(shingles), percent)
            first = 2 * needed + 8
            if frequent is None:
                found.append(shingles[:first])
            elif len(shingles[:first]) - frequent.value.has(shingles[:first].view(np.int64)).sum() < needed:
                found.append(shingles[first:])
            else:
                found.append(shingles[:0])
        return pd.Series([s.view(np.int64) for s in found], dtype=object)

    return to_count


def _profiles(words: int, percent: int, frequent):
    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, classes = frequent.value, SizeClasses(percent)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["bytes"].tolist(), words):
                if not len(shingles):
                    rows.append((0, 0, None, None, 0, None))
                    continue
                is_frequent = known.has(shingles.view(np.int64))
                order = np.arange(1, len(shingles) + 1, dtype=np.uint64) * _ODD[60]
                set_id = mix(np.array([mix(shingles ^ order).sum(dtype=np.uint64)], dtype=np.uint64)).view(np.int64)[0]
                keys, places, alone = join_keys(shingles, is_frequent, classes)
                rows.append((int(set_id), len(shingles), keys.view(np.int64), places, alone, parity_bits(shingles)))
            out = pd.DataFrame(rows, columns=["set_id", "n", "keys", "places", "alone", "bits"])
            yield out.assign(key=batch["key"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    return profiles


def _sets(words: int):
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for s in shingle_sets(texts.tolist(), words)], dtype=object)

    return sets


def _are_in(known):
    def are_in(keys: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else known.value.has(k) for k in keys], dtype=object)

    return are_in


def _may_match(percent: int):
    def may_match(one: pd.Series, other: pd.Series, sizes: pd.Series) -> pd.Series:
        found = [
            (100 + percent) * differing_bits(a, b) <= (100 - percent) * n for a, b, n in zip(one, other, sizes)
        ]
        return pd.Series(found, dtype=bool)

    return may_match


def _off_hub(percent: int):
    """How a set differs from the hub: whether it is still similar, in how many shingles, and in which first.

    Shingles that the hub lacks come first, as few other sets have them. Let two
    similar sets meet at the first difference they share. The shared ones after it
    must make up for all in which they may not differ, so it is an early one in both:
    within ``(100 - percent) / percent`` of the set's size, or, where the set is
    similar to the hub and the other is not, ``100 / (100 + percent)`` of its differences.
    """

    def off_hub(sets: pd.Series, hubs: pd.Series) -> pd.DataFrame:
        rows = []
        for own, hub in zip(sets, hubs):
            apart = np.concatenate([np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)])
            near = (100 + percent) * len(apart) <= (100 - percent) * (len(own) + len(hub))
            first = -(-100 * len(apart) // (100 + percent)) if near else (100 - percent) * len(own) // percent + 1
            rows.append((near, len(apart), apart[:first]))
        return pd.DataFrame(rows, columns=["near", "apart", "first"])

    return off_hub


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node that the links ``a``, ``b`` lead to.

    Every round takes the smallest root among the neighbours and then that
    root's own root, so long chains shrink by half or more.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("mid")
        )
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        moved = lower.join(above, F.col("mid") == F.col("up"))
        moved = stored(moved.select("node", "old", F.least("mid", "top").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def near_copy_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles`` and ``component_id`` of every document; see ``SimilarityJoin.groups``."""
    with settings(docs.sparkSession, BATCH):
        return SimilarityJoin(docs, words, percent).groups()


class SimilarityJoin:
    """The join over one table of documents (``doc_id``, ``text``)."""

    def __init__(self, docs: DataFrame, words: int = WORDS, percent: int = PERCENT):
        self.words, self.percent = words, percent
        self.texts = docs.select(
            text_key().alias("key"), F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
        )
        fields = "set_id long, n long, keys array<long>, places array<double>, alone long, bits binary, key long, doc_id string"
        profiles = self.texts.mapInPandas(_profiles(words, percent, self._frequent()), schema=fields)
        self.profiles = pin(profiles.withColumn("doc_id", F.col("doc_id").cast("long")))
        # one row for each distinct set; ``key`` finds a text that has it
        sets = self.profiles.where("n > 0").groupBy("set_id")
        self.cards = pin(sets.agg(F.min("bits").alias("bits"), F.min("key").alias("key"), F.min("doc_id").alias("lowest")))

    def _frequent(self):
        """A filter for the frequent shingles among those that may become keys, on every executor."""
        context = self.texts.sparkSession.sparkContext
        known, sent = BitFilter(), None
        for _ in range(2):
            to_count = F.pandas_udf(_to_count(self.words, self.percent, sent), "array<long>")
            counts = self.texts.select(F.explode(to_count("bytes")).alias("shingle")).groupBy("shingle").count()
            known.add(counts.where(F.col("count") > FREQUENT).select("shingle"))
            sent = context.broadcast(known)
        return sent

    def _full_sets(self, keys: DataFrame) -> DataFrame:
        """``key`` and ``set``: the shingles of the texts with these keys."""
        sets = F.pandas_udf(_sets(self.words), "array<long>")
        wanted = small_side(pin(keys.distinct().toDF("k")))
        found = self.texts.join(wanted, F.col("key") == F.col("k")).dropDuplicates(["key"])
        return pin(found.select("key", sets("bytes").alias("set")))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` (with set sizes ``na``, ``nb``) that are similar enough."""
        pairs = pairs.distinct()
        may_match = F.pandas_udf(_may_match(self.percent), "boolean")
        one = self.cards.select(F.col("set_id").alias("a"), F.col("bits").alias("bits_a"), F.col("key").alias("key_a"))
        other = self.cards.select(F.col("set_id").alias("b"), F.col("bits").alias("bits_b"), F.col("key").alias("key_b"))
        close = pin(
            pairs.join(one, "a").join(other, "b")
            .where(may_match("bits_a", "bits_b", F.col("na") + F.col("nb")))
            .select("a", "b", "na", "nb", "key_a", "key_b")
        )
        # the full sets of the few that are left
        found = self._full_sets(close.select(F.col("key_a").alias("k")).union(close.select("key_b")))
        both = close.join(found.select(F.col("key").alias("key_a"), F.col("set").alias("set_a")), "key_a").join(
            found.select(F.col("key").alias("key_b"), F.col("set").alias("set_b")), "key_b"
        )
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return both.where(100 * shared >= self.percent * (F.col("na") + F.col("nb") - shared)).select("a", "b")

    def _candidates(self, one: DataFrame, other: DataFrame) -> DataFrame:
        """Sets of different groups that meet under a key and can be similar, as far as their sizes tell."""
        a, b = (x.select("join_key", *[F.col(c).alias(f"{c}_{s}") for c in FIELDS]) for x, s in ((one, "a"), (other, "b")))
        place = F.floor(F.least("place_a", "place_b"))
        own_class = (F.col("place_a") == F.floor("place_a")) | (F.col("place_b") == F.floor("place_b"))
        can_match = (
            (F.col("root_a") != F.col("root_b"))
            & (100 * F.col("n_a") >= self.percent * F.col("n_b"))
            & (100 * F.col("n_b") >= self.percent * F.col("n_a"))
            & ((100 + self.percent) * (place + F.col("alone_a") + F.col("alone_b")) <= (100 - self.percent) * (F.col("n_a") + F.col("n_b")))
            & own_class
        )
        pairs = a.join(b, "join_key").where(can_match)
        return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), F.col("n_a").alias("na"), F.col("n_b").alias("nb"))

    def _across_crowds(self, crowds: DataFrame) -> tuple[DataFrame, DataFrame]:
        """For the entries under the keys of crowds: links to hubs, and the other pairs that can be similar."""
        # the fewer changes a version has, the more sets it meets under its keys
        sizes = small_side(pin(crowds.groupBy("join_key").agg(F.count(F.lit(1)).alias("size"))))
        best = crowds.join(sizes, "join_key").groupBy("set_id").agg(F.struct(F.sum("size"), "set_id").alias("best"))
        # versions that share a change have keys without the text they come from; it is found over their other keys
        for _ in range(2):
            hubs = pin(crowds.join(small_side(pin(best)), "set_id").groupBy("join_key").agg(F.max("best").alias("best")))
            best = crowds.join(small_side(hubs), "join_key").groupBy("set_id").agg(F.max("best").alias("best"))
        hubs = small_side(pin(hubs.select("join_key", F.col("best.set_id").alias("hub"))))
        members = pin(crowds.join(hubs, "join_key").select("hub", "set_id", "n", "root").distinct())
        keys = self.cards.select("set_id", "key")
        keys = pin(keys.join(small_side(pin(members.select("set_id").distinct())), "set_id"))
        sets = pin(keys.join(self._full_sets(keys.select("key")), "key").select("set_id", "set"))
        hub_sets = sets.join(small_side(pin(members.select(F.col("hub").alias("set_id")).distinct())), "set_id")
        hub_sets = small_side(pin(hub_sets.select(F.col("set_id").alias("hub"), F.col("set").alias("hub_set"))))
        off_hub = F.pandas_udf(_off_hub(self.percent), "near boolean, apart long, first array<long>")
        told = members.join(sets, "set_id").join(hub_sets, "hub").withColumn("x", off_hub("set", "hub_set"))
        told = pin(told.select("hub", "set_id", "n", "root", "x.*"))
        links = told.where("near and set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))

        first = told.select("*", F.posexplode("first").alias("place", "shingle")).drop("first")
        a, b = (first.select("hub", "shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "root", "near", "apart", "place")]) for s in "ab")
        shared = F.least(F.col("apart_a") - F.col("place_a"), F.col("apart_b") - F.col("place_b"))
        can_match = (
            (F.col("set_id_a") < F.col("set_id_b"))
            & (F.col("root_a") != F.col("root_b"))
            & ~(F.col("near_a") & F.col("near_b"))
            & ((100 + self.percent) * (F.col("apart_a") + F.col("apart_b") - 2 * shared) <= (100 - self.percent) * (F.col("n_a") + F.col("n_b")))
        )
        pairs = a.join(b, ["hub", "shingle"]).where(can_match)
        return links, pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), F.col("n_a").alias("na"), F.col("n_b").alias("nb"))

    def _entries(self) -> DataFrame:
        """A row for each set and each of its keys that another set has too, and a few others."""
        keys = self.profiles.select("set_id", F.explode("keys").alias("join_key"))
        shared = self.texts.sparkSession.sparkContext.broadcast(BitFilter(KEY_BITS).add(self._open(keys, "set_id")))
        is_shared = F.pandas_udf(_are_in(shared), "array<boolean>")
        marked = self.profiles.withColumn("shared", is_shared("keys"))
        found = marked.select("doc_id", "set_id", "n", "alone", F.explode(F.arrays_zip("keys", "places", "shared")).alias("x"))
        own = ["set_id", "n", "alone", F.col("x.keys").alias("join_key"), F.col("x.places").alias("place")]
        found = found.where("x.shared").select("doc_id", *own)
        return pin(found.groupBy("join_key", "set_id", "n", "alone", "place").agg(F.min("doc_id").alias("doc_id")))

    def links(self) -> DataFrame:
        """Pairs ``a``, ``b`` of sets that connect all sets which verified links connect, and no others."""
        entries = self._entries()
        links: list[DataFrame] = []
        rest = entries.withColumn("root", F.col("set_id"))
        others = ["join_key", *[c for c in rest.columns if c not in ("join_key", "set_id")]]
        for number in range(ROUNDS):
            # first the oldest document, as copies mostly come after their original
            order = F.xxhash64("set_id", F.lit(number)) if number > 1 else F.coalesce("doc_id", F.lit(2**62))
            # at first each set comes with its smallest key only, which most copies of a text share
            met = rest if number else rest.groupBy("set_id").agg(F.min(F.struct(*others)).alias("x")).select("set_id", "x.*")
            pivots = met.groupBy("join_key").agg(F.min_by(F.struct(*FIELDS), order).alias("x")).select("join_key", "x.*")
            found = stored(self._verified(self._candidates(pivots, met)), "links")
            if found.isEmpty():
                continue
            links.append(found)
            roots = connected(reduce(DataFrame.union, links))
            # one link per set connects the same sets from here on
            links = [roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))]
            named = entries.join(roots, F.col("set_id") == F.col("node"), "left")
            named = pin(named.select(*entries.columns, F.coalesce("root", "set_id").alias("root")))
            rest = pin(named.join(small_side(self._open(named, "root")), "join_key"))
        crowded = pin(rest.groupBy("join_key").count().where(F.col("count") > CROWD).select("join_key"))
        # whoever is in a crowd meets others of it under small keys too
        crowd = pin(rest.join(small_side(crowded), "join_key").select("set_id").distinct())
        crowded = pin(rest.join(small_side(crowd), "set_id").select("join_key").distinct())
        few = rest.join(small_side(crowded), "join_key", "left_anti")
        pairs = self._candidates(few, few).where("a < b")
        if not crowded.isEmpty():
            to_hubs, others = self._across_crowds(rest.join(small_side(crowded), "join_key"))
            links.append(to_hubs)
            pairs = pairs.union(others)
        links.append(self._verified(pairs))
        return reduce(DataFrame.union, links)

    @staticmethod
    def _open(entries: DataFrame, what: str) -> DataFrame:
        """The keys under which ``what`` has more than one value."""
        spread = entries.groupBy("join_key").agg(F.min(what).alias("low"), F.max(what).alias("high"))
        return pin(spread.where("low != high").select("join_key"))

    def groups(self) -> DataFrame:
        """``doc_id``, ``key``, ``n_shingles`` and ``component_id`` of every document.

        The component is the smallest id that links lead to. A document without
        words is linked with nothing.
        """
        lowest = self.cards.select("set_id", "lowest")
        links = stored(self.links(), "links")
        if links.isEmpty():
            named = lowest.withColumn("component", F.col("lowest"))
        else:
            linked = pin(lowest.join(connected(links), F.col("set_id") == F.col("node"), "left"))
            root = linked.groupBy("root").agg(F.min("lowest").alias("first")).where("root is not null")
            named = linked.join(root, "root", "left").withColumn("component", F.coalesce("first", "lowest"))
        named = small_side(pin(named.select("set_id", "component")))
        found = self.profiles.join(named, "set_id", "left")
        component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
        return found.select("doc_id", "key", F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays."""
    groups = pin(near_copy_groups(docs, words, percent))
    copies = groups.where("n_shingles > 0 and not doc_id <=> component_id").select(F.col("key").alias("__key"))
    rest = docs.join(small_side(pin(copies.distinct())), text_key() == F.col("__key"), "left_anti")
    # rows that repeat the remaining document, id and text
    first = groups.where("n_shingles > 0 and doc_id <=> component_id").groupBy("key").count().where("count > 1")
    repeated = pin(first.select(F.col("key").alias("__key")))
    if repeated.isEmpty():
        return rest
    again = rest.join(small_side(repeated), text_key() == F.col("__key"))
    once = again.dropDuplicates(["__key"]).select(*docs.columns)
    return rest.join(small_side(repeated), text_key() == F.col("__key"), "left_anti").unionByName(once)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, with shingles of four words and a similarity of 0.85."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_copy_groups(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id")
