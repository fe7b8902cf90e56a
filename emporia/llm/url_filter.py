"""URL filter: all glob rules run at once as one bit-parallel automaton.

Every rule becomes a row of automaton states packed into 64-bit words. One
shift, two masks and an OR move all rules one character forward (Shift-And),
for a whole batch of URLs at a time, so the cost per character does not depend
on how many rules share a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import read


@dataclass(frozen=True)
class UrlRule:
    """``rule`` is a host, then a path from its first slash; it also covers the host's subdomains."""

    rule: str
    verdict: str

    def glob(self) -> str:
        """The rule as a glob over ``.host/path``: ``*`` stays within the host, ``**`` does not."""
        return f"*.{self.rule}**"


DEFAULT_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)


class GlobAutomaton:
    """Shift-And automaton of many globs.

    ``*`` matches any run without a slash, ``**`` any run, ``?`` one character
    other than a slash; everything else matches itself. A glob must fit the
    whole text.
    """

    def __init__(self, globs: list[str]):
        parsed = [self._parse(g) for g in globs]
        letters = sorted({c for steps, _ in parsed for c in steps if len(c) == 1} | {"/"})
        # class 0 stands for every character that no glob names
        self.classes = np.zeros(max(map(ord, letters)) + 2, dtype=np.int64)
        for i, c in enumerate(letters):
            self.classes[ord(c)] = i + 1
        n_states = sum(len(steps) + 1 for steps, _ in parsed)
        self.words = max(1, -(-n_states // 64))
        # step[c]: states entered on c; stay[c]: states that c does not leave
        self.step = np.zeros((len(letters) + 1, self.words), dtype=np.uint64)
        self.stay = np.zeros_like(self.step)
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.final = []
        slash, state = letters.index("/") + 1, 0
        others = [c for c in range(len(letters) + 1) if c != slash]
        for steps, loops in parsed:
            self._set(self.start, state)
            for i in range(len(steps) + 1):
                if i in loops:
                    self._set(self.stay, state + i, slice(None) if loops[i] == "**" else others)
                if i < len(steps):
                    at = others if steps[i] == "any" else [letters.index(steps[i]) + 1]
                    self._set(self.step, state + i + 1, at)
            state += len(steps) + 1
            self.final.append(state - 1)

    @staticmethod
    def _parse(glob: str) -> tuple[list[str], dict[int, str]]:
        """The single characters to match, and the wildcard loops before each of them."""
        steps: list[str] = []
        loops: dict[int, str] = {}
        i = 0
        while i < len(glob):
            if glob[i] == "*":
                run = len(glob[i:]) - len(glob[i:].lstrip("*"))
                loops[len(steps)] = "**" if run > 1 or loops.get(len(steps)) == "**" else "*"
                i += run
            else:
                steps.append("any" if glob[i] == "?" else glob[i])
                i += 1
        return steps, loops

    @staticmethod
    def _set(masks: np.ndarray, state: int, rows=None) -> None:
        word, bit = state // 64, np.uint64(1) << np.uint64(state % 64)
        if rows is None:
            masks[word] |= bit
        else:
            masks[rows, word] |= bit

    def first_match(self, texts: list[str]) -> np.ndarray:
        """For each text the position of the first glob that fits it, or -1."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kinds = self.classes[np.minimum(codes, len(self.classes) - 1)]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        order = np.argsort(-lengths, kind="stable")
        at = (np.cumsum(lengths) - lengths)[order]
        live = np.tile(self.start, (len(texts), 1))
        # rows are sorted by length: those still running are always the first ones
        running = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
        for i, n in enumerate(running):
            now, kind = live[:n], kinds[at[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            live[:n] = (moved & self.step[kind]) | (now & self.stay[kind])
        found = np.full(len(texts), -1, dtype=np.int32)
        for glob in range(len(self.final) - 1, -1, -1):
            word, bit = divmod(self.final[glob], 64)
            found[order[(live[:, word] >> np.uint64(bit)) & np.uint64(1) == 1]] = glob
        return found


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: tuple[UrlRule, ...] = DEFAULT_RULES,
    otherwise: str = "allow",
) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    Adds ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of
    those names. A URL that no rule fits gets a null rule and the verdict
    ``otherwise``; so does a null URL and one without ``://``, whose host and
    path are empty. Of equally long rules the earlier one wins.
    """
    ranked = sorted(rules, key=lambda r: -len(r.rule))
    globs = [r.glob() for r in ranked]

    @F.pandas_udf("int")
    def winner(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            yield pd.Series(automaton.first_match(batch.tolist()))

    start = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(start > 0, F.substr(F.col(url), start + 3)).otherwise("")
    judged = (
        pages.withColumn("__rest", rest)
        .withColumn("__host", F.regexp_extract("__rest", r"^[^/?#]*", 0))
        .withColumn("path", F.regexp_extract(F.substr("__rest", F.length("__host") + 1), r"^[^?#]*", 0))
        .withColumn("host", F.translate("__host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .withColumn("__rule", winner(F.concat(F.lit("."), "host", "path")))
    )
    names = F.array(*[F.lit(r.rule) for r in ranked])
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked])
    return (
        judged.withColumn("rule", F.when(F.col("__rule") >= 0, F.get(names, F.col("__rule"))))
        .withColumn("verdict", F.when(F.col("__rule") >= 0, F.get(verdicts, F.col("__rule"))).otherwise(otherwise))
        .drop("__rest", "__host", "__rule")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
