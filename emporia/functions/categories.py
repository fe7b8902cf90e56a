"""Keyword categories of product descriptions.

Keywords match anywhere in the description, even inside a word, and case
does not matter. Both rules compile to JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a product as electronic in the sales-only warehouse.
ELECTRONICS_KEYWORDS = ("LED", "LIGHT", "LAMP", "ELECTRIC", "BATTERY")

# Ordered (keyword, category) pairs of the returns-aware warehouse; the first
# keyword found decides.
PRODUCT_FAMILY_KEYWORDS = (
    ("mug", "Mugs"),
    ("bag", "Bags"),
    ("card", "Cards"),
    ("candle", "Candles"),
)


def _literal_alternation(words: Sequence[str]) -> str:
    return "|".join(r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in words)


def keyword_flag(
    description: Column,
    keywords: Sequence[str] = ELECTRONICS_KEYWORDS,
    hit: str = "Electronics",
    miss: str = "Other",
) -> Column:
    """``hit`` when the upper-cased description contains any keyword, else ``miss``.

    A null description gives ``miss``.
    """
    pattern = _literal_alternation([k.upper() for k in keywords])
    return F.when(F.upper(description).rlike(pattern), F.lit(hit)).otherwise(F.lit(miss))


def first_keyword_category(
    description: Column,
    rules: Sequence[tuple[str, str]] = PRODUCT_FAMILY_KEYWORDS,
    default: str = "Other",
) -> Column:
    """Category of the first keyword, in rule order, found in the lower-cased text."""
    lowered = F.lower(description)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
