"""Frequent itemsets and rules of many groups of baskets in one run, each with its own threshold.

Itemsets grow one item at a time. A basket holds an itemset of k + 1 items only
if it holds the two of k items that share all but their last one, so the next
level comes from joining what a basket still holds with itself. Itemsets that
are not frequent in their group leave before that, and with them most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.joins import broadcast_if_small
from emporia.session import checkpoint_root, stored


def grouped_itemsets(items: DataFrame, min_support: float, min_count: int) -> DataFrame:
    """Frequent itemsets per group: ``group``, ``items`` (sorted), ``count`` and ``baskets`` of the group.

    ``items`` has ``group``, ``basket`` and ``item``, none of them null; repeats
    change nothing. An itemset is frequent in a group when at least ``min_count``
    baskets and a share of ``min_support`` of the group's baskets hold it.
    """
    checkpoint_root(items.sparkSession)
    rows = items.select("group", "basket", "item").distinct().checkpoint(eager=True)
    sizes = rows.select("group", "basket").distinct().groupBy("group").agg(F.count(F.lit(1)).alias("baskets"))
    sizes = broadcast_if_small(sizes.checkpoint(eager=True))
    held = rows.select("group", "basket", F.array("item").alias("items"))
    levels = []
    while True:
        counts = held.groupBy("group", "items").agg(F.count(F.lit(1)).alias("count")).join(sizes, "group")
        enough = (F.col("count") >= min_count) & (F.col("count") / F.col("baskets") >= F.lit(min_support))
        frequent = stored(counts.where(enough).select("group", "items", "count", "baskets"), "itemsets")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        held = held.join(broadcast_if_small(frequent.select("group", "items")), ["group", "items"], "left_semi")
        start, last = F.slice("items", 1, F.size("items") - 1), F.element_at("items", -1)
        split = stored(held.select("group", "basket", start.alias("start"), last.alias("last")), "itemsets")
        more = split.withColumnRenamed("last", "next")
        both = split.join(more, ["group", "basket", "start"]).where("last < next")
        held = both.select("group", "basket", F.concat("start", F.array("last", "next")).alias("items"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def grouped_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Every split of a group's frequent itemsets into antecedents and consequents that holds often enough.

    Returns ``group``, ``antecedents``, ``consequents``, ``support``,
    ``confidence``, ``lift`` and ``groups``, how many groups keep the same rule.
    """
    known = itemsets.checkpoint(eager=True)

    def side(bit: int) -> Column:
        return F.expr(f"filter(items, (x, i) -> ((mask >> i) & 1) = {bit})")

    masks = known.where(F.size("items") >= 2).withColumn("mask", F.explode(F.expr("sequence(1, (1 << size(items)) - 2)")))
    split = masks.select("group", "count", "baskets", side(1).alias("antecedents"), side(0).alias("consequents"))
    counts = broadcast_if_small(known.select("group", "items", "count"))
    x = counts.select("group", F.col("items").alias("antecedents"), F.col("count").alias("n_x"))
    y = counts.select("group", F.col("items").alias("consequents"), F.col("count").alias("n_y"))
    confidence = F.col("count") / F.col("n_x")
    rules = split.join(x, ["group", "antecedents"]).join(y, ["group", "consequents"]).select(
        "group",
        "antecedents",
        "consequents",
        (F.col("count") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_y") / F.col("baskets"))).alias("lift"),
    )
    same = Window.partitionBy("antecedents", "consequents")  # a row per group at most
    return rules.where(F.col("confidence") >= min_confidence).withColumn("groups", F.count(F.lit(1)).over(same))
