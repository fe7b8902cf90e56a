"""Return origins, the sales cube, recommendations, rules per country and customer scores, each against plain Python.

Hand-built lines are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from emporia import jobs
from emporia.operators.asof import with_latest
from emporia.operators.grouped_itemsets import grouped_itemsets, grouped_rules
from emporia.plans.customer_scores import fifths
from emporia.plans.return_origins import return_origins


@pytest.mark.parametrize("parts", [1, 7])
def test_latest_value_is_carried_across_partitions(spark, parts):
    draw = random.Random(parts)
    rows = [("hot" if draw.random() < 0.8 else f"k{draw.randint(0, 9)}", i, draw.choice([None, None, None, i])) for i in range(500)]
    found = with_latest(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], ["t"], "v", "latest", parts)
    expected = {(k, t): max((w for o, s, w in rows if o == k and s <= t and w is not None), default=None) for k, t, _ in rows}
    assert {(r["k"], r["t"]): r["latest"] for r in found.collect()} == expected and found.count() == 500


def test_return_origins(spark, odd_dir):
    rows = jobs.star_b_clean_lines(spark, odd_dir).collect()
    sales = defaultdict(set)
    for r in rows:
        if (r["quantity"] or 0) > 0 and r["invoice_ts"] and r["customer_id"] is not None:
            sales[r["customer_id"], r["stock_code"]].add((r["invoice_ts"], r["line_no"], r["unit_price"]))
    expected = {}
    for r in rows:
        if r["is_return"]:
            own = sales[r["customer_id"], r["stock_code"]] if r["invoice_ts"] else ()
            sold, line_no, paid = max((s for s in own if s[0] <= r["invoice_ts"]), key=lambda s: s[:2], default=(None, None, None))
            days = None if sold is None else (r["invoice_ts"].date() - sold.date()).days
            less = None if paid is None or r["unit_price"] is None else r["unit_price"] - paid
            expected[r["line_no"]] = (r["customer_id"], r["stock_code"], line_no, days, less)
    found = jobs.return_origins(spark, odd_dir).collect()
    assert len(found) == len(expected) and any(e[2] for e in expected.values())
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_a_sale_at_the_time_of_the_return_and_resent_lines(spark):
    fields = "line_no long, customer_id long, stock_code string, quantity long, invoice_ts timestamp_ntz, unit_price decimal(18,4), is_return int"
    from datetime import datetime

    day = lambda d, h=10: datetime(2023, 5, d, h)
    rows = [
        (1, 7, "a", 2, day(1), Decimal(3), 0), (2, 7, "a", 1, day(3), Decimal(2), 0), (9, 7, "a", 1, day(3), None, 0),
        (5, 7, "a", -1, day(3), Decimal(5), 1), (5, 7, "a", -1, day(3), Decimal(5), 1), (6, 7, "a", -1, day(2, 23), Decimal(5), 1),
        (7, 7, "A", -1, day(9), Decimal(5), 1), (8, None, "a", -1, day(9), Decimal(5), 1), (10, 7, "a", -1, None, Decimal(5), 1),
    ]
    found = {r[0]: (r[3], r[4], r[5]) for r in return_origins(spark.createDataFrame(rows, fields)).collect()}
    nothing = (None, None, None)
    assert found == {5: (9, 0, None), 6: (1, 1, Decimal(2)), 7: nothing, 8: nothing, 10: nothing}


def test_sales_cube(spark, odd_dir, tmp_path):
    root = str(tmp_path / "star")
    jobs.star_a_etl(spark, odd_dir, root)
    star = jobs._stored_sales_star(spark, odd_dir, root)
    category = {r["ProductKey"]: r["Category"] for r in star["ProductDim"].collect()}
    sums, units, customers, invoices = Counter(), Counter(), defaultdict(set), defaultdict(set)
    for r in star["SalesFact"].collect():
        year, month = r["DateKey"] // 10000, r["DateKey"] // 100 % 100
        quarter = (month + 2) // 3
        for country in ((0, r["Country"]), (1, None)):
            for own in ((0, category[r["ProductKey"]]), (1, None)):
                for period in (("month", year, quarter, month), ("quarter", year, quarter, None), ("year", year, None, None), ("all", None, None, None)):
                    level = (*country, *own, *period)
                    sums[level] += r["TotalSales"]
                    units[level] += r["Quantity"]
                    customers[level].add(r["CustomerKey"])
                    invoices[level].add(r["InvoiceNo"])
    cents = Decimal("0.01")
    expected = {k: (float(v.quantize(cents, ROUND_HALF_UP)), units[k], len(customers[k]), len(invoices[k])) for k, v in sums.items()}
    found = jobs.sales_cube(spark, odd_dir, root, str(tmp_path / "cube"))
    assert {tuple(r[:8]): tuple(r[8:]) for r in found.collect()} == expected and found.count() == len(expected)
    assert spark.read.parquet(str(tmp_path / "cube")).count() == len(expected)
    quarters = found.where("period = 'quarter' and all_countries = 0 and all_categories = 1").select("Country", "Year", "Quarter", "total_sales")
    flagship = jobs.sales_by_country_quarter(spark, odd_dir)
    assert sorted(map(str, quarters.collect())) == sorted(map(str, flagship.collect()))


def test_recommendations_hold_nothing_already_bought(spark, small_dir):
    found = jobs.customer_recommendations(spark, small_dir)
    bought = jobs.star_a_clean_lines(spark, small_dir).select("customer_id", "stock_code")
    assert found.count() > 0 and found.join(bought, ["customer_id", "stock_code"]).isEmpty()


def plain_rules(baskets: dict, min_support: float, min_count: int, min_confidence: float) -> dict:
    """Rules of every group by counting all subsets of all baskets."""
    found = {}
    for group in {g for g, _ in baskets}:
        own = [items for (g, _), items in baskets.items() if g == group]
        counts = Counter(s for items in own for k in range(1, len(items) + 1) for s in combinations(sorted(items), k))
        n = len(own)
        for s, count in counts.items():
            if count < min_count or count / n < min_support:
                continue
            for k in range(1, len(s)):
                for x in combinations(s, k):
                    y = tuple(i for i in s if i not in x)
                    confidence = count / counts[x]
                    if confidence >= min_confidence:
                        found[group, x, y] = (count / n, confidence, confidence / (counts[y] / n))
    return found


def test_rules_per_group(spark):
    draw = random.Random(9)
    baskets = defaultdict(set)
    for basket in range(300):
        group = draw.choice(["big", "big", "big", "", "small"])
        baskets[group, basket % 200].update(draw.choices("abcdefg", weights=[9, 7, 5, 4, 3, 2, 1], k=draw.randint(1, 6)))
    rows = [(g, str(b), i) for (g, b), items in baskets.items() for i in items]
    items = spark.createDataFrame(rows + rows[:20], "group string, basket string, item string")
    rules = grouped_rules(grouped_itemsets(items, 0.1, 4), 0.4).collect()
    expected = plain_rules(baskets, 0.1, 4, 0.4)
    found = {(r["group"], tuple(r["antecedents"]), tuple(r["consequents"])): tuple(r)[3:6] for r in rules}
    assert len(rules) == len(expected) and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    groups = Counter((x, y) for _, x, y in expected)
    assert all(r["groups"] == groups[tuple(r["antecedents"]), tuple(r["consequents"])] for r in rules)
    assert max(len(x) + len(y) for _, x, y in expected) >= 3
    assert grouped_rules(grouped_itemsets(items.limit(0), 0.1, 4), 0.4).collect() == []


def test_one_country_never_changes_the_rules_of_another(spark, sf001_dir, tmp_path):
    whole = {tuple(map(str, r[:6])) for r in jobs.product_affinity_by_country(spark, sf001_dir).collect()}
    lines = spark.read.parquet(f"{sf001_dir}/invoice_lines.parquet")
    lines.where("country is null or trim(country) <> 'Veloria'").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    rest = {tuple(map(str, r[:6])) for r in jobs.product_affinity_by_country(spark, str(tmp_path)).collect()}
    assert rest and rest == {r for r in whole if r[0] != "Veloria"}


def test_fifths_count_strictly_worse_rows(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(0, 30), draw.choice([1, 1, 1, 2, 3]), Decimal(draw.randint(0, 9999)) / 100) for i in range(203)]
    frame = spark.createDataFrame(rows, "k long, days int, often long, spent decimal(38,4)")
    found = {r["k"]: tuple(r)[1:] for r in fifths(frame, "k", {"z": "-days", "a": "often", "m": "spent"}).collect()}
    score = lambda worse: 5 * sum(worse) // len(rows) + 1
    assert found == {
        k: (score(d > days for _, d, _, _ in rows), score(o < often for _, _, o, _ in rows), score(s < spent for *_, s in rows))
        for k, days, often, spent in rows
    }


def test_customer_rfm_agrees_with_the_customer_dimension(spark, odd_dir):
    found = {r["CustomerKey"]: (r["frequency"], r["monetary"]) for r in jobs.customer_rfm(spark, odd_dir).collect()}
    dim = {r["CustomerKey"]: (r["invoice_count"], r["customer_total_sales"]) for r in jobs.star_a_customer_dim(spark, odd_dir).collect()}
    assert found and found == {k: dim[k] for k in found}
