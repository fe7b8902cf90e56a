"""Basket item rows and pair-only rules written as plain SQL (DuckDB dialect).

A second statement of ``operators.itemsets`` for the parts plain SQL states
directly, over a view named ``baskets``; the test suite compares both.
"""

BASKET_ITEMS_SQL = """
SELECT DISTINCT basket_id, item
FROM (SELECT basket_id, unnest(items) AS item FROM baskets)
WHERE item IS NOT NULL
"""


def pair_rules_sql(min_support: float = 0.2, min_confidence: float = 0.5) -> str:
    """Pair-only rules at the given thresholds."""
    return f"""
WITH total AS (SELECT count(*) AS n FROM baskets),
basket_item AS ({BASKET_ITEMS_SQL}),
item_count AS (SELECT item, count(*) AS c FROM basket_item GROUP BY item),
frequent_item AS (SELECT i.* FROM item_count i, total WHERE i.c / total.n >= {min_support}),
kept AS (SELECT b.* FROM basket_item b JOIN frequent_item f ON f.item = b.item),
pair_count AS (
  SELECT x.item AS a, y.item AS b, count(*) AS c
  FROM kept x JOIN kept y ON x.basket_id = y.basket_id AND x.item < y.item
  GROUP BY x.item, y.item
),
frequent_pair AS (SELECT p.* FROM pair_count p, total WHERE p.c / total.n >= {min_support}),
directed AS (SELECT a, b, c FROM frequent_pair UNION ALL SELECT b, a, c FROM frequent_pair)
SELECT [d.a] AS antecedents, [d.b] AS consequents,
  d.c / total.n AS support,
  d.c / fa.c AS confidence,
  (d.c / fa.c) / (fb.c / total.n) AS lift
FROM directed d
JOIN frequent_item fa ON fa.item = d.a
JOIN frequent_item fb ON fb.item = d.b, total
WHERE d.c / fa.c >= {min_confidence}
"""


PAIR_RULES_SQL = pair_rules_sql()
