"""Market-basket mining: frequent itemsets, association rules, co-purchase components.

Baskets are invoices without cancelled lines, as sets of distinct stock codes.  Frequent
itemsets are counted level by level: codes, then pairs of frequent codes, then triples of
frequent pairs, so no set longer than needed is ever built.  Rules are derived from the itemset table alone: each
frequent set of 2 or 3 codes yields one rule per member as the consequent.  Components
are found by iterative minimum-label propagation over the (small) link graph.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.components import connected_components

from giftledger.operators.cleaning import SILVER_LINES_CTE


def baskets(fact: DataFrame) -> DataFrame:
    """One row per invoice without cancelled lines: ``items``, its distinct stock codes."""
    return (
        fact.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.collect_set("stock_code").alias("items"), F.bool_or("is_cancellation").alias("cancelled"))
        .where(~F.col("cancelled"))
        .select("invoice_no", "items")
    )


def min_support_count(n_baskets: int, share: float) -> int:
    """The support threshold max(2, ceil(share × N))."""
    return max(2, math.ceil(share * n_baskets - 1e-9))


def _frequent_codes(basket_df: DataFrame, min_count: int) -> DataFrame:
    """(a, support) of the codes that enough baskets hold."""
    codes = basket_df.select(F.explode("items").alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("support"))
    return codes.where(F.col("support") >= min_count)


def _pairs_of(lists: DataFrame, keys: list[str], column: str, first: str, second: str) -> DataFrame:
    """Every ordered pair of each sorted list in ``column``, with the ``keys`` of its row."""
    return lists.select(*keys, column, F.posexplode(column).alias("at", first)).select(
        *keys, first, F.explode(F.slice(column, F.col("at") + 2, F.size(column))).alias(second)
    )


def _held_pairs(basket_df: DataFrame, codes: DataFrame) -> DataFrame:
    """(invoice_no, a, b), a < b: the pairs of frequent codes in each basket."""
    frequent = basket_df.select("invoice_no", F.explode("items").alias("a")).join(codes.select("a"), "a")
    lists = frequent.groupBy("invoice_no").agg(F.sort_array(F.collect_list("a")).alias("codes"))
    return _pairs_of(lists, ["invoice_no"], "codes", "a", "b")


def _frequent_pairs(held: DataFrame, min_count: int) -> DataFrame:
    counted = held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("support"))
    return counted.where(F.col("support") >= min_count)


def _frequent_triples(held: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """(a, b, c, support), counting only triples whose three pairs are all frequent."""
    partners = (
        held.join(pairs.select("a", "b"), ["a", "b"])
        .groupBy("invoice_no", "a")
        .agg(F.sort_array(F.collect_list("b")).alias("partners"))
    )
    counted = (
        _pairs_of(partners, ["a"], "partners", "b", "c")
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
        .groupBy("a", "b", "c")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return counted.where(F.col("support") >= min_count)


def mine_itemsets(fact: DataFrame, share: float = 0.01) -> tuple[DataFrame, int]:
    """Frequent sets of 1 to 3 stock codes (items, size, support) and the basket count N.

    A set is frequent when at least max(2, ceil(share × N)) baskets contain it.
    """
    basket_df = baskets(fact).checkpoint(eager=True)
    n = basket_df.count()
    min_count = min_support_count(n, share)
    codes = _frequent_codes(basket_df, min_count).checkpoint(eager=True)
    held = _held_pairs(basket_df, codes)
    pairs = _frequent_pairs(held, min_count).checkpoint(eager=True)
    triples = _frequent_triples(held, pairs, min_count)
    levels = [
        level.select(F.array(*names).alias("items"), F.lit(len(names)).alias("size"), "support")
        for level, names in ((codes, "a"), (pairs, "ab"), (triples, "abc"))
    ]
    return levels[0].unionAll(levels[1]).unionAll(levels[2]).checkpoint(eager=True), n


def frequent_itemsets(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Sets of 1 to 3 stock codes bought together in at least max(2, ceil(share × N)) baskets."""
    return mine_itemsets(fact, share)[0]


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.3) -> DataFrame:
    """Rules antecedent → consequent from frequent sets of 2 or 3 codes, with support,
    confidence and lift, keeping confidence >= ``min_confidence``."""
    sets = itemsets.where(F.col("size") >= 2)
    rules = sets.select("items", "support", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))
    )
    supports = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support")
    )
    joined = rules.join(supports, "antecedent").join(singles, "consequent")
    confidence = F.col("support").cast("double") / F.col("antecedent_support").cast("double")
    lift = confidence / (F.col("consequent_support").cast("double") / F.lit(float(n_baskets)))
    return (
        joined.withColumn("confidence", confidence)
        .withColumn("lift", lift)
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select("antecedent", "consequent", "support", "confidence", "lift")
    )


def copurchase_components(fact: DataFrame, share: float = 0.002) -> DataFrame:
    """Stock codes linked by co-purchase in at least max(2, ceil(share × N)) baskets, with their
    component (smallest reachable code) and its size."""
    basket_df = baskets(fact).checkpoint(eager=True)
    n = basket_df.count()
    min_count = min_support_count(n, share)
    pairs = _frequent_pairs(_held_pairs(basket_df, _frequent_codes(basket_df, min_count)), min_count)
    labels = connected_components(pairs, "a", "b").withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("stock_code"), F.col("label").alias("component"), "component_size"
    )


# Reference SQL (DuckDB): brute-force counting over the basket table.
BASKETS_CTE = (
    SILVER_LINES_CTE
    + """,
basket_items AS (
  SELECT DISTINCT invoice_no, stock_code FROM fact
  WHERE invoice_no IN (SELECT invoice_no FROM fact WHERE invoice_no IS NOT NULL
                       GROUP BY 1 HAVING NOT bool_or(is_cancellation))
),
n_baskets AS (SELECT count(DISTINCT invoice_no) AS n FROM basket_items),
"""
)

_ITEMSETS_BODY = """
threshold AS (SELECT greatest(2, CAST(ceil({share} * n - 1e-9) AS BIGINT)) AS t FROM n_baskets),
f1 AS (SELECT stock_code, count(*) AS s FROM basket_items GROUP BY 1 HAVING count(*) >= (SELECT t FROM threshold)),
b1 AS (SELECT b.* FROM basket_items b JOIN f1 USING (stock_code)),
f2 AS (SELECT a.stock_code AS x, b.stock_code AS y, count(*) AS s
       FROM b1 a JOIN b1 b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
       GROUP BY 1, 2 HAVING count(*) >= (SELECT t FROM threshold)),
f3 AS (SELECT a.stock_code AS x, b.stock_code AS y, c.stock_code AS z, count(*) AS s
       FROM b1 a JOIN b1 b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
                 JOIN b1 c ON a.invoice_no = c.invoice_no AND b.stock_code < c.stock_code
       WHERE (a.stock_code, b.stock_code) IN (SELECT (x, y) FROM f2)
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT t FROM threshold)),
itemsets AS (
  SELECT [stock_code] AS items, 1 AS size, s AS support FROM f1
  UNION ALL SELECT [x, y], 2, s FROM f2
  UNION ALL SELECT [x, y, z], 3, s FROM f3
)
"""

FREQUENT_ITEMSETS_SQL = (
    "WITH "
    + BASKETS_CTE
    + _ITEMSETS_BODY.format(share="0.01")
    + "SELECT items, CAST(size AS INTEGER) AS size, CAST(support AS BIGINT) AS support FROM itemsets"
)

ASSOCIATION_RULES_SQL = (
    "WITH "
    + BASKETS_CTE
    + _ITEMSETS_BODY.format(share="0.01")
    + """,
rules AS (
  SELECT list_filter(i.items, lambda e: e <> c.c) AS antecedent, c.c AS consequent, i.support
  FROM itemsets i, LATERAL (SELECT unnest(i.items) AS c) c WHERE i.size >= 2
)
SELECT r.antecedent, r.consequent, CAST(r.support AS BIGINT) AS support,
       CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE) AS confidence,
       (CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE)) / (CAST(s.support AS DOUBLE) / CAST(n.n AS DOUBLE)) AS lift
FROM rules r JOIN itemsets a ON a.items = r.antecedent
JOIN itemsets s ON s.size = 1 AND s.items[1] = r.consequent, n_baskets n
WHERE CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE) >= 0.3
"""
)

COPURCHASE_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + BASKETS_CTE
    + _ITEMSETS_BODY.format(share="0.002")
    + """,
edges AS (SELECT x AS a, y AS b FROM f2 UNION SELECT y, x FROM f2),
reach AS (
  SELECT a AS node, a AS r FROM edges
  UNION
  SELECT e.b, reach.r FROM reach JOIN edges e ON reach.node = e.a
),
comp AS (SELECT node, min(r) AS component FROM reach GROUP BY 1)
SELECT node AS stock_code, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
)
