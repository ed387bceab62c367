"""Products to recommend to each customer, by what buyers of the same products bought.

Two products are similar if many customers bought both.  That makes a matrix of products by
products, and a customer's scores are the sums of its rows for the products bought.  One
customer who bought everything fills the whole matrix, so pairs of products are never listed
as rows.  Instead the codes are dealt into blocks of about a thousand and the customers into
groups, and both products of matrices are computed block by block with numpy:

1. A task holds the purchases of a group of customers in two blocks of codes, and adds to the
   counts of shared buyers for these two blocks.  Partial counts are added up by Spark.
2. A task reads the stored counts of one block with all blocks, for some groups of customers,
   and keeps each customer's best products of the block only.  The counts are read where they
   are stored, so they are not shuffled again for every group.

Memory depends on the size of a group and the number of codes, not on the number of customers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.operators.cleaning import SILVER_LINES_CTE
from giftledger.sources.tables import shared_dir

BLOCK_CODES = 1000
GROUP_CUSTOMERS = 2000
DECIMALS = 6


def purchases(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code) of sold products; service codes don't begin with a digit."""
    sold = ~F.col("is_cancellation") & F.col("stock_code").rlike("^[0-9]")
    return fact.where(sold).select("customer_id", "stock_code").distinct()


def _packed(bought: DataFrame, codes: DataFrame, groups: int) -> DataFrame:
    """(group, block, customers, places): each group's purchases in each block of codes."""
    return (
        bought.join(codes, "stock_code")
        .withColumn("group", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int"))
        .groupBy("group", "block")
        .agg(F.collect_list(F.struct("customer_id", "place")).alias("bought"))
        .select("group", "block", F.col("bought.customer_id").alias("customers"), F.col("bought.place").alias("places"))
    )


def _incidence(rows: np.ndarray, places: np.ndarray, height: int, width: int) -> np.ndarray:
    out = np.zeros((height, width))
    out[rows, places] = 1
    return out


def _count_shared(width: int):
    """(i, j, customers, places, customers_j, places_j), sorted by (i, j), to partial (i, j, counts)."""

    def result(key: tuple, counts: np.ndarray) -> pa.RecordBatch:
        values = [pa.array([part], pa.int32()) for part in key] + [pa.array([counts.astype(np.int64).tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(values, names=["i", "j", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                i, j = batch.column(0)[at].as_py(), batch.column(1)[at].as_py()
                if (i, j) != key:
                    if key:
                        yield result(key, counts)
                    key, counts = (i, j), np.zeros((width, width))
                one, places, other, other_places = (batch.column(c)[at].values.to_numpy() for c in range(2, 6))
                customers, rows = np.unique(np.concatenate([one, other]), return_inverse=True)
                left = _incidence(rows[: len(one)], places, len(customers), width)
                counts += left.T @ _incidence(rows[len(one) :], other_places, len(customers), width)
        if key:
            yield result(key, counts)

    return count


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(counts, dtype=np.int64) for counts in parts["counts"])
    return parts.iloc[:1].assign(counts=[total.tobytes()])


def shared_buyers(packed: DataFrame, width: int) -> DataFrame:
    """(i, j, counts) for all pairs of blocks: a matrix of how many customers bought both products."""
    other = packed.select("group", F.col("block").alias("j"), F.col("customers").alias("customers_j"), F.col("places").alias("places_j"))
    pairs = packed.withColumnRenamed("block", "i").join(other, "group")
    partial = (
        pairs.select("i", "j", "customers", "places", "customers_j", "places_j")
        .sortWithinPartitions("i", "j")
        .mapInArrow(_count_shared(width), "i int, j int, counts binary")
    )
    return partial.groupBy("i", "j").applyInPandas(_add_up, "i int, j int, counts binary")


def _best_products(width: int, top: int):
    """Groups' purchases beside counts, sorted by (group, j, i), to (customer_id, block, place, score)."""

    class Group:
        def __init__(self):
            self.customers = np.empty(0, dtype=np.int64)
            self.bought: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            self.block, self.scores = None, None

        def hold(self, block: int, customers: np.ndarray, places: np.ndarray) -> None:
            self.bought[block] = customers, places
            self.customers = np.union1d(self.customers, customers)

        def incidence(self, block: int) -> np.ndarray:
            customers, places = self.bought.get(block, (self.customers[:0], np.empty(0, dtype=np.int64)))
            return _incidence(np.searchsorted(self.customers, customers), places, len(self.customers), width)

        def add(self, j: int, i: int, counts: np.ndarray, buyers: np.ndarray) -> None:
            """Adds the similarity of block j's products to those bought in block i."""
            if self.block != j:
                self.block, self.scores = j, np.zeros((len(self.customers), width))
            weight = 1 / np.sqrt(np.maximum(buyers, 1))
            self.scores += (self.incidence(i) * weight) @ counts

        def best(self, buyers: np.ndarray) -> pa.RecordBatch:
            scores = np.round(self.scores / np.sqrt(np.maximum(buyers, 1)), DECIMALS)
            scores[self.incidence(self.block) > 0] = 0
            # places are in the order of the codes, so a stable sort settles ties
            order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            found = np.take_along_axis(scores, order, axis=1)
            rows, ranks = np.nonzero(found > 0)
            columns = [self.customers[rows], np.full(len(rows), self.block), order[rows, ranks], found[rows, ranks]]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=["customer_id", "block", "place", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, group, own = None, Group(), None
        for batch in batches:
            for at in range(batch.num_rows):
                now, j, i = (batch.column(c)[at].as_py() for c in range(3))
                if group.block is not None and (now, j) != (number, group.block):
                    yield group.best(own)
                if now != number:
                    number, group = now, Group()
                    parts = batch.column(3)[at].values
                    for block, customers, places in zip(*(parts.field(c) for c in range(3))):
                        group.hold(block.as_py(), customers.values.to_numpy(), places.values.to_numpy())
                counts, buyers, own = (np.frombuffer(batch.column(c)[at].as_py(), dtype=np.int64) for c in (4, 5, 6))
                group.add(j, i, counts.reshape(width, width), buyers)
        if group.block is not None:
            yield group.best(own)

    return score


def product_recommendations(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per customer, the ``top`` products not yet bought with the highest scores above 0.

    The similarity of two products is their number of shared buyers over the square root of
    the product of their numbers of buyers.  A score adds up the similarities to all products
    that the customer has bought, rounded to 6 decimals.  Ties go to the lowest stock code.
    """
    shared_dir(fact.sparkSession)
    bought = purchases(fact).checkpoint()
    sizes = bought.agg(F.count_distinct("stock_code"), F.count_distinct("customer_id")).first()
    blocks, groups = (max(1, math.ceil(n / size)) for n, size in zip(sizes, (BLOCK_CODES, GROUP_CUSTOMERS)))
    block = F.pmod(F.xxhash64("stock_code"), F.lit(blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("stock_code")) - 1
    codes = bought.select("stock_code").distinct().withColumn("block", block).withColumn("place", place).checkpoint()
    width = (codes.agg(F.max("place")).first()[0] or 0) + 1

    packed = _packed(bought, codes, groups).checkpoint()
    counts = shared_buyers(packed, width).checkpoint()
    # the diagonal of a block's counts with itself holds the buyers of each product
    diagonal = F.udf(lambda raw: np.frombuffer(raw, dtype=np.int64)[:: width + 1].tobytes(), "binary")
    buyers = counts.where("i = j").select("i", diagonal("counts").alias("buyers"))
    matrix = counts.join(buyers, "i").join(buyers.select(F.col("i").alias("j"), F.col("buyers").alias("buyers_j")), "j")

    by_block = matrix.repartition(blocks, "j").sortWithinPartitions("j", "i").checkpoint()
    tasks = min(groups, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_group = (
        packed.groupBy("group")
        .agg(F.collect_list(F.struct("block", "customers", "places")).alias("bought"))
        .repartition(tasks, "group")
        .checkpoint()
    )
    best = (
        by_group.join(by_block.hint("shuffle_replicate_nl"))
        .select("group", "j", "i", "bought", "counts", "buyers", "buyers_j")
        .mapInArrow(_best_products(width, top), "customer_id int, block int, place int, score double")
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("stock_code").asc())
    return (
        best.join(codes, ["block", "place"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("customer_id", "rank", "stock_code", "score")
    )


# Reference SQL (DuckDB).
PRODUCT_RECOMMENDATIONS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """,
bought AS (SELECT DISTINCT customer_id, stock_code FROM fact WHERE NOT is_cancellation AND stock_code SIMILAR TO '[0-9].*'),
buyers AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS one, b.stock_code AS other, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS similarity
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id
  JOIN buyers na ON na.stock_code = a.stock_code JOIN buyers nb ON nb.stock_code = b.stock_code
  GROUP BY 1, 2
),
scores AS (
  SELECT b.customer_id, s.other AS stock_code, round(sum(s.similarity), 6) AS score
  FROM bought b JOIN pairs s ON s.one = b.stock_code
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = s.other)
  GROUP BY 1, 2
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
)
