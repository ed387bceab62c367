"""Exact ranks and tiles equal their definitions, whatever the partitions and ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from giftledger.operators import ranking, rfm
from giftledger.plans import jobs


def ntile(n: int, k: int) -> list[int]:
    """SQL NTILE by definition: the first n mod k tiles get one extra row."""
    q, m = divmod(n, k)
    out = []
    for t in range(1, k + 1):
        out += [t] * (q + (1 if t <= m else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 5003])
def test_tiles_equal_ntile_in_spite_of_ties(spark, n):
    rng = random.Random(n)
    # half of all rows share one key; ids are not in row order and can be negative
    rows = [(i - n // 2, rng.choice([7, 7, 7, rng.randint(-10**12, 10**12)])) for i in rng.sample(range(n), n)]
    df = spark.createDataFrame(rows, "id int, key bigint").repartition(3)
    keys = {"up": F.col("key"), "down": -F.col("key")}
    found = {r.id: (r.up, r.down) for r in ranking.with_tiles(df, keys, "id").collect()}
    up = [i for i, _ in sorted(rows, key=lambda row: (row[1], row[0]))]
    down = [i for i, _ in sorted(rows, key=lambda row: (-row[1], row[0]))]
    tiles = ntile(n, 5)
    assert found == {i: (tiles[up.index(i)], tiles[down.index(i)]) for i, _ in rows}


def test_scores_read_the_customers_once(spark, data_root):
    plan = rfm.rfm_scores(jobs.rfm_metrics(spark, f"{data_root}/sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_ranged_positions_spread_over_partitions(spark, data_root):
    metrics = jobs.rfm_metrics(spark, f"{data_root}/sf0.01")
    order = [F.col("monetary").asc(), F.col("customer_id").asc()]
    base = metrics.checkpoint(eager=True)
    n = base.count()
    numbered = ranking._ranged_positions(base, order, 6)
    sizes = [r[1] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < n
    positions = sorted(r[0] for r in numbered.select(ranking.POSITION).collect())
    assert positions == list(range(1, n + 1))


def test_tile_sizes_differ_by_at_most_one(spark, data_root):
    scores = jobs.rfm_scores(spark, f"{data_root}/odd")
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r[1] for r in scores.groupBy(col).count().collect()]
        assert max(sizes) - min(sizes) <= 1
