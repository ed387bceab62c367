"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.sources.tables import shared_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(u, v, m): every link with the smallest of u and its neighbours.

    The minima are checkpointed first, so that both sides of the join are plain shuffles
    and adaptive execution can split a node with very many links.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least.checkpoint(), "u")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node in a link; the component is its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours on
    the smallest one it knows, then hangs itself and its smaller neighbours there.  Paths
    shorten by a factor each time, so the steps grow with the logarithm of the longest
    one.  A link with a null end, or from a node to itself, is left out.
    """
    shared_dir(links.sparkSession)
    pairs = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNull() | F.col(b).isNull())
        .toDF("u", "v", "open")
        .where("u <> v AND NOT open")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest_neighbour(large.checkpoint())
        pairs = (
            small.selectExpr("inline(array(named_struct('u', u, 'v', m), named_struct('u', v, 'v', m)))")
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
