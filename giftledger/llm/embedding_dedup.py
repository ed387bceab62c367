"""Near-duplicate vectors by dual traversal of a cover tree.

Equal vectors are first counted as one.  A cover tree, whose levels are nets with halving
radii, is fitted on a bounded sample; every vector then joins the nearest node of the lowest
level, and each node's covering radius is measured over all of them.  Pairs of nodes are
followed down the tree and given up where even their nearest members must lie further apart
than the threshold allows.  The vectors of the pairs that remain are compared in blocks, so
the result is exact whatever the tree looks like.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.staging import stored
from giftledger.operators.components import connected_components

SIMILARITY = 0.95
# The tree is fitted on this many vectors at most and has this many nodes at most in a level,
# but no more than one for so many vectors.
SAMPLE, NODES, VECTORS_PER_NODE = 4096, 512, 512
BLOCK = 2048
# Blocks are stored in files of about this many vectors; a task compares two files.
VECTORS_PER_FILE = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cover_tree(sample: np.ndarray, most: int = NODES) -> list[np.ndarray]:
    """Nested nets of unit vectors: in each level no two are nearer than its radius.

    Radii halve from 2, the largest distance there is, until a level would have over
    ``most`` nodes.  Every level begins with the nodes of the one above.
    """
    levels, radius = [sample[:1]], 1.0
    while len(sample):
        nodes = list(levels[-1])
        nearest = 2 - 2 * (sample @ levels[-1].T).max(axis=1)
        while len(nodes) <= most and nearest.max() > radius * radius:
            nodes.append(sample[nearest.argmax()])
            nearest = np.minimum(nearest, 2 - 2 * sample @ nodes[-1])
        if len(nodes) > most or len(nodes) == len(levels[-1]) and radius < 1e-3:
            break
        levels.append(np.array(nodes))
        radius /= 2
    return levels


def near_nodes(levels: list[np.ndarray], radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Pairs of lowest nodes that can hold vectors within ``reach`` of each other.

    ``radii`` has the covering radius of each lowest node, negative if it is empty.
    """
    parents = [np.argmax(low @ high.T, axis=1) for high, low in zip(levels, levels[1:])]
    covering = [radii]
    for high, low, parent in reversed(list(zip(levels, levels[1:], parents))):
        gap = np.sqrt(np.maximum(0, 2 - 2 * (low * high[parent]).sum(axis=1)))
        own = np.full(len(high), -1.0)
        np.maximum.at(own, parent, np.where(covering[0] < 0, -1.0, gap + covering[0]))
        covering.insert(0, own)
    pairs = np.array([[0, 0]])
    for depth, nodes in enumerate(levels):
        if depth:
            children = [np.flatnonzero(parents[depth - 1] == k) for k in range(len(levels[depth - 1]))]
            grown = [
                np.stack(np.meshgrid(children[a], children[b], indexing="ij"), axis=-1).reshape(-1, 2) for a, b in pairs
            ]
            # children can come in the other order than their parents, and twice from one parent
            pairs = np.unique(np.sort(np.concatenate([np.empty((0, 2), dtype=np.int64), *grown]), axis=1), axis=0)
        a, b = pairs.T
        gap = np.sqrt(np.maximum(0, 2 - 2 * (nodes[a] * nodes[b]).sum(axis=1)))
        radius = covering[depth]
        pairs = pairs[(radius[a] >= 0) & (radius[b] >= 0) & (gap <= radius[a] + radius[b] + reach + 1e-9)]
    return [tuple(map(int, pair)) for pair in pairs]


def _assign(tree):
    """(rep, copies, vector) to the same with its node and the distance to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = tree.value[-1]
            rows = unit_rows(batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, nodes.shape[1]))
            near = rows @ nodes.T
            gap = np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.argmax(axis=1)), pa.array(gap)], names=["rep", "copies", "vector", "node", "gap"]
            )

    return assign


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items reaches over the links a to b."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _compare(similarity: float):
    """Two blocks to (rep, links, linked_to): weighted link counts and a forest of the links."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                reps, copies, vectors = (
                    [batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in (k, k + 3)] for k in (1, 2, 3)
                )
                same = batch.column(0)[row].as_py()
                one, two = (unit_rows(v.reshape(len(r), -1)) for v, r in zip(vectors, reps))
                near = one @ two.T >= similarity
                i, j = np.nonzero(np.triu(near, 1) if same else near)
                links = np.zeros(len(one) + len(two), dtype=np.int64)
                np.add.at(links, i, copies[1][j])
                np.add.at(links, j + len(one), copies[0][i])
                ids = np.concatenate(reps)
                # a block compared with itself has every vector twice: tie the two together
                label = _labels(len(ids), i, j if same else j + len(one))
                found = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[label[found]])],
                    names=["rep", "links", "linked_to"],
                )

    return compare


def _near_blocks(blocks: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of ``blocks`` whose nodes are near by ``near`` (node, the nodes from it on), each once.

    Every task reads two files of blocks where they are stored.  A shuffle would write each
    block once for every block near it, which grows with the square of the vectors.
    """
    left, right = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("left", "right"))
    return (
        left.join(F.broadcast(near), F.col("left_block.node") == F.col("node"))
        .join(
            right.hint("shuffle_replicate_nl"),
            F.array_contains("near", F.col("right_block.node")) & (F.col("left_block") <= F.col("right_block")),
        )
        .select(
            (F.col("left_block") == F.col("right_block")).alias("same"),
            *[f"{side}_{c}" for side in ("left", "right") for c in ("reps", "copies", "vectors")],
        )
    )


def _groups_of_one_length(vectors: DataFrame, similarity: float, vectors_per_node: int) -> DataFrame:
    """The rows of ``vector_groups`` for usable vectors (vec_id, vector) of equal length."""
    spark = vectors.sparkSession
    single = stored(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    ).select("rep", "copies", "vector")
    sample = [row.vector for row in single.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).collect()]
    levels = cover_tree(unit_rows(np.array(sample)), max(1, min(NODES, single.count() // vectors_per_node)))
    tree = spark.sparkContext.broadcast(levels)
    placed = stored(
        single.mapInArrow(_assign(tree), "rep bigint, copies bigint, vector array<double>, node bigint, gap double")
    )
    sizes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("radius")).collect()
    radii = np.full(len(levels[-1]), -1.0)
    radii[[row.node for row in sizes]] = [row.radius for row in sizes]
    pairs = near_nodes(levels, radii, float(np.sqrt(2 - 2 * similarity)))

    near = defaultdict(list)
    for one, other in pairs:
        near[one].append(other)
    parts = spark.createDataFrame(
        [(row.node, -(-row.n // BLOCK), near[row.node]) for row in sizes], "node bigint, parts bigint, near array<bigint>"
    )
    files = -(-sum(row.n for row in sizes) // VECTORS_PER_FILE)
    blocks = stored(
        placed.join(F.broadcast(parts.select("node", "parts")), "node")
        .withColumn("part", F.expr("pmod(xxhash64(rep), parts)"))
        .repartition(files, "node", "part")
        .groupBy("node", "part")
        .agg(F.collect_list(F.struct("rep", "copies", "vector")).alias("rows"))
        .select(
            F.struct("node", "part").alias("block"),
            F.col("rows.rep").alias("reps"),
            F.col("rows.copies").alias("copies"),
            F.flatten("rows.vector").alias("vectors"),
        )
    )
    work = _near_blocks(blocks.coalesce(files), parts.select("node", "near"))
    links = stored(work.mapInArrow(_compare(similarity), "rep bigint, links bigint, linked_to bigint"))
    groups = stored(connected_components(links, "rep", "linked_to"))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = stored(
        single.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    return vectors.join(found, "vector").select("vec_id", "n_links", "component_id")


def vector_groups(
    vectors: DataFrame, similarity: float = SIMILARITY, vectors_per_node: int = VECTORS_PER_NODE
) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``similarity``.  ``n_links`` counts the
    other vectors linked to one, copies included; ``component_id`` is the smallest id that
    links lead to.  A vector that is null, empty, zero or has null or non-finite components
    links with nothing.  Vectors of different lengths, which different models made, never link;
    each length is searched by itself.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    groups = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for row in vectors.where(usable).select(F.size("vector").alias("length")).distinct().orderBy("length").collect():
        alike = vectors.where(usable & (F.size("vector") == row.length))
        groups = groups.union(_groups_of_one_length(alike, similarity, vectors_per_node))
    return groups


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of every stored vector, and whether it is the one to keep."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_groups(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
