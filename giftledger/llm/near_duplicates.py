"""Near-duplicate documents by order min-hashing and banded alignment.

A document is the sequence of its words (letters and digits, ASCII letters in lower case),
seen as overlapping shingles of five words.  A shingle's second, third, ... occurrence is
labelled as such, so that repeats count.  Each of 40 hash functions picks the six smallest
labelled shingles and hashes them in text order: two documents share such a key only if the
same six come in the same order, which is likely for small edits and not for texts that
merely share a passage.  At a shingle similarity s, a pair shares a key with probability of
about 1 - (1 - s**6)**40: over 0.99999 at 0.8.

Most groups need no comparison pair by pair: every member of a key's group is aligned with the
one that shares most keys with others.
Members that are still apart then, as in crowds that share a long passage, and short texts,
whose keys change with a single word, meet once more by single smallest shingles: at a
similarity of 0.8, a pair shares none of 12 with a probability of 0.2**12.  The texts of such
a group, or of two blocks of a large one, are compared inside one task.  It aligns the pairs
that are similar enough and not joined yet, and returns only the links that join them, fewer
than it has texts.  Verified links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.fingerprints import GOLDEN, mix, shingle_hashes, word_hashes
from giftledger.llm.staging import stored
from giftledger.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 40
MINIMA = 6
# Long documents are sketched from this many shingles, those with the smallest hashes.
SAMPLED_SHINGLES = 256
# Texts with up to this many shingles also meet by single ones: one edit changes most of their keys.
FEW_SHINGLES = 40
MEETINGS = 12
# A task compares two blocks of this size at most; each text counts as its words and 1000 more.
BLOCK_WORDS = 1_500_000
# Shingles in more texts of a task than this are counted by a product of matrices.
MANY_TEXTS = 24
SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * GOLDEN)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first, second, ... occurrence apart."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if new.all():
        return shingles
    at = np.arange(len(shingles))
    seen = at - np.maximum.accumulate(np.where(new, at, 0))
    out = shingles.copy()
    repeats = seen > 0
    out[order[repeats]] = mix(ordered[repeats] + seen[repeats].astype(np.uint64) * GOLDEN)
    return out


def order_min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One key for each hash function: its smallest labelled shingles, hashed in text order."""
    marks = labelled(shingles)
    if len(marks) > SAMPLED_SHINGLES:
        marks = marks[np.sort(np.argpartition(marks, SAMPLED_SHINGLES)[:SAMPLED_SHINGLES])]
    drawn = (marks[None, :] ^ SEEDS[:, None]) * (SEEDS[:, None] | np.uint64(1))
    drawn ^= drawn >> np.uint64(32)
    drawn *= GOLDEN
    if len(marks) > MINIMA:
        # the position replaces the lowest bits, so that a plain partition finds the places
        low = np.uint64(SAMPLED_SHINGLES - 1)
        drawn = drawn & ~low | np.arange(len(marks), dtype=np.uint64)
        drawn.partition(MINIMA, axis=1)
        picked = np.sort((drawn[:, :MINIMA] & low).astype(np.intp), axis=1)
    else:
        picked = np.tile(np.arange(len(marks)), (SKETCHES, 1))
    key = SEEDS.copy()
    for column in picked.T:
        key = mix(key * GOLDEN + marks[column])
    return key


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, same, n_words, keys); texts without words have no keys."""
    for batch in batches:
        same, counts, keys = [], [], []
        for text in batch.column(1).cast(pa.binary()):
            words = word_hashes(text.as_py() or b"")
            whole = shingle_hashes(words, len(words))
            same.append(whole.view(np.int64)[0] if len(words) else None)
            counts.append(len(words))
            keys.append(order_min_hashes(shingle_hashes(words, SHINGLE_WORDS)).view(np.int64) if len(words) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(same, pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "same", "n_words", "keys"],
        )


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles of two word sequences, repeats counted."""
    x, y = (labelled(shingle_hashes(words, SHINGLE_WORDS)) for words in (a, b))
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def aligned_within(a: np.ndarray, b: np.ndarray, band: int) -> bool:
    """Whether at most ``band`` words put in, left out or replaced turn ``a`` into ``b``.

    ``reach[k]`` is how far into ``a`` an alignment with so many edits gets on the diagonal
    k; only the diagonals within the number of edits are ever looked at.
    """
    if abs(len(a) - len(b)) > band:
        return False
    breaks: dict[int, np.ndarray] = {}

    def slide(k: int, i: int) -> int:
        """From word i of a, and i + k of b, to the next words that differ."""
        if k not in breaks:
            low, high = max(0, -k), min(len(a), len(b) - k)
            breaks[k] = np.append(np.flatnonzero(a[low:high] != b[low + k : high + k]) + low, high)
        return int(breaks[k][np.searchsorted(breaks[k], i)]) if i < breaks[k][-1] else i

    goal = len(b) - len(a)
    reach = {0: slide(0, 0)}
    for edits in range(1, band + 2):
        if reach.get(goal, -1) >= len(a):
            return True
        further = {}
        for k in range(-edits, edits + 1):
            i = max(reach.get(k - 1, -1), reach.get(k, -2) + 1, reach.get(k + 1, -2) + 1)
            if max(0, -k) <= i <= min(len(a), len(b) - k):
                further[k] = slide(k, i)
            elif k in reach:
                further[k] = reach[k]
        reach = further
    return False


def _align(similarity: float):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for one, other in zip(batch.words, batch.hub_words):
                a, b = (np.frombuffer(words, dtype=np.uint32).astype(np.uint64) for words in (one, other))
                band = int((1 - similarity) * max(len(a), len(b)))
                near.append(shingle_similarity(a, b) >= similarity and aligned_within(a, b, band))
            yield batch[["doc", "hub"]].assign(near=near)

    return align


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text.as_py() or b"").astype(np.uint32).tobytes() for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["doc_id", "words"])


def meeting_keys(marks: np.ndarray) -> np.ndarray:
    """The smallest of the labelled shingles by each of a few hash functions."""
    seeds = SEEDS[:MEETINGS]
    return mix(np.array([mix(marks ^ seed).min() for seed in seeds], dtype=np.uint64) + seeds)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_words, words, keys); words keep half of their hashes' bits."""
    for batch in batches:
        words = [word_hashes(text.as_py() or b"").astype(np.uint32) for text in batch.column(1).cast(pa.binary())]
        keys = [meeting_keys(labelled(shingle_hashes(w.astype(np.uint64), SHINGLE_WORDS))).view(np.int64) for w in words]
        columns = [pa.array(map(len, words), pa.int64()), pa.array([w.tobytes() for w in words], pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "words", "keys"])


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _aligned(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (doc, hub) with ``near``: whether the two are near-duplicates."""
    pairs = stored(pairs.distinct())
    ids = pairs.select(F.explode(F.array("doc", "hub")).alias("doc_id")).distinct()
    texts = stored(_texts_of(docs, ids).mapInArrow(_words, "doc_id bigint, words binary"))
    return stored(
        pairs.join(texts.select(F.col("doc_id").alias("doc"), "words"), "doc")
        .join(texts.select(F.col("doc_id").alias("hub"), F.col("words").alias("hub_words")), "hub")
        .select("doc", "hub", "words", "hub_words")
        .mapInPandas(_align(similarity), "doc bigint, hub bigint, near boolean")
    )


def _components(links: DataFrame) -> DataFrame:
    """(doc, component) of every document in a link."""
    return stored(connected_components(links.where("near"), "doc", "hub").withColumnRenamed("node", "doc"))


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with the ``component`` that links have led each document to; at first its own."""
    return members.join(components, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _link_to_hubs(docs: DataFrame, members: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Verdicts (doc, hub, near) within the groups of ``members`` (doc, key), components, and documents left.

    One hub of each group is aligned with all its members: the document that shares most keys
    with others, as the text does that the others were made from.  Only documents of groups that
    are in several components then can still miss a link.
    """
    groups = members.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("last")).where("least < last")
    members = stored(members.join(stored(groups.select("key")), "key").select("doc", "key"))
    shared = members.groupBy("doc").agg(F.count(F.lit(1)).alias("shared"))
    most_shared = F.max_by("doc", F.struct("shared", -F.col("doc")))
    hubs = stored(members.join(stored(shared), "doc").groupBy("key").agg(most_shared.alias("hub")))
    pairs = members.join(hubs, "key").where("doc <> hub").select(F.greatest("doc", "hub").alias("doc"), F.least("doc", "hub").alias("hub"))
    verdicts = _aligned(docs, pairs, similarity)
    components = _components(verdicts)
    members = stored(_with_components(members, components))
    apart = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return verdicts, components, members.join(apart, "key").select("doc").distinct()


def shared_shingles(marks: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each two texts share, as a matrix of texts by texts."""
    n = len(marks)
    owner = np.repeat(np.arange(n), [len(own) for own in marks])
    _, column, held_by = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, owner, held_by = column[order], owner[order], held_by[column[order]]
    shared = np.zeros((n, n), dtype=np.float32)
    few = held_by <= MANY_TEXTS
    own, at = owner[few], column[few]
    for apart in range(1, int(held_by[few].max(initial=1))):
        same = np.flatnonzero(at[apart:] == at[:-apart])
        np.add.at(shared, (own[same], own[same + apart]), 1)
    shared += shared.T
    own, at = owner[~few], np.unique(column[~few], return_inverse=True)[1]
    for low in range(0, int(at.max(initial=-1)) + 1, 2048):
        inside = slice(*np.searchsorted(at, [low, low + 2048]))
        held = np.zeros((n, 2048), dtype=np.float32)
        held[own[inside], at[inside] - low] = 1
        shared += held @ held.T
    return shared


def joining_links(group: list[tuple], similarity: float) -> list[tuple[int, int]]:
    """Pairs of near-duplicates that join the texts of one group as far as they can be joined.

    ``group`` holds (place of the shared key, block, doc, component, words, keys).  Pairs that
    meet by an earlier key, or within one of two blocks, are left to other groups.
    """
    place, blocks, docs, components, words, keys = zip(*group)
    words = [np.frombuffer(own, dtype=np.uint32).astype(np.uint64) for own in words]
    marks = [labelled(shingle_hashes(own, SHINGLE_WORDS)) for own in words]
    sizes, shared = np.array([len(own) for own in marks]), shared_shingles(marks)
    near = shared >= (similarity - 1e-6) * (sizes[:, None] + sizes - shared)
    components, blocks, keys = np.array(components), np.array(blocks), np.array(keys)
    near &= components[:, None] != components
    if len(set(blocks.tolist())) > 1:
        near &= blocks[:, None] != blocks
    joined = {component: component for component in components.tolist()}

    def root(component: int) -> int:
        while joined[component] != component:
            joined[component] = component = joined[joined[component]]
        return component

    links = []
    for i, j in np.argwhere(np.triu(near, 1)).tolist():
        a, b = root(int(components[i])), root(int(components[j]))
        if a == b or (keys[i][: place[i]] == keys[j][: place[i]]).any():
            continue
        if aligned_within(words[i], words[j], int((1 - similarity) * max(len(words[i]), len(words[j])))):
            joined[a] = b
            links.append((docs[i], docs[j]))
    return links


def _compare(similarity: float):
    """Rows sorted by group (key, low, high) to links (doc, hub, near)."""

    def linked(group: list[tuple]) -> pa.RecordBatch:
        links = joining_links(group, similarity) if len(group) > 1 else []
        one, other = zip(*links) if links else ((), ())
        columns = [pa.array(one, pa.int64()), pa.array(other, pa.int64()), pa.array([True] * len(links), pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, names=["doc", "hub", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            for own, low, high, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (own, low, high) != key:
                    yield linked(group)
                    key, group = (own, low, high), []
                group.append(row)
        yield linked(group)

    return compare


def _link_the_rest(docs: DataFrame, ids: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Links (doc, hub, near) that join all near-duplicates in ``ids`` that are not joined yet."""
    texts = _texts_of(docs, ids).mapInArrow(_meetings, "doc_id bigint, n_words bigint, words binary, keys array<bigint>")
    texts = stored(texts.withColumnRenamed("doc_id", "doc"))
    met = stored(_with_components(texts.select("doc", "n_words", F.posexplode("keys").alias("place", "key")), components))
    groups = met.groupBy("key").agg(
        F.min("component").alias("a"), F.max("component").alias("b"),
        F.ceil(F.sum(F.col("n_words") + 1000) / BLOCK_WORDS).cast("int").alias("blocks"),
    )
    # a large group is dealt into blocks; each text goes to its block's meetings with all blocks
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (
        met.join(stored(groups.where("a < b").select("key", "blocks")), "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "place", "block", "doc", "component")
    )
    group = ["key", "low", "high"]
    return stored(
        dealt.join(texts.select("doc", "words", "keys"), "doc")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .select(*group, "place", "block", "doc", "component", "words", "keys")
        .mapInArrow(_compare(similarity), "doc bigint, hub bigint, near boolean")
    )


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, copy_of, group_id) for every row of ``docs`` (doc_id, text).

    ``copy_of`` is the smallest document with the same words, ``group_id`` the smallest one
    that links lead to: pairs whose shingle similarity is at least ``similarity`` and which
    no more than a share of 1 - ``similarity`` of the words, edited, turns into each other.
    A text that is null, empty or without words forms a group of its own, and so does a row
    without ``doc_id``.  Rows that repeat an id fall into one group if their words agree.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id bigint, same bigint, n_words bigint, keys array<bigint>"))
    worded = sketches.where("same IS NOT NULL AND doc_id IS NOT NULL")
    first = stored(worded.groupBy("same", "n_words").agg(F.min("doc_id").alias("copy_of"), F.min_by("keys", "doc_id").alias("keys")))

    members = stored(first.select(F.col("copy_of").alias("doc"), F.explode("keys").alias("key")))
    verdicts, components, left = _link_to_hubs(docs, members, similarity)
    # a text near to one of few shingles can have a little more
    short = first.where(F.col("n_words") < FEW_SHINGLES / similarity + SHINGLE_WORDS).select("copy_of")
    rest = stored(left.select(F.col("doc").alias("doc_id")).union(short).distinct())
    groups = _components(verdicts.union(_link_the_rest(docs, rest, components, similarity)))
    copies = first.select("same", "n_words", "copy_of").join(
        groups.withColumnRenamed("doc", "copy_of"), "copy_of", "left"
    )
    return (
        sketches.select("doc_id", "same", "n_words")
        .join(stored(copies), ["same", "n_words"], "left")
        .select(
            "doc_id",
            F.coalesce("copy_of", "doc_id").alias("copy_of"),
            F.coalesce("component", "copy_of", "doc_id").alias("group_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group.

    Rows without ``doc_id`` all stay.  Rows that repeat an id stay together.
    """
    groups = near_duplicate_groups(docs, similarity)
    copies = groups.where("group_id < doc_id").select("doc_id").distinct()
    return docs.join(stored(copies).hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("group_id"))
