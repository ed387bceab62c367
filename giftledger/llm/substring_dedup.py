"""Removal of long word sequences that an earlier document already holds.

The documents form a De Bruijn graph whose edges are runs of 50 words: two edges follow
each other where they overlap in 49.  Most edges lie on paths without branches, and those
are compacted before anything is joined: all edges that share an anchor (see ``repeats``)
are one row, and equal paths of all documents one group with its first source.  Only where
paths with the same anchor branch are they opened into single edges again.  The first
source of each path or edge then tells which documents repeat it, and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm import repeats
from giftledger.llm.fingerprints import BYTE_VALUES, NOT_SPACE, word_hashes
from giftledger.llm.staging import stored

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def words_of(text: bytes) -> np.ndarray:
    return word_hashes(text, NOT_SPACE, BYTE_VALUES)


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, start, end) in words of every passage that starts in an earlier document too."""
    found = repeats.repeated_stretches(docs, words_of, window, anchor)
    paths = repeats.distinct_stretches(found)
    sources = paths.select("anchor", "content", F.col("doc_id").alias("first_doc"))
    known = found.join(sources.hint("merge"), ["anchor", "content"])
    whole = known.where("doc_id > first_doc").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end")
    )
    opened = repeats.with_texts(docs, repeats.branching(paths))
    edges = stored(opened.mapInArrow(repeats.windows_of(words_of, window), repeats.WINDOWS))
    first = edges.groupBy("one", "two").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = stored(first.where("first_doc < last_doc").drop("last_doc"))
    branches = stored(
        edges.join(later.hint("merge"), ["one", "two"])
        .where("doc_id > first_doc")
        .select("anchor", "content", "doc_id", "nth")
    )
    # a path may occur several times in its first document
    single = found.select("anchor", "content", "doc_id", "start").join(
        branches.hint("merge"), ["anchor", "content", "doc_id"]
    )
    at = F.col("start") + F.col("nth")
    return whole.union(single.select("doc_id", at.alias("start"), (at + window).alias("end")))


def _keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            words = (text or "").encode().split()
            gone = repeats.covered(len(words), spans)
            kept = [word for word, out in zip(words, gone) if not out] if gone.any() else words
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): the words of each document that are new in it.

    Words lie between ASCII white space.  Each word inside a run of ``window`` words that
    also starts in a document with a smaller ``doc_id`` goes; the rest is joined by single
    spaces.  Null, empty and blank texts have no words.  Rows without ``doc_id`` stay whole,
    and rows that repeat an id count as one document, which never repeats itself.
    """
    return repeats.with_spans(docs, repeated_spans(docs, window)).mapInArrow(_keep_first, KEPT)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of those that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
