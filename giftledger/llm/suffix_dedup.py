"""Removal of long byte strings that occur more than once, by suffix order.

Anchors (see ``repeats``) bring together the places that can share a string of 200 bytes.
Stretches that recur as a whole are known from their hashes.  The others are laid end to
end in the order of the corpus, and their suffixes sorted by the first 200 bytes, by
doubling the length that is compared.  The longest previous factor of a suffix reaches 200
bytes if the next smaller or previous smaller position in that order starts the same string.
As ties keep the order of positions, that is the neighbour before it, and the neighbour
after it is the next copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm import repeats
from giftledger.llm.fingerprints import BYTE_VALUES
from giftledger.llm.staging import stored

WINDOW_BYTES = 200
ANCHOR_BYTES = 48
# Anchors in more stretches than this are compared through hashes of their windows instead.
SORTED_TOGETHER = 5_000
SORTED_BYTES = 2 << 20
PIECES = "anchor bigint, doc_id bigint, start bigint, piece binary"
KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def bytes_of(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def suffix_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Ranks of all suffixes by their first bytes, as many as the last doubling up to ``length``."""
    ranks, done = data.astype(np.int64), 1
    while done * 2 <= length:
        following = np.concatenate([ranks[done:] + 1, np.zeros(min(done, len(ranks)), dtype=np.int64)])
        ranks = np.unique(ranks * (int(ranks.max()) + 2) + following, return_inverse=True)[1]
        done *= 2
    return ranks, done


def earlier_and_later(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start: does its string of ``length`` bytes also begin at an earlier, a later one?"""
    ranks, done = suffix_ranks(data, length)
    keys = ranks[starts] * (int(ranks.max()) + 1) + ranks[starts + length - done]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, later = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _cut_pieces(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                raw = text.encode()
                rows = [
                    (p["anchor"], doc_id, p["start"], raw[p["start"] : p["start"] + p["windows"] + window - 1])
                    for p in places
                ]
                kinds = [pa.int64()] * 3 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    names=["anchor", "doc_id", "start", "piece"],
                )

    return cut


def _sort_suffixes(window: int, keep_first: bool):
    """Pieces in the order of anchors and sources to the (doc_id, start, end) that repeat."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(row[3] for row in rows), dtype=np.uint8)
        lengths = np.array([len(row[3]) for row in rows])
        counts = lengths - window + 1
        piece = np.repeat(np.arange(len(rows)), counts)
        nth = np.arange(len(piece)) - (np.cumsum(counts) - counts)[piece]
        earlier, later = earlier_and_later(data, nth + (np.cumsum(lengths) - lengths)[piece], window)
        found = np.flatnonzero(earlier if keep_first else earlier | later)
        # neighbouring finds in a piece are one span
        apart = (np.diff(found) > 1) | (np.diff(piece[found]) > 0)
        first, last = found[np.append(True, apart)[: len(found)]], found[np.append(apart, True)[: len(found)]]
        doc_ids, starts = (np.array([row[i] for row in rows])[piece[first]] for i in (1, 2))
        columns = [doc_ids, starts + nth[first], starts + nth[last] + window]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield search(rows)

    return sort


def repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, keep_first: bool = False) -> DataFrame:
    """(doc_id, start, end) in bytes of every string of ``window`` bytes that occurs again.

    With ``keep_first`` the first occurrence in the order of ``doc_id`` and start is left out.
    """
    found = repeats.repeated_stretches(docs, bytes_of, window, ANCHOR_BYTES)
    distinct = repeats.distinct_stretches(found)
    copied = distinct.where("seen > 1").select(
        "anchor", "content", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start")
    )
    whole = found.join(copied.hint("merge"), ["anchor", "content"])
    if keep_first:
        whole = whole.where("doc_id <> first_doc OR start <> first_start")
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))

    branches = repeats.branching(distinct)
    pieces = repeats.with_texts(docs, branches.where(F.col("branches") <= SORTED_TOGETHER)).mapInArrow(
        _cut_pieces(window), PIECES
    )
    matches = (
        pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
            _sort_suffixes(window, keep_first), "doc_id bigint, start bigint, end bigint"
        )
    )
    crowded = branches.where(F.col("branches") > SORTED_TOGETHER)
    if crowded.take(1):
        windows = stored(
            repeats.with_texts(docs, crowded).mapInArrow(repeats.windows_of(bytes_of, window), repeats.WINDOWS)
        ).withColumn("start", F.col("start") + F.col("nth"))
        ends = windows.groupBy("one", "two").agg(
            F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last")
        )
        again = windows.join(stored(ends.where("first < last")).hint("merge"), ["one", "two"])
        if keep_first:
            again = again.where(F.struct("doc_id", "start") > F.col("first"))
        matches = matches.union(again.select("doc_id", "start", (F.col("start") + window).alias("end")))
    return whole.union(matches)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            raw = (text or "").encode()
            gone = repeats.covered(len(raw), spans)
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes() if runs else raw
            rows.append((doc_id, len(raw), len(raw) - len(kept), runs, kept))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, keep_first: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each document without repeated strings.

    Texts are UTF-8 bytes, so ``kept`` may end inside a character.  Every byte goes that lies
    in a string of ``window`` bytes which also starts anywhere else, in the same document or
    another; with ``keep_first`` the first occurrence stays.  Null and empty texts have no
    bytes.  Rows without ``doc_id`` stay whole; ids are taken to be unique.
    """
    return repeats.with_spans(docs, repeated_strings(docs, window, keep_first)).mapInArrow(_keep_rest, KEPT)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed, in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
