"""Exact search for long repeated passages, without a row for every position.

A passage is a window of consecutive units (words or bytes).  Every window holds an anchor:
the one of its short runs of units with the smallest hash.  Equal windows have the same
anchor at the same place, so only documents that share an anchor can share a window.
Neighbouring windows mostly have their anchor in common; such a stretch of windows is one
row, with a hash of all it covers.  Whole stretches that recur are thus found by grouping,
and single windows need a look only where one anchor lies in different stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.fingerprints import BASE, mix, powers
from giftledger.llm.staging import stored

# Windows looked at together; bounds the memory for long texts.
PIECE = 1 << 17
PLACE = np.uint64((1 << 20) - 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SOURCE = "doc_id bigint, start bigint, windows bigint"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from minima within blocks."""
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def stretches(units: np.ndarray, window: int, anchor: int) -> list[tuple[np.ndarray, ...]]:
    """(anchor hash, content hash, first window, number of windows) of all stretches."""
    out = []
    for low in range(0, len(units) - window + 1, PIECE):
        part = units[low : low + PIECE + window - 1]
        power, inverse = _power_tables(window)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(part * power[: len(part)])])
        short = mix((sums[anchor:] - sums[:-anchor]) * inverse[: len(part) - anchor + 1])
        marked = short & ~PLACE | np.arange(len(short), dtype=np.uint64)
        at = (sliding_minimum(marked, window - anchor + 1) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at))
        content = (sums[last + window - 1] - sums[first]) * inverse[first]
        out.append((short[at[first]], mix(content + (last - first).astype(np.uint64)), first + low, last - first))
    return out


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(window: int) -> tuple[np.ndarray, np.ndarray]:
    if window not in _TABLES:
        _TABLES[window] = powers(PIECE + window), powers(PIECE + window, INVERSE)
    return _TABLES[window]


def repeated_stretches(docs: DataFrame, units_of: Callable[[bytes], np.ndarray], window: int, anchor: int) -> DataFrame:
    """(anchor, content, doc_id, start, windows) of all stretches whose anchor occurs again."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if doc_id is not None and text.is_valid:
                    for part in stretches(units_of(text.as_py()), window, anchor):
                        found.append(part)
                        ids.append(np.full(len(part[0]), doc_id, dtype=np.int64))
            if found:
                anchors, contents, starts, counts = (np.concatenate(column) for column in zip(*found))
                columns = [anchors.view(np.int64), contents.view(np.int64), np.concatenate(ids), starts, counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["anchor", "content", "doc_id", "start", "windows"]
    # found twice rather than stored: a row for every stretch takes half the space of the texts
    every = docs.select("doc_id", "text").mapInArrow(find, f"anchor bigint, content bigint, {SOURCE}")
    again = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    return stored(every.join(again.hint("merge"), "anchor"))


def distinct_stretches(repeated: DataFrame) -> DataFrame:
    """One row per content: its first place, and how often it occurs."""
    return stored(
        repeated.groupBy("anchor", "content")
        .agg(F.count(F.lit(1)).alias("seen"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
        .select("anchor", "content", "seen", "first.*")
    )


def branching(distinct: DataFrame) -> DataFrame:
    """The stretches whose anchor also lies in other stretches, with the number of those."""
    shared = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("branches")).where("branches > 1"))
    return stored(distinct.join(shared, "anchor"))


def with_texts(docs: DataFrame, stretches_: DataFrame) -> DataFrame:
    """(text, places): every document with branching stretches, which ``places`` lists."""
    places = stretches_.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("places")
    )
    return docs.select("doc_id", "text").join(stored(places).hint("merge"), "doc_id").select("doc_id", "text", "places")


def window_hashes(units: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window of a stretch."""
    out = []
    for salt in (0, 1):
        values = mix(units + np.uint64(salt))
        power, inverse = _power_tables(window)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * power[: len(values)])])
        out.append(mix((sums[window:] - sums[:-window]) * inverse[: len(values) - window + 1]))
    return out[0], out[1]


def windows_of(units_of: Callable[[bytes], np.ndarray], window: int):
    """For documents with places: a row for each window in them."""
    names = ["one", "two", "anchor", "content", "doc_id", "start", "nth"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                units, rows = units_of(text.encode()), []
                for place in places:
                    own = units[place["start"] : place["start"] + place["windows"] + window - 1]
                    one, two = window_hashes(own, window)
                    same = [place["anchor"], place["content"], doc_id, place["start"]]
                    fixed = [np.full(len(one), value, dtype=np.int64) for value in same]
                    rows.append([one.view(np.int64), two.view(np.int64), *fixed, np.arange(len(one))])
                columns = [pa.array(np.concatenate(column)) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return split


WINDOWS = "one bigint, two bigint, anchor bigint, content bigint, doc_id bigint, start bigint, nth bigint"


def covered(length: int, spans: list[dict] | None) -> np.ndarray:
    """True for every unit inside any of the spans (start and end)."""
    steps = np.zeros(length + 1, dtype=np.int64)
    if spans:
        np.add.at(steps, [span["start"] for span in spans], 1)
        np.add.at(steps, [span["end"] for span in spans], -1)
    return np.cumsum(steps[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans): all documents, each with the spans found in it."""
    found = stored(
        spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return docs.select("doc_id", "text").join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans")
