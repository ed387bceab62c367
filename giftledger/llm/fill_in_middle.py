"""Documents rewritten for training a model to fill in a missing middle.

A text is cut between two of its lines into prefix, middle and suffix, and the parts are
put in another order with markers before them.  The last part is what the model learns to
write.  Places and orders follow from a hash of the document's id, so they never change.

The texts of a batch lie end to end in memory and are read as 64-bit words, eight bytes at
once.  Arithmetic on a word marks the bytes that end a line; counting the marks of all words
before it tells how many lines end before any place.  To find a given line end, its word is
looked up among these sums, and then its place among the marks of that word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.byte_level import pieces_by_size

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 7
TEXT_BYTES = 8 << 20
EVERY, LOW_BITS, HIGH_BIT = (np.uint64(0x0101010101010101 * byte) for byte in (0x01, 0x7F, 0x80))
ONE = np.uint64(1)


def line_end_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line feed."""
    other = words ^ (EVERY * np.uint64(ord("\n")))
    return ~(((other & LOW_BITS) + LOW_BITS) | other | LOW_BITS)


def character_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that starts a UTF-8 character."""
    return (words & ~(words << ONE) & HIGH_BIT) ^ HIGH_BIT


class MarkedBytes:
    """Marked bytes of a text by number: how many lie before a place, and where each one is."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count_before(self, places: np.ndarray) -> np.ndarray:
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        inside = np.append(self.marks, np.uint64(0))[word] & ((ONE << (byte * np.uint64(8))) - ONE)
        return self.before[word] + np.bitwise_count(inside)

    def place_of(self, numbers: np.ndarray) -> np.ndarray:
        """Places of the marked bytes with these numbers, from 0."""
        word = np.searchsorted(self.before, numbers, side="right") - 1
        marks, left = self.marks[word], numbers - self.before[word]
        for earlier in range(7):
            marks = np.where(left > earlier, marks & (marks - ONE), marks)
        lowest = marks & (~marks + ONE)
        return word * 8 + (np.bitwise_count(lowest - ONE) >> 3)


def _draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), dtype=">u4").reshape(-1, 4).astype(np.int64)


def _rearrange(seed: int, rate: int, suffix_first: int):
    markers = [marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE)]

    def rewritten(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
        _, offsets, buffer = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = memoryview(buffer or b"")[ends[0] : ends[-1]]
        low, high = ends[:-1] - ends[0], ends[1:] - ends[0]
        words = np.frombuffer(bytes(data) + bytes(-len(data) % 8), dtype="<u8")
        lines, characters = MarkedBytes(line_end_marks(words)), MarkedBytes(character_marks(words))

        first = lines.count_before(low)
        breaks = lines.count_before(high) - first
        # a last line without an end counts too
        n = breaks + ((high > low) & (lines.count_before(high) == lines.count_before(np.maximum(high - 1, low))))
        draws = _draws(batch.column(0).to_pylist(), seed)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)

        def place_after(units: np.ndarray) -> np.ndarray:
            ended = (units > 0) & (units <= breaks)
            out = np.where(units > 0, high, low)
            out[ended] = lines.place_of((first + units - 1)[ended]) + 1
            return out

        start, stop = place_after(cuts[:, 0]), place_after(cuts[:, 1])
        at = [characters.count_before(places) for places in (low, start, stop)]
        forms, outputs = [], []
        for a, b, c, d, (_, _, drawn, order) in zip(low.tolist(), start.tolist(), stop.tolist(), high.tolist(), draws.tolist()):
            text = bytes(data[a:d])
            if not text or drawn % 100 >= rate or any(marker in text for marker in markers):
                forms.append(PLAIN)
                outputs.append(text)
                continue
            prefix, middle, suffix = text[: b - a], text[b - a : c - a], text[c - a :]
            if order % 100 < suffix_first:
                forms.append(SUFFIX_FIRST)
                outputs.append(b"".join([markers[1], suffix, markers[0], prefix, markers[2], middle]))
            else:
                forms.append(PREFIX_FIRST)
                outputs.append(b"".join([markers[0], prefix, markers[1], suffix, markers[2], middle]))
        plain = np.array([form == PLAIN for form in forms], dtype=bool)
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(n),
                pa.array(forms, pa.string()),
                pa.array(at[1] - at[0], mask=plain),
                pa.array(at[2] - at[1], mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(rewritten, pieces_by_size(batches, 1, TEXT_BYTES))

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``n`` is the number of lines and ``output`` the new text.  Its ``form`` is ``psm`` (prefix,
    suffix, middle), in ``suffix_first`` percent of cases ``spm`` (suffix, prefix, middle), or
    ``plain``: the text as it was, without counts of characters.  Plain are texts that are null
    (then empty) or empty, texts that hold a marker, and all but ``rate`` percent of the others.
    Rows that repeat an id and a text come out alike; a null id is hashed as an empty one.
    Texts of any length are cut as a whole.  Other columns are not read.
    """
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select("doc_id", "text").mapInArrow(_rearrange(seed, rate, suffix_first), schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    # each marker stands in the output once
    between = lambda marker, following: F.substring_index(F.substring_index(head, marker, -1), following, 1)
    return F.when(form == PLAIN, output).otherwise(F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, PREFIX)))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the new text and of the one restored from it."""
    rearranged = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(original_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
