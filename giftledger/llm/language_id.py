"""Language identification by prediction by partial matching (PPM) over bytes.

Every language gets a tree of byte contexts, at most two bytes deep, with the counts of
the bytes that followed each context in all training texts.  A text's score under a
language is its exact code length: a byte costs ``-log2(count / (total + distinct))`` in the
longest context that has seen it, and every context that has not adds the cost of an
escape, ``-log2(distinct / (total + distinct))``.  The counts are frozen before scoring, so
the cost of every byte after every context is tabulated once and scoring is a table lookup.

Bytes are folded first: ASCII letters to lower case, digits to one symbol, punctuation to
another, white space and control characters to a third; other bytes stay as they are.  So
the tables are bounded by the alphabet, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from giftledger.llm.staging import without

UNDETERMINED = "und"
SPACE, DIGIT, PUNCTUATION, FIRST_LETTER, FIRST_HIGH = 0, 1, 2, 3, 29
SYMBOLS = FIRST_HIGH + 128
# Bytes counted or scored at a time; bounds the memory of a task.
BLOCK_BYTES = 1 << 20
COUNT_BYTES = 8 << 20


def _folding() -> np.ndarray:
    table = np.full(256, PUNCTUATION, dtype=np.uint8)
    table[:33] = SPACE
    table[127] = SPACE
    table[ord("0") : ord("9") + 1] = DIGIT
    for first in (ord("a"), ord("A")):
        table[first : first + 26] = np.arange(FIRST_LETTER, FIRST_LETTER + 26)
    table[128:] = np.arange(FIRST_HIGH, FIRST_HIGH + 128)
    return table


FOLDING = _folding()


@dataclass(frozen=True)
class LanguageModels:
    """Frozen code lengths: ``bits[row_of[context] * SYMBOLS + symbol, language]``."""

    languages: list[str]
    row_of: np.ndarray
    bits: np.ndarray


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, code, n): how often each symbol followed each two-symbol context."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def counted(lang: str) -> pa.RecordBatch:
        # two spaces before each text stand for the context of its first bytes
        data = FOLDING[np.frombuffer(b"  " + b"  ".join(waiting.pop(lang)), dtype=np.uint8)].astype(np.int32)
        sizes.pop(lang)
        counts = np.bincount((data[:-2] * SYMBOLS + data[1:-1]) * SYMBOLS + data[2:])
        codes = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(counts[codes], pa.int64())],
            names=["lang", "code", "n"],
        )

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            raw = text.as_py()
            waiting.setdefault(lang, []).append(raw)
            sizes[lang] = sizes.get(lang, 0) + len(raw)
            if sizes[lang] >= COUNT_BYTES:
                yield counted(lang)
    for lang in list(waiting):
        yield counted(lang)


def _escape_chain(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with these counts, given those in the next shorter contexts."""
    total = counts.sum(axis=-1, keepdims=True)
    distinct = (counts > 0).sum(axis=-1, keepdims=True)
    whole = np.maximum(total + distinct, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / whole, distinct / whole * shorter))


def fit_languages(texts: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Context trees of every language in ``lang``, from all rows with a text and a language.

    Rows where either is null are left out; a table without such rows gives no language.
    The driver receives one count per language and seen symbol triple.
    """
    rows = texts.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    )
    counts = (
        rows.mapInArrow(_count_trigrams, "lang string, code bigint, n bigint")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    contexts = np.unique(counts["code"].to_numpy(dtype=np.int64) // SYMBOLS)
    # rows 0 to SYMBOLS - 1 serve unseen pairs, by their last symbol alone
    row_of = np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS)
    row_of[contexts] = np.arange(SYMBOLS, SYMBOLS + len(contexts), dtype=np.int32)
    bits = np.empty(((SYMBOLS + len(contexts)) * SYMBOLS, max(1, len(languages))), dtype=np.float32)
    for k, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        code, n = own["code"].to_numpy(dtype=np.int64), own["n"].to_numpy(dtype=np.float64)
        deep = np.zeros((len(contexts), SYMBOLS))
        deep[np.searchsorted(contexts, code // SYMBOLS), code % SYMBOLS] = n
        shallow = np.zeros((SYMBOLS, SYMBOLS))
        np.add.at(shallow, (code // SYMBOLS % SYMBOLS, code % SYMBOLS), n)
        alone = _escape_chain(shallow.sum(axis=0), np.full(SYMBOLS, 1 / SYMBOLS))
        one = _escape_chain(shallow, alone)
        two = _escape_chain(deep, one[contexts % SYMBOLS])
        bits[:, k] = -np.log2(np.concatenate([one, two])).ravel()
    return LanguageModels(languages, row_of, bits)


def code_lengths(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Bits of each text under each language; null and empty texts cost nothing."""
    data = np.frombuffer(b"".join(b"  " + (t or b"") for t in texts.cast(pa.binary()).to_pylist()), dtype=np.uint8)
    lengths = np.array([len(t) if t is not None else 0 for t in texts.cast(pa.binary()).to_pylist()], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 2)])
    total = np.zeros((len(lengths), models.bits.shape[1]))
    for low in range(2, len(data), BLOCK_BYTES):
        high = min(len(data), low + BLOCK_BYTES)
        symbols = FOLDING[data[low - 2 : high]].astype(np.int32)
        rows = models.row_of[symbols[:-2] * SYMBOLS + symbols[1:-1]]
        cost = models.bits[rows * SYMBOLS + symbols[2:]]
        first, last = np.searchsorted(starts, [low, high - 1], side="right") - 1
        inside = np.arange(first, last + 1)
        # the two spaces before each text only serve as context
        for lead in (0, 1):
            at = starts[inside] + lead - low
            cost[at[(at >= 0) & (at < high - low)]] = 0
        cuts = np.maximum(starts[inside] - low, 0)
        total[inside] += np.add.reduceat(cost, cuts, axis=0, dtype=np.float64)
    return total


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row.

    The prediction is the language with the shortest code length (the first by name on a
    tie) and the score its posterior probability under equal priors.  A text that is null
    or has no letter, and any text when no language was learned, gets ``und`` and 0.0.
    Columns that already have these names are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(models)
    at = len(docs.columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        for batch in batches:
            has_letter = batch.column(at + 1).to_numpy(zero_copy_only=False).astype(bool)
            bits = code_lengths(batch.column(at), frozen)
            best = bits.argmin(axis=1)
            behind = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000.0)
            posterior = 1.0 / np.exp2(-behind).sum(axis=1)
            known = has_letter & bool(frozen.languages)
            names = [frozen.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(names, pa.string()), pa.array(np.where(known, posterior, 0.0), pa.float64())],
                names=[*batch.schema.names[:at], "lang_pred", "score"],
            )

    schema = StructType(
        [*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # the text goes in once more under a fixed position, whatever the other columns are
    return docs.select("*", F.col(text).alias("__text"), letters.alias("__letters")).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    models = fit_languages(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
