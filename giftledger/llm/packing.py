"""Packing of documents into token sequences of fixed length, similar documents together.

Each document gets a vector: its token ids are hashed to fixed random directions and
averaged.  The vectors have few dimensions, so a Hilbert curve through their space gives
every document one sort key, and neighbours on the curve are neighbours in the space.  The
documents are range-sorted by that key and laid end to end, cut wherever a sequence is full.

Only the last sequence of a partition can fall short.  Its tokens are cut once more into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftledger.llm.byte_level import byte_alphabet
from giftledger.llm.fingerprints import GOLDEN, mix
from giftledger.llm.staging import stored

MAX_TOKENS = 2048
END_ID = 1
DIMENSIONS, BITS = 6, 10
# A task keeps the ids of this many distinct words at most, then starts afresh.
KNOWN_WORDS = 700_000
ENCODED_CHARS = 1 << 20
# Python's split() also cuts at these, which the tokenizer takes for ordinary characters.
ODD_SPACES = "\x1c\x1d\x1e\x1f"
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordEncoder(dict):
    """Token ids of texts, for tokenizers that drop white space and never look across it.

    Words recur, so each is encoded when it is first looked up and then known.  Most are Latin
    letters with marks after them.  If the tokenizer folds case and parts letters from marks,
    such a word is put together from its lower-case letters and its marks, which recur more
    often, and the tokenizer's model takes the letters directly, which is several times faster.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, specification: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(specification)
        of_byte = {byte: character for character, byte in byte_alphabet().items()}
        # ASCII letters stand for themselves
        self.letters = {point: "".join(of_byte[b] for b in chr(point).encode()) for point in range(0xC0, 0x100)}
        self.direct = True
        samples = ["Abcdefghijklm", "nopqrstuvwXYZ.", "Thing,", "as", "Größe", "ÀÉÎÕÜÝÞàéîõüýþÿ", "it'", "Done!?", "a_"]
        self.direct = [self[x] for x in samples] == [self._encode(x) for x in samples]
        self.clear()

    def __missing__(self, word: str) -> bytes:
        parts = self.PLAIN.fullmatch(word) if self.direct else None
        if not parts:
            ids = self._encode(word)
        elif parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            found = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype="<u4").tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = ([] if any(c in text for c in ODD_SPACES) else text.split() for text in texts)
        return [b"".join(map(self.__getitem__, own)) if own or not text else self._encode(text) for own, text in zip(words, texts)]


@functools.lru_cache(maxsize=1)
def encoder(specification: str) -> WordEncoder:
    """One encoder for each Python process, which serves many tasks."""
    return WordEncoder(specification)


def directions(ids: np.ndarray) -> np.ndarray:
    """A fixed random direction for each token id, with coordinates between -1 and 1."""
    seeds = (ids.astype(np.uint64)[:, None] + np.uint64(1)) * GOLDEN + np.arange(DIMENSIONS, dtype=np.uint64)
    return (mix(seeds) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 23) - np.float32(1)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer points (rows, coordinates under 2**bits) on a Hilbert curve.

    Works on all rows at once: from the highest bit down, the curve's reflections and
    swaps are undone, and the Gray code that remains is interleaved into one number.
    """
    x = points.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(x.shape[1]):
            upper = (x[:, axis] & bit) != 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, axis]) & below)
            x[:, 0] ^= np.where(upper, below, swap)
            x[:, axis] ^= swap
    for axis in range(1, x.shape[1]):
        x[:, axis] ^= x[:, axis - 1]
    turned = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned[:, None]
    keys = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(x.shape[1]):
            keys = keys << 1 | (x[:, axis] >> level & 1)
    return keys


def _encode_documents(specification, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(specification.value)
        table = directions(np.arange(encoded.tokenizer.get_vocab_size()))
        end = np.array([end_id], dtype="<u4").tobytes()

        def finished(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            ids = [own + end for own in encoded(texts)]
            middles = np.array([table[np.frombuffer(own, dtype="<u4")].mean(axis=0) for own in ids])
            cells = np.minimum((middles + 1) / 2 * (1 << BITS), (1 << BITS) - 1)
            narrow = [np.frombuffer(own, dtype="<u4").astype("<u2").tobytes() if len(table) <= 1 << 16 else own for own in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(hilbert_keys(cells, BITS)), pa.array(narrow, pa.binary())],
                names=["doc_id", "place", "ids"],
            )

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= ENCODED_CHARS:
                    yield finished(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield finished(doc_ids, texts)

    return encode


def _fill_sequences(max_tokens: int, kind: str):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ids of sequences: the partition in the high bits, a counter in the low ones
        first = TaskContext.get().partitionId() << 40
        full, held, sequence, used = [], [], 0, 0

        def table(pieces: list) -> pa.RecordBatch:
            doc_ids, starts, ids, totals, sequences, offsets = zip(*pieces)
            columns = [doc_ids, starts, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], totals]
            columns += [[first + s for s in sequences], offsets]
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [part.split()[0] for part in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(raw.as_py(), dtype=kind)
                start = 0
                while start < len(ids):
                    taken = ids[start : start + max_tokens - used]
                    held.append((doc_id, start, taken, len(ids), sequence, used))
                    start, used = start + len(taken), used + len(taken)
                    if used == max_tokens:
                        full += held
                        held, sequence, used = [], sequence + 1, 0
                if len(full) >= 1000:
                    yield table(full)
                    full = []
        left, size, at = used, 0, 0
        for doc_id, start, ids, total, _, _ in held:
            while len(ids):
                if at == size:
                    size, at, sequence = 1 << (left.bit_length() - 1), 0, sequence + 1
                    left -= size
                taken, ids = ids[: size - at], ids[size - at :]
                full.append((doc_id, start, taken, total, sequence, at))
                start, at = start + len(taken), at + len(taken)
        if full:
            yield table(full)

    return fill


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``max_tokens`` tokens.

    ``tokenizer`` is the text of a tokenizer file.  Every document is its token ids and then
    ``end_id``; a null or empty text is ``end_id`` alone.  One row per piece: ``doc_id``,
    ``start`` in the document, ``length``, ``ids`` (little-endian, 32 bits each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Every sequence is full
    or as long as a power of two.  Rows that repeat an id are packed like any others.
    """
    spark = docs.sparkSession
    specification = spark.sparkContext.broadcast(tokenizer)
    encoded = stored(
        docs.select("doc_id", "text").mapInArrow(
            _encode_documents(specification, end_id), "doc_id bigint, place bigint, ids binary"
        )
    )
    kind = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    order = ["place", "doc_id", F.xxhash64("ids")]
    return (
        encoded.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "ids")
        .mapInArrow(_fill_sequences(max_tokens, kind), PIECES)
    )


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece's place, with a checksum in place of its ids."""
    pieces = pack_documents(docs, read_tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
