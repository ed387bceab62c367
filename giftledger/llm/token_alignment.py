"""Alignment of two tokenizers' tokens over the same texts, and how their tokens go together.

Each text is encoded twice.  The tokens' byte lengths, summed up, tell where tokens end.  A
full outer join of both sets of ends gives the stretches between neighbouring ends; each one
lies in one token of either side and so is one overlapping pair of tokens, a link.  Where both
sides end, a group of tokens ends.

All of this happens on whole Arrow columns: lists are flattened, ends are joined and pairs are
counted by Arrow's own operators.  Spark adds the counts of all batches up.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.byte_level import SPLIT_PATTERN, pieces_by_size, token_bytes
from giftledger.llm.packing import read_tokenizer
from giftledger.llm.staging import stored

TEXT_BYTES = 2 << 20
# The most frequent pairs, this many at most, are sent to all tasks; the others are joined.
COMMON_PAIRS = 1 << 18
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers, and by token id: bytes, their number, and how the id is written in a group."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: pa.Array
    bytes_b: pa.Array
    written: pa.Array

    @property
    def size_b(self) -> int:
        return len(self.bytes_b)


@functools.lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """``byte_level`` is the text of a tokenizer file, ``pieces`` a sentencepiece model in base 64."""
    ranks = token_bytes(byte_level)
    of_id = {i: token for token, i in ranks.items()}
    model = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(pieces))

    def piece(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    bytes_a = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
    bytes_b = [piece(i) for i in range(model.get_piece_size())]
    # the first token of a text, a later one in its group, and the first of a later group or other side
    written = [f"{mark}{i}" for marks, n in ((("", ",", ";"), len(bytes_a)), (("", ",", "|"), len(bytes_b))) for mark in marks for i in range(n)]
    return TokenizerPair(
        tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}),
        model,
        pa.array(bytes_a, pa.binary()),
        pa.array(bytes_b, pa.binary()),
        pa.array(written, pa.string()),
    )


def _listed(ids: list[np.ndarray | list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = np.concatenate([np.asarray(own, dtype=np.int32) for own in ids]) if ids else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(ends, flat)


def _without_other_bytes(pair: TokenizerPair, texts: list[bytes], a: pa.ListArray, b: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """Both lists, emptied where the tokens' bytes don't join to the text."""
    right = np.ones(len(texts), dtype=bool)
    for ids, table in ((a, pair.bytes_a), (b, pair.bytes_b)):
        joined = table.take(pc.list_flatten(ids)).cast(pa.large_binary())
        places = np.frombuffer(joined.buffers()[1], dtype=np.int64)[ids.offsets.to_numpy()]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        right &= [data[low:high] == text for text, low, high in zip(texts, places.tolist(), places[1:].tolist())]
    if right.all():
        return a, b
    keep = lambda ids: _listed([own.values.to_numpy() if ok else [] for own, ok in zip(ids, right)])
    return keep(a), keep(b)


def _ends(ids: pa.ListArray, table: pa.Array, name: str) -> pa.Table:
    """The tokens of one side by the place where each ends, counted through all texts."""
    flat = pc.list_flatten(ids)
    lengths = pc.binary_length(table).take(flat).cast(pa.int64())
    return pa.table({"end": pc.cumulative_sum(lengths), name: flat, f"doc_{name}": pc.list_parent_indices(ids).cast(pa.int64())})


def _sums(values: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(docs, weights=values, minlength=n).astype(np.int64)


def _group_texts(pair: TokenizerPair, ends_a: np.ndarray, ends_b: np.ndarray, ids: tuple, docs: np.ndarray, n: int) -> pa.Array:
    """Every text's groups, written as ``a1,a2|b1;a3|b2,b3``.

    ``ends_a`` and ``ends_b`` tell which links end a token of either side.
    """
    both = ends_a & ends_b
    group = np.cumsum(both) - both
    count_a, count_b = np.cumsum(ends_a), np.cumsum(ends_b)
    # tokens of either side up to each group's end
    until_a, until_b = np.append(0, count_a[both]), np.append(0, count_b[both])
    place = np.arange(len(docs))
    codes = np.zeros(len(ids[0]) + len(ids[1]), dtype=np.int64)
    new_doc = np.diff(docs, prepend=-1) != 0
    starts_doc = new_doc[np.append(0, place[both][:-1] + 1)] if both.any() else new_doc
    of_a, of_b = group[ends_a], group[ends_b]
    order_a, order_b = np.arange(len(of_a)), np.arange(len(of_b))
    mark_a = np.where(order_a == until_a[of_a], np.where(starts_doc[of_a], 0, 2), 1)
    mark_b = np.where(order_b == until_b[of_b], 2, 1)
    size_a = len(pair.bytes_a)
    codes[order_a + until_b[of_a]] = mark_a * size_a + ids[0]
    codes[order_b + until_a[of_b + 1]] = 3 * size_a + mark_b * pair.size_b + ids[1]
    joined = pair.written.take(pa.array(codes))
    tokens = _sums(ends_a, docs, n) + _sums(ends_b, docs, n)
    places = np.frombuffer(joined.buffers()[1], dtype=np.int32)[np.append(0, np.cumsum(tokens))]
    return pa.StringArray.from_buffers(n, pa.py_buffer(places.copy()), joined.buffers()[2])


def aligned_batch(pair: TokenizerPair, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    n = len(texts)
    a = _listed([pair.a.encode_to_numpy(" " + text, disallowed_special=()) if text else [] for text in texts])
    b = _listed(pair.b.encode(texts, num_threads=1) if n else [])
    a, b = _without_other_bytes(pair, [f" {text}".encode() if text else b"" for text in texts], a, b)

    links = _ends(a, pair.bytes_a, "a").join(_ends(b, pair.bytes_b, "b"), "end", join_type="full outer", use_threads=False).sort_by("end")
    ends_a, ends_b = (links[side].is_valid().to_numpy() for side in "ab")
    docs = pc.coalesce(links["doc_a"], links["doc_b"])
    # a link lies in the tokens of both sides that end next
    in_a, in_b = (pc.fill_null_backward(links[side].combine_chunks()).cast(pa.int64()) for side in "ab")
    pairs = pa.table({"doc": docs, "pair": pc.add(pc.multiply(in_a, pair.size_b), in_b)})
    counted = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    of_doc = docs.to_numpy()
    lists = np.append(0, np.cumsum(np.bincount(counted["doc"].to_numpy(), minlength=n))).astype(np.int32)
    listed = [pa.ListArray.from_arrays(lists, counted[name].combine_chunks()) for name in ("pair", "count_all")]
    flat = (pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy())
    columns = [doc_ids, *(pa.array(_sums(x, of_doc, n)) for x in (ends_a, ends_b, ends_a & ends_b, np.ones(len(of_doc))))]
    columns += [_group_texts(pair, ends_a, ends_b, flat, of_doc, n), *listed]
    return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """The tokens of every text of ``docs`` (doc_id, text) by two tokenizers, side by side.

    Side a is a byte-level tokenizer, given by the text of its file, and reads the text after a
    space; side b is a sentencepiece model that adds this space itself.  The strings of special
    tokens are plain text.  Columns: the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links; ``groups`` as ``a1,a2|b1;a3|b2,b3``, ids in order; ``pairs``, the distinct linked ids as
    a * (size of b) + b, and how many ``times`` each is linked.

    A text that is null or empty, or that one side changes, has no tokens.  Texts are read whole,
    repeated rows each on their own.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((byte_level, base64.b64encode(pieces).decode()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files.value)
        for batch in pieces_by_size(batches, 1, TEXT_BYTES):
            yield aligned_batch(pair, batch.column(0), [text or "" for text in batch.column(1).to_pylist()])

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pairs) to (pair, documents), counted for each batch."""
    for batch in batches:
        held = pa.table({"pair": pc.list_flatten(batch.column(0))})
        counted = held.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counted.rename_columns(["pair", "documents"]).combine_chunks().to_batches()


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best): how many rows of ``aligned`` hold each pair linked.

    ``best`` tells that no other partner of the pair's a-token is linked to it in more rows.
    """
    counts = stored(
        aligned.select("pairs").mapInArrow(_partial_counts, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))
    )
    token = F.floor(F.col("pair") / size_b)
    # one row for each token of the vocabulary at most
    most = counts.groupBy(token.alias("a")).agg(F.max("documents").alias("most"))
    return stored(counts.join(F.broadcast(most), token == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def _common_pairs(counts: DataFrame, limit: int) -> pa.Table:
    """All pairs in at least 2**k rows, for the smallest k that leaves no more than ``limit``."""
    power = F.floor(F.log2("documents"))
    sizes = dict(counts.groupBy(power.alias("power")).count().collect())
    least, total = max(sizes, default=0) + 1, 0
    for k in sorted(sizes, reverse=True):
        total += sizes[k]
        if total > limit:
            break
        least = k
    return counts.where(power >= least).toArrow()


def link_scores(aligned: DataFrame, counts: DataFrame, key: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """(key, n_best, count_sum): sums of ``counts`` over the links of each row of ``aligned``.

    ``n_best`` counts the links of best pairs; ``count_sum`` adds up the documents of all.  Pairs
    that very many rows hold would crowd single tasks in a join; these are looked up in place.
    """
    common = aligned.sparkSession.sparkContext.broadcast(_common_pairs(counts, common_pairs))

    def looked_up(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = pc.list_parent_indices(batch.column(1)).to_numpy()
        pairs, times = pc.list_flatten(batch.column(1)), pc.list_flatten(batch.column(2)).to_numpy()
        return rows, pairs, times, pc.index_in(pairs, common.value["pair"].combine_chunks())

    def common_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _, times, place = looked_up(batch)
            sums = []
            for name in ("best", "documents"):
                weight = pc.fill_null(common.value[name].combine_chunks().cast(pa.int64()).take(place), 0).to_numpy()
                total = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(total, rows, weight * times)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums], names=[key, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pairs, times, place = looked_up(batch)
            rare = place.is_null()
            columns = [batch.column(0).take(pa.array(rows)).filter(rare), pairs.filter(rare), pa.array(times).filter(rare)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "pair", "times"])

    links = aligned.select(key, "pairs", "times")
    rare = links.mapInArrow(others, f"{key} bigint, pair bigint, times bigint").join(counts, "pair")
    rare = rare.groupBy(key).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    sums = links.mapInArrow(common_sums, f"{key} bigint, n_best bigint, count_sum bigint").union(rare)
    return sums.groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def read_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = read_model("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_tokens(docs, read_tokenizer("byte_bpe_50k.json"), model).withColumn("groups_sha256", digest)
    aligned = stored(aligned.drop("groups").withColumn("row", F.monotonically_increasing_id()))
    counts = pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    return aligned.join(link_scores(aligned, counts, "row"), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
