"""Token counts of texts by a tokenizer that is compiled into a finite-state transducer.

A byte-level tokenizer cuts a text into words and joins the bytes of each word into tokens.
How many tokens the first bytes of a word make depends on little: the last token of a
word's beginning is the one suffix that is a token and that the tokenizer would not have
joined with the token before it.  So a state of the transducer holds, for every place from
which a longer token could still reach on, the token that ends there and how many tokens
fewer there are.  Reading a byte leads to one next state and emits the change in the number
of tokens.  States are compiled when a text first needs them and kept for later tasks.

Texts are laid end to end and cut into chunks that are read in step, one byte of every chunk
at a time.  A word's start leads to the same state whatever came before.  So a chunk maps all
incoming states to one outgoing state, except for the bytes before its first word start.  A
scan over the chunks finds the state that reaches those bytes, and they are read at the end.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftledger.llm.byte_level import pieces_by_size, token_bytes
from giftledger.llm.packing import read_tokenizer

TOKEN_LIMIT = 1024
TEXT_BYTES = 4 << 20
CHUNK_BYTES = 512
# Beyond this many transitions only the states in use are kept.
KNOWN_TRANSITIONS = 400_000
TABLE_BITS = 21
TABLE_SLOTS, SLOT_SHIFT, SPREAD = 1 << TABLE_BITS, 32 - TABLE_BITS, 0x9E3779B1
FREE = 0xFFFFFFFF
STATE = np.uint32(0xFFFFFF00)
OTHER, LETTER, NUMBER, SPACE, NOT_SEEN = range(5)
# After an apostrophe that starts a word, these letters end it.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


class CountingTransducer:
    """A hash table of transitions, grown on demand: (state, byte) to the next state and the change.

    Transitions are looked up for many chunks at once.  A key is 256 times the state's number
    plus the byte; a value is 256 times the next state's number plus the change modulo 256.
    """

    START, UNKNOWN = 0, 1

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        added = [token["content"] for token in json.loads(specification)["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.kinds = np.full(0x110000, NOT_SEEN, dtype=np.uint8)
        # a tree of the tokens' bytes: children by node and byte, and the token that ends at a node
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        for token, i in token_bytes(specification).items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = i
        self.inner = {key >> 8 for key in self.children}
        self.apart = functools.lru_cache(maxsize=1 << 18)(self._apart)
        self.forget()

    def forget(self) -> None:
        """Back to the start state and the one that stands for bytes whose state is not known yet."""
        start = ((0, -1, 0),)
        self.states, self.numbers = [start, ()], {start: self.START}
        self.keys = np.full(TABLE_SLOTS, FREE, dtype=np.uint32)
        self.values = np.zeros(TABLE_SLOTS, dtype=np.uint32)
        self.transitions = 0
        for byte in range(256):
            self.insert(self.UNKNOWN << 8 | byte, self.UNKNOWN << 8)

    def bounded(self, values: np.ndarray) -> np.ndarray:
        """``values`` as they are, or with new numbers for their states after all others were dropped."""
        if self.transitions < KNOWN_TRANSITIONS:
            return values
        numbers, places = np.unique(values >> np.uint32(8), return_inverse=True)
        kept = [self.states[number] for number in numbers.tolist()]
        self.forget()
        for state in kept:
            if state and self.numbers.setdefault(state, len(self.states)) == len(self.states):
                self.states.append(state)
        renumbered = [self.numbers[state] if state else self.UNKNOWN for state in kept]
        return np.array(renumbered, dtype=np.uint32)[places] << np.uint32(8)

    def insert(self, key: int, value: int) -> None:
        slot = (key * SPREAD & 0xFFFFFFFF) >> SLOT_SHIFT
        while self.keys[slot] != FREE:
            slot = (slot + 1) % TABLE_SLOTS
        self.keys[slot], self.values[slot] = key, value
        self.transitions += 1

    def _apart(self, one: int, other: int) -> bool:
        """Whether the tokenizer keeps two neighbouring tokens apart; -1 is the start of a word."""
        found = self.tokenizer.model.tokenize(self.names.get(one, "") + self.names[other])
        return [token.id for token in found] == [i for i in (one, other) if i >= 0]

    def compile(self, key: int) -> None:
        """Adds the transition from a state by a byte."""
        byte, token, change, longer = key & 255, -1, 0, []
        for node, last, fewer in self.states[key >> 8]:
            node = self.children.get(node << 8 | byte)
            if node is not None:
                own = self.token_at[node]
                if token < 0 <= own and self.apart(last, own):
                    token, change = own, fewer + 1
                if node in self.inner:
                    longer.append((node, last, fewer))
        reached = (*((node, last, fewer - change) for node, last, fewer in longer), (0, token, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.insert(key, number << 8 | change & 255)

    def follow(self, keys: np.ndarray) -> np.ndarray:
        """The values of transitions, which are compiled where they are missing."""
        slots = (keys * np.uint32(SPREAD)) >> np.uint32(SLOT_SHIFT)
        values, left = self.values.take(slots), np.flatnonzero(self.keys.take(slots) != keys)
        while len(left):
            at = slots[left]
            found = self.keys[at]
            for key in np.unique(keys[left[found == FREE]]).tolist():
                self.compile(key)
            found = self.keys[at]
            hit = found == keys[left]
            values[left[hit]] = self.values[at[hit]]
            left = left[~hit]
            slots[left] = (slots[left] + 1) % TABLE_SLOTS
        return values

    def kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the tokenizer itself tells code points apart."""
        kinds = self.kinds[points]
        if kinds.max(initial=0) == NOT_SEEN:
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[kinds == NOT_SEEN]).tolist():
                alike = (kind for kind, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(cut(sample + chr(point))) == 1)
                self.kinds[point] = next(alike, SPACE)
            kinds = self.kinds[points]
        return kinds

    def word_starts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """True where a word starts; ``first`` marks the first code point of each text."""
        kinds = self.kinds_of(points)
        space = kinds == SPACE
        after_space, ends_text = np.roll(space, 1), np.roll(first, -1)
        # the last of several spaces belongs to what follows
        parts = ~after_space | ~(np.roll(space, -1) | ends_text)
        starts = np.where(space, parts, np.where(after_space, np.roll(points, 1) != ord(" "), kinds != np.roll(kinds, 1))) | first
        quotes = np.flatnonzero((points == ord("'")) & starts)
        for ending in ENDINGS if len(quotes) else ():
            places = quotes[quotes + len(ending) < len(points)]
            for i, letter in enumerate(ending, 1):
                places = places[(points[places + i] == ord(letter)) & ~first[places + i]]
            starts[places + 1] = False
            after = places + len(ending) + 1
            starts[after[after < len(points)]] = True
        return starts

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The change in the number of tokens at each byte; the first one must start a word."""
        chunks = -(-len(data) // CHUNK_BYTES)
        rows = lambda x: np.ascontiguousarray(np.pad(x, (0, chunks * CHUNK_BYTES - len(x))).reshape(chunks, CHUNK_BYTES).T)
        symbols, goes_on = rows(data), rows(~starts)
        emitted = np.empty(symbols.shape, dtype=np.int8)
        values = np.full(chunks, self.UNKNOWN << 8, dtype=np.uint32)
        for i in range(CHUNK_BYTES):
            values = self.follow((self.bounded(values) & STATE) * goes_on[i] | symbols[i])
            emitted[i] = values.astype(np.int8)
        emitted = emitted.T.reshape(-1)[: len(data)]
        # chunks with a word start send on one state; it reads what precedes the next word start
        for chunk in np.flatnonzero(values >> 8 != self.UNKNOWN).tolist():
            at = (chunk + 1) * CHUNK_BYTES
            while at < len(data) and not starts[at]:
                values = self.bounded(values)
                values[chunk] = self.follow(values[chunk : chunk + 1] & STATE | data[at])[0]
                emitted[at] = values[chunk].astype(np.int8)
                at += 1
        return emitted

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        # added tokens count as one each and part the text around them
        parts = [self.added.split(text) for text in texts]
        counts = np.array([len(own) - 1 for own in parts], dtype=np.int64)
        flat = [(i, part) for i, own in enumerate(parts) for part in own if part]
        if not flat:
            return counts
        owners, pieces = zip(*flat)
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        first = np.zeros(len(points), dtype=bool)
        first[np.cumsum([0, *map(len, pieces[:-1])])] = True
        starts = self.word_starts(points, first)
        widths = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
        offsets = np.cumsum(widths) - widths
        at_bytes = np.zeros(int(offsets[-1] + widths[-1]), dtype=bool)
        at_bytes[offsets[starts]] = True
        emitted = self.changes(np.frombuffer("".join(pieces).encode(), dtype=np.uint8), at_bytes)
        np.add.at(counts, list(owners), np.add.reduceat(emitted, offsets[first], dtype=np.int64))
        return counts


@functools.lru_cache(maxsize=1)
def transducer(specification: str) -> CountingTransducer:
    """One transducer for each Python process, which serves many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CountingTransducer(specification)


def _count(specification):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = transducer(specification.value)
        for batch in pieces_by_size(batches, 2, TEXT_BYTES):
            found = counted([text or "" for text in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found)], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the text of a byte-level tokenizer file.  Added tokens that stand in a
    text count as one token each.  A null or empty text has none.  Texts of any length are
    read whole, in chunks.  Other columns are not read; repeated rows are counted each.
    """
    specification = docs.sparkSession.sparkContext.broadcast(tokenizer)
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(_count(specification), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it is over 1024 tokens long."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = count_tokens(docs, read_tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
