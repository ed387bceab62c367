"""Hashes of words and of word or byte sequences, computed with numpy inside Spark tasks.

Sequence hashes are polynomials modulo 2**64 over well mixed 64-bit values, mixed again.
"""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
# Text is hashed in pieces of about this many bytes, cut between words.
PIECE = 1 << 20
ASCII_SPACES = b"\t\n\x0b\x0c\r "


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose outputs look random (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_bytes() -> np.ndarray:
    """True for ASCII letters and digits and for every byte of a character outside ASCII."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((b"0", b"9"), (b"a", b"z"), (b"A", b"Z")):
        table[first[0] : last[0] + 1] = True
    table[128:] = True
    return table


def _not_space() -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(ASCII_SPACES)] = False
    return table


WORD_BYTES, NOT_SPACE = _word_bytes(), _not_space()
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def word_hashes(text: bytes, word_bytes: np.ndarray = WORD_BYTES, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """One hash for each run of word bytes, in order."""
    out, low = [], 0
    while low < len(text):
        high = low + PIECE
        while high < len(text) and word_bytes[text[high]]:
            high += 1
        data = np.frombuffer(text, dtype=np.uint8, offset=low, count=min(high, len(text)) - low)
        edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            lengths = ends - starts
            inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            at = inside + np.repeat(starts, lengths)
            terms = values[data[at]] * powers(int(lengths.max()))[inside]
            out.append(mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths)))
        low = high
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def shingle_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` units; of all units if there are fewer, but some."""
    length = min(length, len(units))
    if not length:
        return units
    if length == len(units):
        return mix((units * powers(length)).sum(keepdims=True))
    total = np.zeros(len(units) - length + 1, dtype=np.uint64)
    for i, power in enumerate(powers(length)):
        total += units[i : len(units) - length + 1 + i] * power
    return mix(total)
