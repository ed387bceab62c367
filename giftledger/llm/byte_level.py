"""What byte-level tokenizer files hold: their alphabet, their tokens as bytes, their settings."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Such tokenizers cut a text into words by this pattern before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it is printable, else one after U+00FF."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(specification: str) -> dict[bytes, int]:
    """The tokens of a tokenizer file, without added ones, as the bytes they stand for.

    A file of another kind is an error: only byte-level tokens that are cut by the usual
    pattern and not normalised first have such bytes.
    """
    settings = json.loads(specification)
    cut = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut["add_prefix_space"]:
        raise ValueError("not a plain byte-level tokenizer")
    alphabet = byte_alphabet()
    added = {token["content"] for token in settings["added_tokens"]}
    vocabulary = settings["model"]["vocab"].items()
    return {bytes(alphabet[c] for c in token): i for token, i in vocabulary if token not in added}


def pieces_by_size(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of one column, and of one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield batch.slice(low, high - low)
