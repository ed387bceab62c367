"""Token counts, token alignment and fill-in-the-middle against plain versions of each."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftledger.llm import fill_in_middle, token_alignment, token_counts
from giftledger.llm.byte_level import byte_alphabet
from giftledger.llm.packing import read_tokenizer

SCHEMA = "doc_id bigint, text string, n_tokens string, output double"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: words, marks, white space and scripts at random, and odd rows."""
    rng = random.Random(8)
    parts = ["the", " The", "it's", "'s", "'ll", "we've", " ", "  ", "\n", "\n\n", "\t", "12345", "½", "é", "漢字", "🙂", " ", "ß", "...", "--", "<|endoftext|>", "</s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["", None, "a" * 3000, " ".join(rng.choices(parts, k=4000)), "<P>x\ny", "one\ntwo\nthree", "\n", "x▁y", "  two", texts[0]]
    return [*enumerate(texts), (0, texts[1]), (None, "no id\nhere")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "clash", 0.5) for i, text in rows], SCHEMA).repartition(3).cache()


def test_counts_equal_the_tokenizers(docs, rows):
    specification = read_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(specification)
    expected = collections.Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert collections.Counter(map(tuple, token_counts.count_tokens(docs, specification).collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), specification).count() == 0


def test_counts_stay_right_when_states_are_dropped(monkeypatch, rows):
    monkeypatch.setattr(token_counts, "KNOWN_TRANSITIONS", 1_000)
    specification = read_tokenizer("byte_bpe_50k.json")
    texts = [text or "" for _, text in rows] + ["".join(random.Random(2).choices("abcdefgh", k=9_000))]
    found = token_counts.CountingTransducer(specification)(texts)
    assert found.tolist() == [len(x.ids) for x in Tokenizer.from_str(specification).encode_batch(texts, add_special_tokens=False)]


def plain_middle(i, text):
    """The same rewriting with a regular expression and string slices."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    a, b, _, order = (int(digits[k : k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return i, len(lines), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return i, len(lines), form, len(prefix), len(middle), output


def test_middles_are_cut_between_lines_and_restored(docs, rows):
    found = fill_in_middle.fill_in_middle(docs).withColumn("text", fill_in_middle.original_text(F.col("output"), F.col("form")))
    expected = collections.Counter((*plain_middle(i, text or ""), text or "") for i, text in rows)
    assert collections.Counter(map(tuple, found.collect())) == expected
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def plain_alignments(rows):
    """Tokens laid out byte by byte: (links, groups) of each row."""
    a = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=token_alignment.read_model("piece_bpe_32k.model"))
    alphabet, out = byte_alphabet(), []
    for _, text in rows:
        tokens_a = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        name = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        tokens_b = [(i, name(i)) for i in b.encode(text or "")]
        if not text or any(b"".join(own for _, own in side) != f" {text}".encode() for side in (tokens_a, tokens_b)):
            out.append(([], ""))
            continue
        owner = lambda side: [(at, i) for at, (i, own) in enumerate(side) for _ in own]
        cells = list(zip(owner(tokens_a), owner(tokens_b)))
        links = [(x[1], y[1]) for x, y in dict.fromkeys(cells)]
        groups, held_a, held_b = [], [], []
        for at, (x, y) in enumerate(cells):
            following = cells[at + 1] if at + 1 < len(cells) else (None, None)
            if x != following[0]:
                held_a.append(str(x[1]))
            if y != following[1]:
                held_b.append(str(y[1]))
            if x != following[0] and y != following[1]:
                groups.append(",".join(held_a) + "|" + ",".join(held_b))
                held_a, held_b = [], []
        out.append((links, ";".join(groups)))
    return out


@pytest.mark.parametrize("common_pairs", [0, 20, 1 << 18])
def test_alignments_equal_tokens_laid_out_byte_by_byte(docs, rows, common_pairs):
    model = token_alignment.read_model("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(docs, read_tokenizer("byte_bpe_50k.json"), model)
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    counts = token_alignment.pair_counts(aligned, 32_000)
    scores = token_alignment.link_scores(aligned, counts, "row", common_pairs)
    found = aligned.join(scores, "row").select("doc_id", "groups", "n_groups", "n_links", "n_best", "count_sum")

    plain = plain_alignments(rows)
    held = collections.Counter(pair for links, _ in plain for pair in set(links))
    most = collections.defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = collections.Counter(
        (i, groups, groups.count("|"), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
        for (i, _), (links, groups) in zip(rows, plain)
    )
    assert collections.Counter(map(tuple, found.collect())) == expected


def test_alignment_of_an_empty_table(docs):
    model = token_alignment.read_model("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(docs.limit(0), read_tokenizer("byte_bpe_50k.json"), model).withColumn("row", F.lit(1).cast("long"))
    assert token_alignment.link_scores(aligned, token_alignment.pair_counts(aligned, 32_000), "row").count() == 0
