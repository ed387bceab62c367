"""Corpus operations against brute force over small made-up documents."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftledger.llm import (
    chat_formatting,
    decontamination,
    embedding_dedup,
    language_id,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    substring_dedup,
    suffix_dedup,
)

SCHEMA = "doc_id bigint, text string, lang string, n_lines string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, copies, shared passages and lines, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = text(70), "This Line is in many documents."
    out = [(i, text(120) + "\n" + line + "\n" + text(30), "xx", "clash") for i in range(12)]
    out += [(20 + i, text(15 * i) + " " + passage + " " + text(9), "xx", None) for i in range(5)]
    out += [(30, out[3][1], "xx", None), (31, out[3][1].replace(words[0], words[1]), None, None), (32, text(9000), "xx", None)]
    return out + [(40, None, "xx", None), (41, "", None, None), (42, "  \n\t", "xx", None), (43, "a" * 700, "xx", None), (None, passage, "xx", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_passages_of_earlier_documents_go(docs, rows):
    words = {i: (text or "").split() for i, text, *_ in rows if i is not None}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    for row in substring_dedup.drop_repeated_passages(docs).where("doc_id IS NOT NULL").collect():
        own, gone = words[row.doc_id], set()
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < row.doc_id:
                gone.update(range(at, at + 50))
        assert row.text == " ".join(w for at, w in enumerate(own) if at not in gone)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_byte_strings_go(docs, rows, keep_first):
    raw = {i: (text or "").encode() for i, text, *_ in rows if i is not None}
    places = collections.defaultdict(list)
    for i in sorted(raw):
        for at in range(len(raw[i]) - 199):
            places[raw[i][at : at + 200]].append((i, at))
    gone = collections.defaultdict(set)
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i].update(range(at, at + 200))
    for row in suffix_dedup.drop_repeated_strings(docs, keep_first=keep_first).where("doc_id IS NOT NULL").collect():
        assert bytes(row.kept) == bytes(b for at, b in enumerate(raw[row.doc_id]) if at not in gone[row.doc_id])


def test_lines_of_many_documents_stay_in_the_last(docs):
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    with_line = [i for i, r in out.items() if r.text and "in many documents" in r.text]
    assert with_line == [30] or set(with_line) == {31}
    assert out[40].text == "" and out[40].n_lines == 1 and out[42].n_dropped == 0


def test_near_copies_share_a_group(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups[30] == groups[31] == 3
    assert all(group == i for i, group in groups.items() if i not in (30, 31))


def test_near_copies_are_found_in_a_crowd_that_shares_a_passage(spark):
    rng = random.Random(7)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = text(140)
    own = [text(50) for _ in range(150)]
    # every tenth text comes again with one word changed
    edited = {1000 + i: own[i][:25] + ["changed"] + own[i][26:] for i in range(0, 150, 10)}
    texts = dict(enumerate(own)) | edited
    docs = spark.createDataFrame([(i, " ".join(passage + words)) for i, words in texts.items()], "doc_id bigint, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i - 1000 if i in edited else i for i in texts}


def test_edited_copies_meet_through_a_text_in_the_middle(spark):
    rng = random.Random(11)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    def edited(words, places):
        return [f"{word}{rng.random()}"[2:] if at in places else word for at, word in enumerate(words)]

    # copies at 0 to 20 that are near the text at 10 only, and a chain whose neighbours alone are near
    original, chain = text(200), [text(200)]
    texts = {i: original if i == 10 else edited(original, {7 + 2 * i, 60 + 2 * i, 110 + 2 * i, 155 + 2 * i}) for i in range(21)}
    for step in range(12):
        chain.append(edited(chain[-1], {10 + 3 * step, 60 + 3 * step, 110 + 3 * step, 155 + 3 * step}))
    texts |= {100 + 5 * i % 13: words for i, words in enumerate(chain)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id bigint, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i // 100 * 100 for i in texts}


def test_short_texts_meet_in_spite_of_an_added_word(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "new a b c d e f g h i"), (4, "k l m n o p q r s"), (5, "j k l m n o p q r s"),
            (6, "a b c d"), (7, "a b c d e"), (8, "t u v w x y z"), (9, "t u v w x y z a")]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.group_id for r in groups.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}


def test_benchmark_windows_are_found(spark, docs, rows):
    item = " ".join(rows[14][1].upper().split()[-40:-20])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "zzz qqq")], "item_id bigint, text string")
    out = {r.doc_id: r for r in decontamination.mark_contamination(docs, items).collect()}
    plain = rows[14][1].translate(str.maketrans("", "", "\n")).split()
    assert out[22].n_hit in (20, 0) and len(plain) == out[22].n_words
    assert out[40].n_words == 0 and not out[40].contaminated


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcde" if i % 2 else "efghi"), "odd" if i % 2 else "even") for i in range(60)]
    rows += [(100, None, "odd"), (101, "12 34", None), (102, "", "even")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language_id.fit_languages(docs.where("doc_id < 40"))
    out = {r.doc_id: r for r in language_id.identify_languages(docs, models).collect()}
    assert all(out[i].lang_pred == ("odd" if i % 2 else "even") for i in range(60))
    assert all(out[i].lang_pred == "und" and out[i].score == 0 for i in (100, 101, 102))
    empty = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_packed_ids_are_the_documents_ids(docs, rows):
    specification = packing.read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(specification)
    pieces = packing.pack_documents(docs, specification, max_tokens=256).collect()
    parts, lengths = collections.defaultdict(dict), collections.Counter()
    for piece in pieces:
        parts[piece.doc_id][piece.start] = np.frombuffer(piece.ids, dtype="<u4").tolist()
        lengths[piece.sequence_id] += piece.length
    for i, text, *_ in rows:
        assert sum((parts[i][at] for at in sorted(parts[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())


def test_words_are_put_together_from_known_parts(monkeypatch):
    specification = packing.read_tokenizer("word_bpe_49k.json")
    tokenizer, known = Tokenizer.from_str(specification), packing.WordEncoder(specification)
    rng = random.Random(3)
    letters = "abcdefghinorstABCXYZ" + "".join(map(chr, range(0xC0, 0x100)))
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) + "".join(rng.choices("!'\"#&,._~<>|", k=rng.randint(0, 3))) for _ in range(4000)]
    words += ["don't", "we'll", "'s", "e\u0301te\u0301", "x<|endoftext|>", "İx", "a1b2", "語", "²", "ª", "\u0378"]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(300)] + words + ["", " ", "a\x1cb"]
    expected = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert known.direct and [np.frombuffer(ids, dtype="<u4").tolist() for ids in known(texts)] == expected
    asked = []
    monkeypatch.setattr(packing.WordEncoder, "_encode", lambda self, text: asked.append(text) or b"")
    known.clear()
    known(["Größe größe, GRÖSSE## größe##"])
    assert asked == [",", "##"]


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:15] + rng.normal(size=(15, 8)) * 0.1, base[:4], base[:2] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [1.0])]
    rows += [(94, [1.0, 2.0]), (95, [2.0, 4.0]), (96, [2.0, -1.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(near))
    for _ in near:
        label = np.array([label[row].min() for row in near])
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    out = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.vector_groups(frame, vectors_per_node=4).collect()}
    others = {i: (0, i) for i in (90, 91, 92, 93, 96)} | {94: (1, 94), 95: (1, 94)}
    assert out == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(near))} | others


def test_blocks_are_compared_without_a_shuffle_of_their_pairs(spark):
    blocks = spark.createDataFrame(
        [((node, part), [10 * node + part], [1], [1.0]) for node, part in [(0, 0), (0, 1), (1, 0), (2, 0)]],
        "block struct<node: bigint, part: bigint>, reps array<bigint>, copies array<bigint>, vectors array<double>",
    )
    near = spark.createDataFrame([(0, [0, 2]), (1, [1]), (2, [2])], "node bigint, near array<bigint>")
    pairs = embedding_dedup._near_blocks(blocks, near)
    found = sorted((r.left_reps[0], r.right_reps[0], r.same) for r in pairs.collect())
    assert found == [(0, 0, True), (0, 1, False), (0, 20, False), (1, 1, True), (1, 20, False), (10, 10, True), (20, 20, True)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange hashpartitioning" not in plan


def test_no_near_pair_is_lost_in_a_deep_tree():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6, 16))
    for spread in (0.4, 0.15, 0.05):
        vectors = np.repeat(vectors, 5, axis=0)
        vectors = vectors + rng.normal(size=vectors.shape) * spread
    unit = embedding_dedup.unit_rows(vectors)
    levels = embedding_dedup.cover_tree(unit, 200)
    near = unit @ levels[-1].T
    node, gap = near.argmax(axis=1), np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))
    radii = np.full(len(levels[-1]), -1.0)
    np.maximum.at(radii, node, gap)
    pairs = embedding_dedup.near_nodes(levels, radii, float(np.sqrt(2 - 2 * 0.95)))
    a, b = np.nonzero(unit @ unit.T >= 0.95)
    needed = {(min(x, y), max(x, y)) for x, y in zip(node[a].tolist(), node[b].tolist())}
    assert len(levels) >= 4 and len(set(pairs)) == len(pairs) < len(levels[-1]) * (len(levels[-1]) + 1) / 2
    assert needed <= set(pairs)


def test_every_speaker_gets_a_rendering(spark):
    # made-up chat turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, "ann", "Bye"), (None, 0, "ann", "x")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    out = {(r.assistant, r.segment): r for r in chat_formatting.rotate_perspectives(frame).collect()}
    assert set(out) == {("ann", 0), ("ann", 1), ("bob", 0), ("bob", 1)}
    own = out["ann", 0]
    assert [own.text[s.start : s.end] for s in own.learned] == ["Hi <||end|><|end|>\n"]
    assert own.text.startswith("<|system|>\nBe kind.<|end|>\n<|assistant|>\n") and "<|user bob|>\n<|end|>\n" in own.text


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/c/COPYING.md", "Licensed under CC BY 4.0"),
             ("a/b/c/y.txt", None), ("a/b/c/z.txt", "# Licensed under the Apache License, Version 2.0\ncode"), ("q.txt", ""), (None, "x")]
    out = {r.path: (r.licence, r.licence_from) for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert out["a/b/x.txt"] == ("MIT", "a/LICENSE") and out["a/b/c/y.txt"] == ("CC-BY-4.0", "a/b/c/COPYING.md")
    assert out["a/b/c/z.txt"] == ("Apache-2.0", "a/b/c/z.txt") and out["q.txt"] == out[None] == (None, None)


def test_licences_are_found_in_blocks_and_full_texts(spark):
    notice = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    files = [(f"{licence}/LICENSE", f"Copyright 2020 Ann Example\n\n{text}") for licence, text in license_scan.FULL_TEXTS]
    files += [(f"{licence}/x.txt", "text") for licence, _ in license_scan.FULL_TEXTS]
    files += [("gpl.py", f"# Made by Ann\n\n{notice}\n\nimport os"), ("apache.c", "/* Licensed under the Apache\n * License, Version 2.0 */\nint x;")]
    out = {r.path: r.licence for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert out == {path: path.split("/")[0] for path, _ in files if "/" in path} | {"gpl.py": "GPL-3.0", "apache.c": "Apache-2.0"}


def _best_notice(text, templates, similarity):
    """The highest cosine of a line or a run of related lines with a template, in plain Python."""
    split = lambda t: [w.strip(".-") for w in re.split(r"[^a-z0-9.-]+", t.lower()) if w.strip(".-")]
    bags = [collections.Counter(split(wording)) for _, wording in templates]
    idf = lambda w: math.log((len(bags) + 1) / max(1, sum(w in bag for bag in bags)))
    vector = lambda bag: {w: n * idf(w) for w, n in bag.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    lines = [bag for line in (text or "").split("\n") if (bag := collections.Counter(split(line)))]
    best = (0, "")
    for (licence, _), template in zip(templates, map(vector, bags)):
        related = [norm({w: x for w, x in vector(line).items() if w in template}) >= similarity * norm(vector(line)) - 1e-9 for line in lines]
        runs = [list(run) for mine, run in itertools.groupby(range(len(lines)), related.__getitem__) if mine]
        for run in runs + [[at] for run in runs for at in run]:
            own = vector(sum((lines[at] for at in run), collections.Counter()))
            best = max(best, (sum(x * template.get(w, 0) for w, x in own.items()) / norm(own) / norm(template), licence))
    return best if best[0] >= similarity else None


def test_notices_match_a_plain_search(spark):
    rng = random.Random(5)
    templates = license_scan.TEMPLATES
    texts = []
    for _ in range(150):  # made-up files: templates with words lost, added, repeated and wrapped
        words = " ".join(rng.choice(templates)[1] for _ in range(rng.randint(1, 2))).split()
        words = [w for w in words for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))]
        for _ in range(rng.randint(0, 6)):
            words.insert(rng.randint(0, len(words)), rng.choice(["code", "file", "the", "2019", "é"]))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\n# \n * "]) for w in words))
    files = [(f"f{n}", text, "x") for n, text in enumerate([*texts, None, "", "\n\n", "license " * 500])] + [("f0", texts[0], "y")]
    table = spark.createDataFrame(files, "path string, text string, version string")
    known = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, licence string, wording string")
    found = {row.path: row for row in license_scan.licence_notices(table, known).collect()}
    expected = {path: best for path, text, _ in files if (best := _best_notice(text, templates, license_scan.SIMILARITY))}
    assert set(found) == set(expected) and 30 < len(found) < 150
    for path, (score, licence) in expected.items():
        assert abs(found[path].score - score) < 1e-9
