"""The stages of the corpus pipeline on small made-up corpora."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score double, n_lines string, hits int, n_words string"


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: a repeated line, a near copy, a benchmark passage, and texts without letters."""
    rng = random.Random(6)
    item, line = text(rng, 40), "this line is in many documents"
    texts = [f"{text(rng, 80)}\n{line}\n{text(rng, 40)}" for _ in range(5)]
    texts += [texts[1] + " more", f"{text(rng, 30)} {item}", None, "", "12 34"]
    return item, line, dict(enumerate(texts))


def run_stages(spark, docs, folder):
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {row.doc_id: row for row in docs.collect()}
    return kept, corpus_pipeline.STAGES[-1][1](spark, docs, folder)


@pytest.mark.parametrize("lang", ["xx", None])
def test_stages_decide_and_leave_other_columns_alone(spark, scratch, corpus, lang):
    item, line, texts = corpus
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, t, lang if i else None, len(t or ""), 0.25, "lines", i, "words") for i, t in texts.items()]
    kept, packed = run_stages(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert set(kept["language"]) == set(kept["lines"]) == set(range(7))
    assert {row.lang for row in kept["language"].values()} == {lang}
    assert [i for i, row in kept["lines"].items() if line in row.text] == [5]
    assert set(kept["near_duplicates"]) == {0, 1, 2, 3, 4, 6} and set(kept["benchmarks"]) == set(range(5))
    for i, row in kept["benchmarks"].items():
        assert (row.score, row.n_lines, row.hits, row.n_words) == (0.25, "lines", i, "words") and row.n_chars == len(row.text)
    assert {row.doc_id for row in packed.collect()} == set(range(5))


def test_an_empty_corpus_passes_through(spark, scratch):
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    kept, packed = run_stages(spark, docs, scratch)
    assert not any(kept.values()) and packed.count() == 0
