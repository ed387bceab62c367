"""Search for benchmark passages in training documents.

Words are runs of ASCII letters, digits and all characters outside ASCII, with A to Z in
lower case.  Every run of 13 words of a benchmark item is a window; a shorter item is one
window as a whole.  The hashes of all windows are broadcast after a check of their number,
every word position of the documents is looked up in them, and each find is compared with
the window's words.  Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.line_dedup import ascii_lower
from giftledger.llm.staging import stored, without

WINDOW_WORDS = 13
# A document is contaminated when at least one word in so many lies in a window.
ONE_HIT_IN = 20
# Up to this many windows (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ADDED = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, -1), "")


def windows_at(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words, by its first word's position."""
    last = F.size(words) - length
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, length)))
    )


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(key, phrase, n_words, item_ids) of every distinct window; null texts have none."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    phrases = F.transform(
        F.sequence(F.lit(0), F.size("words") - length), lambda i: F.slice("words", i + 1, length)
    )
    return (
        words.select("item_id", F.explode(phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .select(F.xxhash64("phrase").alias("key"), "phrase", F.size("phrase").alias("n_words"), "item_ids")
    )


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_hit_in: int = ONE_HIT_IN,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """``docs`` with what each one shares with the benchmark.

    Adds ``hits`` (start and length in words of every window found), ``n_words``,
    ``n_hit`` (words inside any of them), ``n_items`` and ``items_sha256`` (the benchmark
    items found, sorted as strings and joined by commas) and ``contaminated``: at least one
    word is hit, and at least one in ``one_hit_in``.  A null or empty text has no words.
    Items without an id still contaminate but are not counted.  Rows that repeat an id and
    text get equal results; a row without ``doc_id`` is never found contaminated.  Columns
    that already have these names are replaced.
    """
    docs = without(docs, "hits", *ADDED)
    windows = stored(benchmark_windows(items, window_words))
    lengths = [row.n_words for row in windows.select("n_words").distinct().collect()]  # at most window_words
    keys = windows.select("key").distinct()
    if windows.count() <= broadcast_windows:
        keys = F.broadcast(keys)
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    by_length = [
        words.select(
            "doc_id",
            F.lit(length).alias("n_words"),
            F.posexplode(windows_at(F.col("words"), length)).alias("start", "key"),
        )
        for length in lengths or [window_words]
    ]
    matched = stored(
        reduce(DataFrame.unionByName, by_length)
        .join(keys, "key")
        .join(windows, ["key", "n_words"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", "n_words", "phrase", "item_ids"))).alias("__found"))
    )
    real = F.filter("__found", lambda hit: F.slice(F.col("__words"), hit.start + 1, hit.n_words) == hit.phrase)
    hits = F.col("hits")
    covered = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done.end, hit.start + hit.n_words).alias("end"),
            (done.n + F.greatest(F.lit(0), hit.start + hit.n_words - F.greatest(done.end, hit.start))).alias("n"),
        ),
        lambda done: done.n.cast("long"),
    )
    return (
        docs.join(matched, "doc_id", "left")
        .withColumn("__words", words_of(F.col("text")))
        .withColumn("__real", F.coalesce(real, F.array()))
        .withColumn("hits", F.transform("__real", lambda hit: F.struct(hit.start.alias("start"), hit.n_words.alias("n_words"))))
        .withColumn("__items", F.array_sort(F.array_distinct(F.flatten(F.transform("__real", lambda hit: hit.item_ids)))))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("n_hit", covered)
        .withColumn("n_items", F.size("__items").cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join("__items", ","), 256))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_hit_in >= F.col("n_words")))
        .select(*docs.columns, "hits", *ADDED)
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_contamination(docs, items).select("doc_id", *ADDED)
