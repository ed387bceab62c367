"""Removal of lines that many documents repeat, such as menus, notices and templates.

A line's key is the line without white space at its ends and with A to Z in lower case.
Keys are compared as 64-bit hashes, so among n distinct keys a line is mistaken for another
with probability n / 2**64.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.staging import stored, without

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, every other character as it is.

    The fast built-in is the same for texts of ASCII alone.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_lines(text: Column) -> Column:
    """Lines between line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_chars: int) -> Column:
    """One hash per line, null where the key has fewer than ``min_chars`` code points."""
    keys = F.transform(ascii_keys(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


def ascii_keys(text: Column) -> Column:
    return split_lines(ascii_lower(text))


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """(key, last_doc) of every line key found in at least ``min_docs`` documents.

    Each document counts a key once and the counts are combined before the shuffle, so a
    line that most documents hold costs no more than a rare one.
    """
    keys = docs.select("doc_id", F.explode(F.array_distinct(line_hashes(F.col("text"), min_chars))).alias("key"))
    return (
        keys.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
        .select("key", "last_doc")
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` code points that at least ``min_docs`` rows hold stays
    only in the largest ``doc_id`` with it, there with all its lines; shorter and rarer
    lines always stay.  Null and empty texts count as one empty line and come out empty.
    Every row counts as a document; rows that repeat an id and text get equal results.  A
    row without ``doc_id`` keeps all its lines.  Other columns pass through, apart from
    those named like the new ones.
    """
    docs = without(docs, "n_lines", "n_dropped")
    common = stored(repeated_lines(docs, min_docs, min_chars))
    held = docs.select("doc_id", F.posexplode(line_hashes(F.col("text"), min_chars)).alias("line", "key"))
    dropped = stored(
        held.where(F.col("key").isNotNull())
        .join(common, "key")
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("__dropped"))
    )
    lines, cut = F.col("__lines"), F.col("__cut")
    # what lies between two dropped lines stays: one slice for each gap
    gaps = F.transform(
        F.sequence(F.lit(0), F.size(cut) - 2), lambda i: F.slice(lines, cut[i] + 2, cut[i + 1] - cut[i] - 1)
    )
    return (
        docs.join(dropped.hint("merge"), "doc_id", "left")
        .withColumn("__lines", split_lines(F.col("text")))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"))
        .withColumn("__cut", F.concat(F.array(F.lit(-1)), F.col("__dropped"), F.array(F.size("__lines"))))
        .withColumn(
            "text",
            F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
                F.array_join(F.flatten(gaps), "\n")
            ),
        )
        .select(*docs.columns, "n_lines", "n_dropped")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
