"""A corpus of documents made ready for training, stage by stage.

Every stage takes the documents that the one before it kept.  All but the last return the
columns of the input, and the last returns the places of the documents in token sequences.
A stage changes only the columns that its docstring names.  Columns of any other name pass
through as they are, also where an operation uses that name for a result of its own.

Rows that repeat an id are documents of their own, except that near-duplicates of one id stay
or go together.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from giftledger.llm.staging import stored


OTHERS = "__other_columns"


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in one, so that results can take any name."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(F.lit(True).alias(OTHERS), *others).alias(OTHERS))


def _put_back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs``, taken from ``found``, with those in ``changed`` replaced."""
    inner = found.schema[OTHERS].dataType.fieldNames()
    value = lambda name: F.col(OTHERS).getField(name) if name in inner else F.col(name)
    return found.select(*((changed[name] if name in changed else value(name)).alias(name) for name in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognised language, which fills ``lang`` where it is null.

    Texts that are null or hold no letter go.  If no document has a language, none can be
    learned; then all texts with letters stay, and ``lang`` stays null.
    """
    models = language_id.fit_languages(docs)
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(_set_aside(docs, "doc_id", "text", "lang"), models)
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return _put_back(found, docs, lang=F.coalesce("lang", "lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share: ``text``, and its length in ``n_chars``.

    A null text becomes an empty one.
    """
    found = line_dedup.drop_repeated_lines(_set_aside(docs, "doc_id", "text"))
    return _put_back(found, docs, n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates; texts without words all stay."""
    return near_duplicates.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no more than traces of benchmark items."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.mark_contamination(_set_aside(docs, "doc_id", "text"), items)
    return _put_back(found.where(~F.col("contaminated")), docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in sequences of 2048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
