"""Intermediate results that a job reads more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from giftledger.sources.tables import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder beside the session's checkpoints and reads it back.

    Later steps then neither repeat the work nor depend on the executors that did it, and
    the planner knows the size of what it joins.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names in any letter case, so that new ones can take them."""
    taken = {name.lower() for name in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])
