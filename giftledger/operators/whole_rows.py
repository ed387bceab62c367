"""Comparing whole rows in tasks of even size."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def by_whole_row(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of up to ``rows`` rows, dealt out so that equal rows meet in one task.

    An aggregation over all columns keeps about every row it reads.  After this its tasks are
    bounded by ROWS_PER_TASK, not by the size of the files or the number of shuffle partitions.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *df.columns)
