"""Exact global ranks and equal-count tiles without sending every row to one task.

A plain ``row_number()`` or ``ntile()`` over an unpartitioned window moves the whole
input into a single partition.  Instead the rows are range-partitioned on a total
order, numbered inside each partition, and shifted by the row counts of all earlier
partitions.  Only the per-partition counts (one row per partition) are broadcast.
The numbered rows are checkpointed so the sampled range boundaries and the row
numbers stay fixed for every later use, even if an executor is lost.

Tiles need no ranks, only the rows at which one tile ends and the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.sources.tables import shared_dir

POSITION = "_position"
TOTAL = "_total"
TARGET_ROWS_PER_PARTITION = 2_000_000
# Half the width of the band of ranks in which a tile's end is looked for.
BAND = 0.001


def _partitions_for(df: DataFrame, rows: int, partitions: int | None) -> int:
    if partitions is not None:
        return max(1, int(partitions))
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, configured, -(-rows // TARGET_ROWS_PER_PARTITION))


def _materialised(df: DataFrame) -> tuple[DataFrame, int]:
    """The input checkpointed (lineage cut, computed once) and its row count."""
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    base = df.checkpoint(eager=True)
    return base, base.count()


def with_positions(
    df: DataFrame,
    order: list[Column],
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``_position`` (1 to n in ``order``) and ``_total`` (n).

    ``order`` must be a total order: append a unique key as the last tie-break, so that
    the result does not depend on partitioning.  Rows are range-partitioned into ``partitions`` ranges (default: the session's shuffle
    partitions, raised to keep about two million rows per range).
    """
    base, rows = _materialised(df)
    return _ranged_positions(base, order, _partitions_for(base, rows, partitions))


def _ranged_positions(df: DataFrame, order: list[Column], n_parts: int) -> DataFrame:
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(every) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(F.lit(1))).alias(TOTAL),
    )
    local = F.col("_rowid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(POSITION, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_rowid", "_offset")
    )


def _cut_points(df: DataFrame, keys: dict[str, Column], unique: str, tiles: int) -> dict[str, list[tuple[int, int]]]:
    """Per key, the last (key, unique) of every tile but the last one, exactly.

    An approximate percentile gives a narrow band of values around each cut.  The rows below a
    band are counted and only those inside it are sorted, so each task sorts a small share.
    """
    n = df.count()
    if not n:
        return {name: [] for name in keys}
    size, extra = divmod(n, tiles)
    ranks = [max(1, min(n, size * tile + min(tile, extra))) for tile in range(1, tiles)]
    # one number orders both parts; far apart values may share it, which widens a band a little
    coarse = {name: key.cast("double") * F.lit(2.0**32) + F.lit(2.0**31) + F.col(unique) for name, key in keys.items()}
    shares = [min(1.0, max(0.0, rank / n + shift)) for rank in ranks for shift in (-BAND, BAND)]
    found = df.select(
        *(F.percentile_approx(value, shares, round(4 / BAND)).alias(name) for name, value in coarse.items())
    ).first()
    bands = [(name, rank, *found[name][2 * i : 2 * i + 2]) for name in keys for i, rank in enumerate(ranks)]
    below = df.select(*(F.count_if(coarse[name] < low).alias(str(i)) for i, (name, _, low, _) in enumerate(bands))).first()
    inside = F.array(
        *(
            F.when(coarse[name].between(low, high), F.struct(F.lit(i).alias("band"), keys[name].alias("key"), F.col(unique).alias("unique")))
            for i, (name, _, low, high) in enumerate(bands)
        )
    )
    targets = F.element_at(F.lit([rank - below[i] for i, (_, rank, _, _) in enumerate(bands)]), F.col("band") + 1)
    place = F.row_number().over(Window.partitionBy("band").orderBy("key", "unique"))
    rows = df.select(F.explode(F.array_compact(inside)).alias("row")).select("row.*").withColumn("place", place)
    cuts = {row.band: (row.key, row.unique) for row in rows.where(F.col("place") == targets).collect()}
    return {name: [cuts[i] for i, band in enumerate(bands) if band[0] == name] for name in keys}


def with_tiles(df: DataFrame, keys: dict[str, Column], unique: str, tiles: int = 5) -> DataFrame:
    """Adds one column per entry of ``keys``: equal-count tiles in ascending order, as SQL NTILE.

    Keys are whole numbers; ties go by ``unique``, an INT that no two rows share.  The input is computed once; then ``tiles`` - 1 cut points per key decide every row.
    """
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    base = df.checkpoint()
    number = F.col(unique)

    def tile(key: Column, cuts: list[tuple[int, int]]) -> Column:
        later = [((key > value) | ((key == value) & (number > last))).cast("long") for value, last in cuts]
        return sum(later, F.lit(1).cast("long"))

    found = _cut_points(base, keys, unique, tiles)
    return base.select("*", *(tile(key, found[name]).alias(name) for name, key in keys.items()))
