"""Parquet input and a small versioned table store for the layer outputs.

Stored tables are never overwritten in place.  Each build writes its tables into fresh
version folders, ``<root>/<table>/version=<version>``, and then publishes them together by
writing one manifest, ``<root>/_manifests/<version>``.  Readers resolve a table through
the newest manifest that lists it.  So a build that stops part way publishes nothing,
the previous set of tables stays current and consistent, and a rerun replaces the whole
set at once.  Old version folders stay on disk until an operator removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from giftledger.schemas import BRONZE_COLUMNS

MANIFESTS = "_manifests"

_MANIFEST_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("seq", LongType()),
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("covers", StringType()),
    ]
)


class TableNotFound(RuntimeError):
    """Raised when a stored table was never published under a store root."""


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table; a missing path fails here, before anything is written."""
    return spark.read.parquet(path)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines in the bronze column order."""
    return read_parquet(spark, path).select(*BRONZE_COLUMNS)


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows written into the plan itself, so that no Python worker starts for them.

    Without rows the optimizer knows that the table is empty and drops joins and unions with it.
    """

    def row_of(values) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)])

    one = spark.range(0, 1, 1, 1)
    if not rows:
        return one.select(row_of([None] * len(schema.fields)).alias("row")).select("row.*").where(F.lit(False))
    return one.select(F.inline(F.array(*[row_of(r) for r in rows])))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  The
    folder must be visible to every executor, so a missing setting is an error rather
    than a silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def store_root(spark: SparkSession, name: str = "giftledger_store") -> str:
    """Default root of the table store: a folder inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}"


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root}/{table}/version={version}"


def write_version(
    df: DataFrame, root: str, table: str, version: str, partition_by: tuple[str, ...] = ()
) -> str:
    """Write one table version into its own new folder and return the folder."""
    path = version_path(root, table, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def count_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> int:
    """Row count read back from a written table (Parquet footers only).

    A partitioned table without rows has no files; with its ``schema`` it still counts as 0.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).count()


def publish(
    spark: SparkSession, root: str, version: str, tables: list[tuple[str, str, int]], covers: str | None = None
) -> None:
    """Make a set of written table versions current together by writing one manifest.

    ``covers`` marks a compacted version of append-only tables: it holds every version
    up to and including ``covers``.
    """
    rows = [(version, i, name, path, int(n), covers) for i, (name, path, n) in enumerate(tables)]
    (
        small_table(spark, rows, _MANIFEST_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{root}/{MANIFESTS}/{version}")
    )


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every published (version, table) entry under a store root."""
    try:
        return (
            spark.read.schema(_MANIFEST_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(f"{root}/{MANIFESTS}")
        )
    except Exception as err:  # the manifest folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return small_table(spark, [], _MANIFEST_SCHEMA)
        raise


def current_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of the newest published version of a table, in order.

    A version that added rows to the one before lists that one's folders too.
    """
    row = (
        manifests(spark, root)
        .where(F.col("table_name") == table)
        .groupBy("version")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "path"))).alias("parts"))
        .orderBy(F.col("version").desc())
        .first()
    )
    if row is None:
        raise TableNotFound(f"table {table!r} has not been published under {root}")
    return [part.path for part in row.parts]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest published version of a stored table."""
    return spark.read.parquet(*current_paths(spark, root, table))


def read_all(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The newest versions of several tables; the error names every one that is missing."""
    found, missing = {}, []
    for name in names:
        try:
            found[name] = read_current(spark, root, name)
        except TableNotFound:
            missing.append(name)
        except AnalysisException as err:  # published, but its files are gone
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            missing.append(name)
    if missing:
        raise TableNotFound(f"missing under {root}: {', '.join(missing)}")
    return found


def write_and_publish(spark: SparkSession, root: str, named: list[tuple[str, DataFrame]]) -> list[tuple[str, int]]:
    """Write tables in order into one new version and publish them together.

    Stops at the first failing write; nothing of this version is published then.
    Returns (table, row count read back) per table.
    """
    version = new_version()
    written: list[tuple[str, str, int]] = []
    for name, df in named:
        path = write_version(df, root, name, version)
        written.append((name, path, count_rows(spark, path)))
    publish(spark, root, version, written)
    return [(name, n) for name, _, n in written]


class Catalog:
    """A snapshot of a store's manifests, read once, for many lookups without Spark jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.entries = [
            tuple(r)
            for r in manifests(spark, root).select("version", "table_name", "path", "row_count", "covers").collect()
        ]

    def has_version_prefix(self, prefix: str) -> bool:
        return any(e[0].startswith(prefix) for e in self.entries)

    def _live(self, table: str) -> list[tuple]:
        """Entries that make up an append-only table: the newest compacted base (if any)
        and every later version, oldest first."""
        rows = sorted(e for e in self.entries if e[1] == table)
        bases = [e for e in rows if e[4] is not None]
        if not bases:
            return [e for e in rows if e[3] != 0]
        base = max(bases, key=lambda e: e[4])
        return [base] + [e for e in rows if e[4] is None and e[0] > base[4] and e[3] != 0]

    def paths(self, table: str) -> list[str]:
        """Version folders of a table, oldest first; versions known to be empty are skipped."""
        return [e[2] for e in self._live(table)]

    def newest_version(self, table: str) -> str | None:
        live = self._live(table)
        return max((e[4] or e[0]) for e in live) if live else None

    def current(self, table: str) -> DataFrame:
        paths = self.paths(table)
        if not paths:
            raise TableNotFound(f"table {table!r} has not been published under {self.root}")
        return self.spark.read.parquet(paths[-1])

    def appended(self, table: str, schema) -> DataFrame:
        """All non-empty published versions of an append-only table as one DataFrame.

        The table folder is the base path, so version folders and any partition folders
        below them are discovered consistently; partition filters prune inside every
        version.
        """
        paths = self.paths(table)
        if not paths:
            return small_table(self.spark, [], schema)
        frame = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return frame.select(*schema.fieldNames())


def compact_appended(
    spark: SparkSession, root: str, table: str, schema, partition_by: tuple[str, ...] = ()
) -> bool:
    """Rewrite every live version of an append-only table as one compacted version.

    The compacted version covers all versions seen now; versions published later are
    still read after it, so compaction can run while writers keep appending.  Returns
    whether anything was compacted.
    """
    catalog = Catalog(spark, root)
    if len(catalog.paths(table)) <= 1:
        return False
    covers = catalog.newest_version(table)
    version = f"{covers}-compacted-{uuid.uuid4().hex[:8]}"
    path = write_version(catalog.appended(table, schema), root, table, version, partition_by)
    publish(spark, root, version, [(table, path, count_rows(spark, path))], covers=covers)
    return True
