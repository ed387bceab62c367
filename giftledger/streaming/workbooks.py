"""Incremental pickup of spreadsheet exports from a landing folder.

A ``binaryFile`` stream lists new files (oldest modification time first) and each
micro-batch decodes them with the workbook decoder.  Spark's file-source checkpoint
records which files were handed out; the ``workbook_file_log`` table records which were
ingested, and an epoch whose version was already published is skipped on replay.  So
every file contributes exactly once across runs and restarts, and an unreadable file is
quarantined once and never retried.

Tables (all appended per epoch): ``bronze_workbook_lines`` (source_path plus the bronze
columns), ``workbook_quarantine`` (path, reason) and ``workbook_file_log`` (path,
modificationTime, status, data_rows, epoch).
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from giftledger.plans.ingest import arrow_limits
from giftledger.schemas import BINARY_FILES, BRONZE
from giftledger.sources import workbooks
from giftledger.sources.tables import Catalog, publish, write_version

LINES = StructType([StructField("source_path", StringType()), *BRONZE.fields])
QUARANTINE = StructType([StructField("path", StringType()), StructField("reason", StringType())])
FILE_LOG = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("status", StringType()),
        StructField("data_rows", LongType()),
        StructField("epoch", LongType()),
    ]
)


def _relative(path_col, landing: str):
    """The file path relative to the landing folder, whatever URI scheme the listing used."""
    bare = F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    folder = landing.split(":", 1)[1] if ":" in landing.split("/", 1)[0] else landing
    folder = folder.lstrip("/").rstrip("/") + "/"
    return F.regexp_replace(bare, "^/*" + folder.replace(".", r"\."), "")


def ingest_epoch(spark: SparkSession, root: str, landing: str, files: DataFrame, epoch: int) -> None:
    prefix = f"epoch-{epoch:012d}-"
    catalog = Catalog(spark, root)
    if catalog.has_version_prefix(prefix):
        return
    done = catalog.appended("workbook_file_log", FILE_LOG).select("path")
    fresh = files.withColumn("path", _relative(F.col("path"), landing)).join(done, "path", "left_anti")
    version = prefix + _dt.datetime.now(_dt.timezone.utc).strftime("%H%M%S%f")
    with arrow_limits(spark):
        decoded = workbooks.decode_workbooks(fresh).persist(StorageLevel.DISK_ONLY)
        try:
            status = workbooks.status_of(decoded).join(fresh.select("path", "modificationTime"), "path")
            log = status.select(
                "path", "modificationTime", "status", "data_rows", F.lit(epoch).cast("long").alias("epoch")
            )
            written = [
                (name, write_version(df, root, name, version), -1)
                for name, df in [
                    ("bronze_workbook_lines", workbooks.lines_of(decoded, with_path=True)),
                    ("workbook_quarantine", workbooks.quarantine_of(decoded)),
                    ("workbook_file_log", log),
                ]
            ]
            publish(spark, root, version, written)
        finally:
            decoded.unpersist()


def run_workbook_pickup(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    available_now: bool = True,
    bytes_per_trigger: int | None = None,
):
    """Start (or resume) the pickup query over ``landing``; returns the streaming query.

    A micro-batch takes up to ``files_per_trigger`` files or, if ``bytes_per_trigger`` is given,
    files of up to that size together: what each micro-batch costs by itself then grows with
    the size of a backlog, not with its number of files.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    files = (
        spark.readStream.schema(BINARY_FILES)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .option(*limit)
        .load(landing)
    )
    writer = (
        files.writeStream.foreachBatch(lambda df, epoch: ingest_epoch(spark, root, landing, df, epoch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).appended("bronze_workbook_lines", LINES)


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).appended("workbook_quarantine", QUARANTINE)


def file_log(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).appended("workbook_file_log", FILE_LOG)
