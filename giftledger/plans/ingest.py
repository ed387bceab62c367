"""Workbook ingestion jobs: strict and lenient bronze loads, and a per-file audit.

Input is a binary-file listing (``spark.read.format("binaryFile").load(folder)`` or a
table of the same shape).  Decoding happens once per run: the decoded records are
persisted to executor disk and both outputs are written from them.  While these jobs
run, Arrow batches are capped by bytes and records, since one input row is a whole file.
"""

from __future__ import annotations

import contextlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.sources import workbooks
from giftledger.sources.tables import read_current, write_and_publish

ARROW_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
}


class UnreadableWorkbooks(RuntimeError):
    """Raised by the strict load when any input file is not a readable workbook."""


@contextlib.contextmanager
def arrow_limits(spark: SparkSession):
    """Temporarily cap Arrow batch sizes for whole-file rows."""
    saved = {k: spark.conf.get(k, None) for k in ARROW_LIMITS}
    for k, v in ARROW_LIMITS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def ingest_workbooks(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Strict load: every file must be a readable workbook, else the job fails writing nothing.

    Publishes the decoded lines as the ``bronze`` table and returns them read back.
    """
    with arrow_limits(spark):
        decoded = workbooks.decode_workbooks(files).persist(StorageLevel.DISK_ONLY)
        try:
            bad = workbooks.quarantine_of(decoded).orderBy("path").limit(5).collect()
            if bad:
                listed = ", ".join(f"{r.path} ({r.reason})" for r in bad)
                raise UnreadableWorkbooks(f"unreadable workbooks, nothing written: {listed}")
            write_and_publish(spark, root, [("bronze", workbooks.lines_of(decoded))])
        finally:
            decoded.unpersist()
    return read_current(spark, root, "bronze")


def ingest_workbooks_lenient(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Lenient load: readable files become ``bronze_workbook_lines`` (tagged with source_path);
    unreadable ones get a ``workbook_quarantine`` record (path, reason).  Both are published
    together; returns the lines read back."""
    with arrow_limits(spark):
        decoded = workbooks.decode_workbooks(files).persist(StorageLevel.DISK_ONLY)
        try:
            write_and_publish(
                spark,
                root,
                [
                    ("bronze_workbook_lines", workbooks.lines_of(decoded, with_path=True)),
                    ("workbook_quarantine", workbooks.quarantine_of(decoded)),
                ],
            )
        finally:
            decoded.unpersist()
    return read_current(spark, root, "bronze_workbook_lines")


def audit_workbooks(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """One status row per file (ok, empty or unreadable), published as ``workbook_audit``."""
    with arrow_limits(spark):
        write_and_publish(spark, root, [("workbook_audit", workbooks.status_of(workbooks.decode_workbooks(files)))])
    return read_current(spark, root, "workbook_audit").select(
        "path", "status", F.col("date_system").cast("int"), "data_rows", "length"
    )
