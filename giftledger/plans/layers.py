"""Bronze, silver and gold builds over the versioned table store.

Every build reads its input first (a missing input fails before anything is written),
writes each output into a new version folder, reads the row counts back from what was
written, and publishes the set with one manifest.  A build that fails part way leaves
the previously published tables current.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from giftledger.operators import cohorts, rfm, star
from giftledger.operators.cleaning import clean_lines, reject_lines
from giftledger.operators.customer_state import CustomerState, merge_with_new_invoices
from giftledger.schemas import INVOICE_PAIRS
from giftledger.sources.tables import (
    Catalog,
    count_rows,
    new_version,
    publish,
    read_current,
    read_invoice_lines,
    store_root,
    write_and_publish,
    write_version,
)

LAYER_TABLES = ["bronze", "silver", "dim_customers", "dim_products", "fact_sales"]

_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def store_for(spark: SparkSession, source: str) -> str:
    """Store root inside the shared folder, one per source, so builds of different inputs never mix."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return store_root(spark, f"giftledger_store/{digest}")


def store_bronze(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Store raw lines unchanged as the bronze table; one row with its shape read back."""
    [(_, rows)] = write_and_publish(spark, root, [("bronze", lines)])
    columns = len(read_current(spark, root, "bronze").columns)
    schema = StructType([StructField("row_count", LongType()), StructField("column_count", IntegerType())])
    return spark.createDataFrame([(rows, columns)], schema)


def build_silver(spark: SparkSession, bronze_path: str, root: str) -> DataFrame:
    """Clean a bronze table into the stored silver table; one row of raw, kept and dropped counts."""
    bronze = read_invoice_lines(spark, bronze_path)
    raw = bronze.count()
    [(_, kept)] = write_and_publish(spark, root, [("silver", clean_lines(bronze))])
    schema = StructType(
        [StructField(n, LongType()) for n in ("raw_count", "silver_count", "dropped_count")]
    )
    return spark.createDataFrame([(raw, kept, raw - kept)], schema)


def gold_tables(silver: DataFrame) -> list[tuple[str, DataFrame]]:
    return [
        ("dim_customers", star.customer_dimension(silver)),
        ("dim_products", star.product_dimension(silver)),
        ("fact_sales", star.sales_fact(silver)),
    ]


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema from the stored silver table; one row of the three counts read back."""
    silver = read_current(spark, root, "silver")
    counts = dict(write_and_publish(spark, root, gold_tables(silver)))
    schema = StructType([StructField(n, LongType()) for n in ("cust_count", "prod_count", "fact_count")])
    return spark.createDataFrame(
        [(counts["dim_customers"], counts["dim_products"], counts["fact_sales"])], schema
    )


def build_layers(spark: SparkSession, source_path: str, root: str) -> DataFrame:
    """Write bronze, silver and the three gold tables in order, then publish them together.

    Each layer reads the table written just before it.  The first failure stops the
    build with its error; nothing of the run is published then, so a rerun after a stop
    at any point yields one complete, consistent set.  Returns (table_name, row_count).
    """
    source = read_invoice_lines(spark, source_path)
    version = new_version()
    written: list[tuple[str, str, int]] = []

    def put(name: str, df: DataFrame) -> str:
        path = write_version(df, root, name, version)
        written.append((name, path, count_rows(spark, path)))
        return path

    bronze_path = put("bronze", source)
    silver_path = put("silver", clean_lines(read_invoice_lines(spark, bronze_path)))
    for name, df in gold_tables(spark.read.parquet(silver_path)):
        put(name, df)
    publish(spark, root, version, written)
    return spark.createDataFrame([(name, n) for name, _, n in written], _COUNTS)


class AnalyticsReports(NamedTuple):
    segments: DataFrame
    cohorts: DataFrame


def analytics_reports(spark: SparkSession, root: str) -> AnalyticsReports:
    """The RFM segment report and the first-six-cohorts report from the stored gold tables.

    Both reports are also published to the store as ``rfm_segment_report`` and
    ``cohort_report``.  A missing gold table fails the job.
    """
    customers = read_current(spark, root, "dim_customers")
    fact = read_current(spark, root, "fact_sales")
    segments = rfm.segment_report(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(customers, fact))))
    cohort = cohorts.cohort_report(cohorts.cohort_activity(fact))
    write_and_publish(spark, root, [("rfm_segment_report", segments), ("cohort_report", cohort)])
    order = [F.col("total_revenue").desc(), F.col("customer_segment").asc()]
    return AnalyticsReports(
        read_current(spark, root, "rfm_segment_report").orderBy(*order),
        read_current(spark, root, "cohort_report").orderBy("cohort"),
    )


def _publish_customer_state(spark: SparkSession, root: str, dimension, counts, pairs) -> None:
    version = new_version()
    written = [
        ("dim_customers", write_version(dimension, root, "dim_customers", version), -1),
        ("customer_country_counts", write_version(counts, root, "customer_country_counts", version), -1),
    ]
    # Rows of a bucket go to one writer, or to several if the bucket is large.
    by_bucket = pairs.hint("rebalance", "invoice_bucket")
    path = write_version(by_bucket, root, "customer_invoices", version, ("invoice_bucket",))
    # An empty partitioned version has no bucket folders; its count lets readers skip it.
    written.append(("customer_invoices", path, count_rows(spark, path, pairs.schema)))
    publish(spark, root, version, written)


def store_customer_state(spark: SparkSession, root: str, state: CustomerState) -> None:
    """Publish a customer dimension together with its merge companions.

    The dimension and the country counts are replaced; ``customer_invoices`` is
    append-only and partitioned by invoice bucket, so this first version holds every pair.
    """
    _publish_customer_state(spark, root, state.dimension, state.country_counts, state.invoices)


def read_customer_state(spark: SparkSession, root: str) -> CustomerState:
    catalog = Catalog(spark, root)
    return CustomerState(
        catalog.current("dim_customers"),
        catalog.current("customer_country_counts"),
        catalog.appended("customer_invoices", INVOICE_PAIRS),
    )


def upsert_customers(spark: SparkSession, root: str, delta_silver: DataFrame) -> DataFrame:
    """Merge new silver lines into the stored customer dimension and publish the result.

    Reads only the stored dimension state and the delta; the new dimension and country
    counts replace the old ones, and only new (customer, invoice) pairs are appended.
    Returns the merged dimension read back from the store.
    """
    delta = delta_silver.persist(StorageLevel.MEMORY_AND_DISK)
    merged, new_pairs = merge_with_new_invoices(read_customer_state(spark, root), delta)
    _publish_customer_state(spark, root, merged.dimension, merged.country_counts, new_pairs)
    delta.unpersist()
    return read_current(spark, root, "dim_customers")


def quarantine_rejects(spark: SparkSession, bronze_path: str, root: str) -> DataFrame:
    """Publish the bronze lines that cleaning drops, with reasons, as the ``silver_rejects`` table."""
    write_and_publish(spark, root, [("silver_rejects", reject_lines(read_invoice_lines(spark, bronze_path)))])
    return read_current(spark, root, "silver_rejects")


# Reference SQL (DuckDB) of the build reports over a view named invoice_lines.
BRONZE_STORE_LINES_SQL = "SELECT count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM invoice_lines"

BUILD_LAYERS_SQL = (
    "WITH "
    + star.GOLD_CTE
    + """
SELECT 'bronze' AS table_name, (SELECT count(*) FROM invoice_lines) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact)
"""
)
