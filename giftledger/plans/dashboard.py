"""The data behind every panel of the sales dashboard, stored as one table per panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from giftledger.operators import cohorts, rfm, sales
from giftledger.sources.tables import count_rows, new_version, publish, read_all, write_version

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
MONTHS = list(range(12))

_PANELS = StructType([StructField("panel", StringType()), StructField("row_count", LongType())])


def store_panels(spark: SparkSession, root: str) -> DataFrame:
    """Computes all panels from the stored gold tables and publishes them together.

    Panels: ``kpis``, ``rfm_customers``, ``segment_summary``, ``cohort_matrix`` and
    ``top_products``.  All gold tables are looked up first: if any is missing, the error names
    each of them and nothing is written.  Returns (panel, row_count), read back.
    """
    gold = read_all(spark, root, GOLD_TABLES)
    customers, fact = gold["dim_customers"], gold["fact_sales"]
    version, written = new_version(), []

    def put(panel: str, df: DataFrame) -> DataFrame:
        path = write_version(df, root, panel, version)
        written.append((panel, path, count_rows(spark, path)))
        return spark.read.parquet(path)

    put("kpis", sales.sales_kpis(fact))
    segments = put("rfm_customers", rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(customers, fact))))
    put("segment_summary", rfm.segment_revenue(segments))
    put("cohort_matrix", cohorts.cohort_matrix(cohorts.cohort_retention(cohorts.cohort_activity(fact)), months=MONTHS))
    put("top_products", sales.top_products(fact, gold["dim_products"]))
    publish(spark, root, version, written)
    return spark.createDataFrame([(panel, n) for panel, _, n in written], _PANELS)
