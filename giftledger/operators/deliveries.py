"""Batch views of the delivery feed: first landings, and how revenue changed as lines landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of, month_start
from giftledger.operators.cleaning import keep_condition, silver_projection
from giftledger.schemas import BRONZE_COLUMNS


def first_landings(deliveries: DataFrame) -> DataFrame:
    """Every file line as it landed first; lines of a file that lands again are dropped."""
    landing = F.struct("batch_id", "delivery_id")
    row = F.struct("batch_id", "landed_at", *BRONZE_COLUMNS)
    return deliveries.groupBy("source_file", "line_no").agg(F.min_by(row, landing).alias("row")).select("source_file", "line_no", "row.*")


def revenue_restatements(deliveries: DataFrame) -> DataFrame:
    """Per month of sale and month of landing (UTC): lines and revenue added, and revenue until then."""
    kept = silver_projection(first_landings(deliveries).where(keep_condition()), carry=("landed_at",))
    # days since 1970 in UTC, whatever the session's time zone
    landed_on = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    months = kept.groupBy(
        month_start(F.col("invoice_timestamp")).alias("sales_month"), F.trunc(landed_on, "month").alias("landed_month")
    ).agg(F.count(F.lit(1)).alias("added_lines"), F.sum(cents_of(F.col("total_amount"))).alias("cents"))
    until = Window.partitionBy("sales_month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "sales_month",
        "landed_month",
        "added_lines",
        amount_from_cents(F.col("cents")).alias("added_revenue"),
        amount_from_cents(F.sum("cents").over(until)).alias("revenue_to_date"),
    )


# Reference SQL (DuckDB) over a view named line_deliveries.
REVENUE_RESTATEMENTS_SQL = """
WITH first_landing AS (
  FROM line_deliveries QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY batch_id, delivery_id) = 1
),
kept AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS sales_month,
         CAST(date_trunc('month', make_timestamp(epoch_us(landed_at))) AS DATE) AS landed_month,
         CAST(round(Quantity * UnitPrice * 100.0) AS BIGINT) AS cents
  FROM first_landing WHERE CustomerID IS NOT NULL AND UnitPrice > 0
),
months AS (SELECT sales_month, landed_month, count(*) AS n, sum(cents) AS cents FROM kept GROUP BY 1, 2)
SELECT sales_month, landed_month, n AS added_lines, CAST(cents AS DOUBLE) / 100.0 AS added_revenue,
       CAST(sum(cents) OVER (PARTITION BY sales_month ORDER BY landed_month) AS DOUBLE) / 100.0 AS revenue_to_date
FROM months
"""
