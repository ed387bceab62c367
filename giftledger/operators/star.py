"""Silver to gold: the customer and product dimensions and the sales fact.

Both dimensions are one hash aggregation each.  Their mode and distinct-count
aggregates combine partially on the map side, so a customer holding a large share of
all lines (a wholesale account) costs one small buffer per task, not one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of, exact_price, mean_cents
from giftledger.operators.cleaning import SILVER_LINES_CTE
from giftledger.schemas import FACT_COLUMNS


def with_cents(lines: DataFrame) -> DataFrame:
    """Adds ``cents``: total_amount as exact BIGINT cents."""
    return lines.withColumn("cents", cents_of(F.col("total_amount")))


def customer_dimension(silver: DataFrame) -> DataFrame:
    """Per customer: most frequent country (ties to the lowest), first and last line time,
    distinct invoices, and spend on non-cancelled lines."""
    return (
        silver.groupBy("customer_id")
        .agg(
            F.mode("country", True).alias("country"),
            F.min("invoice_timestamp").alias("first_order_timestamp"),
            F.max("invoice_timestamp").alias("last_order_timestamp"),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.sum(F.when(~F.col("is_cancellation"), cents_of(F.col("total_amount"))).otherwise(F.lit(0))).alias(
                "spend_cents"
            ),
        )
        .select(
            "customer_id",
            "country",
            "first_order_timestamp",
            "last_order_timestamp",
            F.col("total_orders").cast("long").alias("total_orders"),
            amount_from_cents(F.col("spend_cents")).alias("lifetime_spend"),
        )
    )


def product_dimension(silver: DataFrame) -> DataFrame:
    """Per stock code: most frequent cleaned description (ties to the lowest) and the plain
    mean line price, exact before rounding to cents."""
    return (
        silver.groupBy("stock_code")
        .agg(
            F.mode("product_description", True).alias("product_name"),
            F.sum(exact_price(F.col("unit_price"))).alias("prices"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            "stock_code",
            "product_name",
            amount_from_cents(mean_cents(F.col("prices"), F.col("lines"))).alias("avg_unit_price"),
        )
    )


def sales_fact(silver: DataFrame) -> DataFrame:
    """Every silver line without description and country."""
    return silver.select(*FACT_COLUMNS)


def star_counts(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with the three table sizes."""
    return (
        customers.agg(F.count(F.lit(1)).alias("cust_count"))
        .crossJoin(products.agg(F.count(F.lit(1)).alias("prod_count")))
        .crossJoin(fact.agg(F.count(F.lit(1)).alias("fact_count")))
    )


# Reference SQL (DuckDB) for the gold tables.  Mode ties go to the lowest value.
GOLD_CTE = (
    SILVER_LINES_CTE
    + """,
country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM silver WHERE country IS NOT NULL GROUP BY 1, 2
),
top_country AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rk
    FROM country_counts) WHERE rk = 1
),
dim_customers AS (
  SELECT s.customer_id, t.country,
         min(invoice_timestamp) AS first_order_timestamp,
         max(invoice_timestamp) AS last_order_timestamp,
         count(DISTINCT invoice_no) AS total_orders,
         CAST(sum(CASE WHEN NOT is_cancellation THEN CAST(round(total_amount * 100) AS BIGINT) ELSE 0 END) AS DOUBLE) / 100.0
           AS lifetime_spend
  FROM silver s LEFT JOIN top_country t ON s.customer_id = t.customer_id
  GROUP BY s.customer_id, t.country
),
desc_counts AS (
  SELECT stock_code, product_description, count(*) AS n FROM silver
  WHERE product_description IS NOT NULL GROUP BY 1, 2
),
top_desc AS (
  SELECT stock_code, product_description AS product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, product_description) AS rk
    FROM desc_counts) WHERE rk = 1
),
price_sums AS (
  SELECT stock_code, sum(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 8))) AS u, count(*) AS c FROM silver GROUP BY 1
),
dim_products AS (
  SELECT p.stock_code, t.product_name,
         CAST((CAST(u * 100000000 AS HUGEINT) * 2 + c * 1000000) // (c * 2000000) AS DOUBLE) / 100.0 AS avg_unit_price
  FROM price_sums p LEFT JOIN top_desc t ON p.stock_code IS NOT DISTINCT FROM t.stock_code
)
"""
)

DIM_CUSTOMERS_SQL = "WITH " + GOLD_CTE + " SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = "WITH " + GOLD_CTE + " SELECT * FROM dim_products"
FACT_SALES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """ SELECT invoice_no, customer_id, stock_code, invoice_timestamp, quantity, unit_price,
       total_amount, is_cancellation FROM fact"""
)
GOLD_COUNTS_SQL = (
    "WITH "
    + GOLD_CTE
    + """
SELECT (SELECT count(*) FROM dim_customers) AS cust_count,
       (SELECT count(*) FROM dim_products) AS prod_count,
       (SELECT count(*) FROM fact) AS fact_count
"""
)
