"""The customer dimension with history: from when to when each customer ordered from which country.

A customer's lines are reduced to one country per time before any window looks at them, so
an account with very many lines costs one row for each time it ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of, month_start
from giftledger.operators.cleaning import SILVER_LINES_CTE


def customer_country_periods(silver: DataFrame) -> DataFrame:
    """Periods in which a customer's successive orders came from one country.

    At each time the most frequent country of the lines counts, ties go to the lowest; lines
    without a country are left out.  A period ends where the next one begins; the last one has
    no ``valid_to`` and is current.  A country that comes back starts a new period.
    """
    times = Window.partitionBy("customer_id").orderBy("invoice_timestamp")
    at_time = (
        silver.where(F.col("country").isNotNull())
        .groupBy("customer_id", "invoice_timestamp")
        .agg(F.mode("country", True).alias("country"))
        .withColumn("before", F.lag("country").over(times))
    )
    starts = at_time.where(F.col("before").isNull() | (F.col("before") != F.col("country")))
    valid_to = F.lead("invoice_timestamp").over(times)
    return starts.select(
        "customer_id",
        "country",
        F.col("invoice_timestamp").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def sales_by_country_of_time(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly lines, orders, customers and revenue by the country of each customer's period.

    Lines that no period holds have a NULL country.  The fact is added up to invoices first.
    Periods and invoices of a customer then lie on one time line, where each invoice takes the
    country of the last period begun; no row is compared with all periods of its customer.
    """
    invoices = fact.groupBy("customer_id", "invoice_timestamp", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents_of(F.col("total_amount"))).alias("cents")
    )
    begun = periods.select(
        "customer_id", F.col("valid_from").alias("invoice_timestamp"), F.struct("country", "valid_to").alias("period")
    )
    # a period that begins at the time of an invoice holds it: the window takes equal times together
    so_far = Window.partitionBy("customer_id").orderBy("invoice_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    placed = (
        invoices.unionByName(begun, allowMissingColumns=True)
        .withColumn("held_by", F.last("period", ignorenulls=True).over(so_far))
        .where(F.col("lines").isNotNull())
    )
    held = F.col("held_by.valid_to").isNull() | (F.col("invoice_timestamp") < F.col("held_by.valid_to"))
    per_invoice = placed.groupBy(
        F.when(held, F.col("held_by.country")).alias("country"),
        month_start(F.col("invoice_timestamp")).alias("month"),
        "invoice_no",
        "customer_id",
    ).agg(F.sum("lines").alias("lines"), F.sum("cents").alias("cents"))
    return per_invoice.groupBy("country", "month").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        amount_from_cents(F.sum("cents")).alias("revenue"),
    )


# Reference SQL (DuckDB).
PERIODS_CTE = (
    SILVER_LINES_CTE
    + """,
at_country AS (
  SELECT customer_id, invoice_timestamp, country, count(*) AS n FROM silver WHERE country IS NOT NULL GROUP BY ALL
),
at_time AS (
  SELECT customer_id, invoice_timestamp, country FROM at_country
  QUALIFY row_number() OVER (PARTITION BY customer_id, invoice_timestamp ORDER BY n DESC, country) = 1
),
starts AS (
  SELECT * FROM at_time
  QUALIFY lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_timestamp) IS DISTINCT FROM country
),
periods AS (
  SELECT customer_id, country, invoice_timestamp AS valid_from,
         lead(invoice_timestamp) OVER (PARTITION BY customer_id ORDER BY invoice_timestamp) AS valid_to
  FROM starts
)
"""
)
CUSTOMER_COUNTRY_PERIODS_SQL = "WITH " + PERIODS_CTE + " SELECT *, valid_to IS NULL AS is_current FROM periods"
SALES_BY_COUNTRY_OF_TIME_SQL = (
    "WITH "
    + PERIODS_CTE
    + """
SELECT p.country, CAST(date_trunc('month', f.invoice_timestamp) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT f.invoice_no) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.cents) AS DOUBLE) / 100.0 AS revenue
FROM fact f LEFT JOIN periods p
  ON f.customer_id = p.customer_id AND f.invoice_timestamp >= p.valid_from
     AND (p.valid_to IS NULL OR f.invoice_timestamp < p.valid_to)
GROUP BY 1, 2
"""
)
