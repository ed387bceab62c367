"""Customers active within a number of days up to each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.operators.cleaning import SILVER_LINES_CTE


def trailing_active_customers(fact: DataFrame, days: int = 28) -> DataFrame:
    """Per calendar date: customers with a line on it, and with one on it or the ``days`` - 1 dates before.

    All dates from the first to the last line are listed.  A customer's day of activity keeps
    the customer active until ``days`` later or the next such day.  So the customer joins
    once and leaves once each time, and a running sum over the dates counts each customer once.
    """
    active_days = fact.select("customer_id", F.to_date("invoice_timestamp").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    left = F.least(following, F.date_add("day", days))
    changes = (
        active_days.select("day", left.alias("left"))
        .selectExpr("inline(array(named_struct('day', day, 'own', 1L, 'change', 1L), named_struct('day', left, 'own', 0L, 'change', -1L)))")
        .groupBy("day")
        .agg(F.sum("own").alias("own"), F.sum("change").alias("change"))
    )
    # from here on there is at most one row per calendar date
    dates = fact.agg(F.min("invoice_timestamp").alias("first"), F.max("invoice_timestamp").alias("last")).select(
        F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return dates.join(changes, "day", "left").select(
        F.col("day").alias("sale_date"),
        F.coalesce("own", F.lit(0)).cast("long").alias("active_day"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long").alias(f"active_{days}_days"),
    )


# Reference SQL (DuckDB).
TRAILING_ACTIVE_CUSTOMERS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """,
days AS (SELECT DISTINCT customer_id, CAST(invoice_timestamp AS DATE) AS day FROM fact),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM days)
SELECT sale_date, count(DISTINCT customer_id) FILTER (WHERE day = sale_date) AS active_day,
       count(DISTINCT customer_id) AS active_28_days
FROM dates LEFT JOIN days ON day BETWEEN sale_date - 27 AND sale_date GROUP BY 1
"""
)
