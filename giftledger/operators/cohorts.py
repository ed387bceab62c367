"""Monthly cohorts: first month per customer, activity by month since then, retention.

Lines are first reduced to one row per (customer, month), with the map-side combine
absorbing heavy customers; the cohort month is then a window minimum over that customer's
few month rows.  No job joins the line-level fact to a per-customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of, div_half_away, month_start, months_between_months, percent_string
from giftledger.operators.cleaning import SILVER_LINES_CTE


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """customer_id and cohort_month: the first day of the month of the customer's first line."""
    return fact.groupBy("customer_id").agg(month_start(F.min("invoice_timestamp")).alias("cohort_month"))


def customer_months(fact: DataFrame) -> DataFrame:
    """One row per (customer_id, activity_month) with cents and lines, plus cohort_month and month_number."""
    per_month = fact.groupBy("customer_id", month_start(F.col("invoice_timestamp")).alias("activity_month")).agg(
        F.sum(cents_of(F.col("total_amount"))).alias("cents"), F.count(F.lit(1)).alias("lines")
    )
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return per_month.withColumn("cohort_month", first).withColumn(
        "month_number", months_between_months(F.col("activity_month"), F.col("cohort_month"))
    )


def cohort_activity(fact: DataFrame) -> DataFrame:
    """Distinct (customer, activity month) with the cohort month and calendar months since it."""
    return customer_months(fact).select("customer_id", "cohort_month", "activity_month", "month_number")


def cohort_report(activity: DataFrame, cohorts: int = 6) -> DataFrame:
    """The earliest ``cohorts`` cohorts: active customers in months 0 to 3 and month-1 retention."""
    earliest = (
        activity.select("cohort_month").distinct().orderBy(F.col("cohort_month").asc_nulls_last()).limit(cohorts)
    )
    # At most `cohorts` rows, so broadcasting them is always safe.
    kept = activity.join(F.broadcast(earliest), "cohort_month")
    counts = kept.groupBy("cohort_month").agg(
        *[F.count_if(F.col("month_number") == i).cast("long").alias(f"m{i}_users") for i in range(4)]
    )
    return counts.orderBy("cohort_month").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        "m0_users",
        "m1_users",
        "m2_users",
        "m3_users",
        percent_string(F.col("m1_users"), F.col("m0_users")).alias("m1_retention_rate"),
    )


def cohort_retention(activity: DataFrame, max_month: int = 11) -> DataFrame:
    """Per (cohort, month_number ≤ max_month) with activity: active customers as % of month 0, 1 dp."""
    counts = (
        activity.where(F.col("month_number") <= max_month)
        .groupBy("cohort_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    base = F.max(F.when(F.col("month_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    rate = div_half_away(F.col("active") * 1000, base).cast("double") / F.lit(10.0)
    return counts.orderBy("cohort_month", "month_number").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        F.col("month_number").cast("long"),
        rate.alias("retention_rate"),
    )


def cohort_matrix(retention: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Retention pivoted: ``cohort`` then one ``M+n`` column per month number.

    ``months`` fixes the columns; by default they are the month numbers that occur.
    Missing cells are NULL.
    """
    pivot = retention.groupBy("cohort").pivot("month_number", months).agg(F.first("retention_rate"))
    renamed = [F.col("cohort")] + [F.col(f"`{c}`").alias(f"M+{c}") for c in pivot.columns if c != "cohort"]
    return pivot.select(*renamed).orderBy("cohort")


def cohort_revenue(fact: DataFrame) -> DataFrame:
    """Per (cohort, month_number), uncapped: active customers and net revenue."""
    cm = customer_months(fact)
    return cm.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("cents").alias("cents")
    ).select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        "month_number",
        F.col("customers").cast("long"),
        amount_from_cents(F.col("cents")).alias("revenue"),
    )


def cohort_cumulative_spend(fact: DataFrame) -> DataFrame:
    """Per cohort and every month 0 to its last active month: cumulative revenue and revenue per customer."""
    per_month = (
        customer_months(fact)
        .where(F.col("month_number").isNotNull())
        .groupBy("cohort_month", "month_number")
        .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("customers"))
    )
    cohort = Window.partitionBy("cohort_month")
    by_month = cohort.orderBy("month_number")
    active = per_month.select(
        "cohort_month",
        "month_number",
        F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(cohort).alias("size"),
        F.sum("cents").over(by_month).alias("cum"),
        F.lead("month_number").over(by_month).alias("next"),
    )
    # months without activity repeat the total of the last month with some
    until = F.coalesce(F.col("next") - 1, F.col("month_number"))
    cum = active.select("cohort_month", "size", "cum", F.explode(F.sequence("month_number", until)).alias("month_number"))
    return cum.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        F.col("month_number").cast("long"),
        F.col("size").cast("long").alias("cohort_size"),
        amount_from_cents(F.col("cum")).alias("cumulative_revenue"),
        amount_from_cents(div_half_away(F.col("cum"), F.col("size"))).alias("revenue_per_customer"),
    )


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    """Per calendar month: new (cohort month) versus returning customers and their revenue."""
    cm = customer_months(fact).withColumn("is_new", F.col("activity_month") == F.col("cohort_month"))
    return cm.groupBy(F.col("activity_month").alias("month")).agg(
        F.count_if(F.col("is_new")).cast("long").alias("new_customers"),
        F.count_if(~F.col("is_new")).cast("long").alias("returning_customers"),
        amount_from_cents(F.sum(F.when(F.col("is_new"), F.col("cents")).otherwise(F.lit(0)))).alias("new_revenue"),
        amount_from_cents(F.sum(F.when(~F.col("is_new"), F.col("cents")).otherwise(F.lit(0)))).alias(
            "returning_revenue"
        ),
    )


# Reference SQL (DuckDB).
COHORT_CTE = (
    SILVER_LINES_CTE
    + """,
customer_cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(invoice_timestamp)) AS DATE) AS cohort_month
  FROM fact GROUP BY 1
),
cm AS (
  SELECT f.customer_id, c.cohort_month, CAST(date_trunc('month', f.invoice_timestamp) AS DATE) AS activity_month,
         sum(f.cents) AS cents
  FROM fact f JOIN customer_cohorts c ON f.customer_id = c.customer_id GROUP BY 1, 2, 3
),
cohort_activity AS (
  SELECT customer_id, cohort_month, activity_month,
         CAST(12 * (year(activity_month) - year(cohort_month)) + month(activity_month) - month(cohort_month) AS BIGINT)
           AS month_number, cents
  FROM cm
)
"""
)

CUSTOMER_COHORTS_SQL = "WITH " + COHORT_CTE + " SELECT * FROM customer_cohorts"
COHORT_ACTIVITY_SQL = (
    "WITH " + COHORT_CTE + " SELECT customer_id, cohort_month, activity_month, month_number FROM cohort_activity"
)
COHORT_REPORT_SQL = (
    "WITH "
    + COHORT_CTE
    + """
, c AS (
  SELECT cohort_month,
         count(*) FILTER (WHERE month_number = 0) AS m0, count(*) FILTER (WHERE month_number = 1) AS m1,
         count(*) FILTER (WHERE month_number = 2) AS m2, count(*) FILTER (WHERE month_number = 3) AS m3
  FROM cohort_activity GROUP BY 1 ORDER BY 1 LIMIT 6
)
SELECT strftime(cohort_month, '%Y-%m') AS cohort, m0 AS m0_users, m1 AS m1_users, m2 AS m2_users, m3 AS m3_users,
       CAST((2 * m1 * 1000 + m0) // (2 * m0) // 10 AS VARCHAR) || '.' || CAST((2 * m1 * 1000 + m0) // (2 * m0) % 10 AS VARCHAR) || '%'
         AS m1_retention_rate
FROM c ORDER BY cohort_month
"""
)
COHORT_RETENTION_SQL = (
    "WITH "
    + COHORT_CTE
    + """
, counts AS (SELECT cohort_month, month_number, count(*) AS n FROM cohort_activity WHERE month_number <= 11 GROUP BY 1, 2)
SELECT strftime(a.cohort_month, '%Y-%m') AS cohort, a.month_number,
       CAST((2 * a.n * 1000 + b.n) // (2 * b.n) AS DOUBLE) / 10.0 AS retention_rate
FROM counts a JOIN counts b ON a.cohort_month = b.cohort_month AND b.month_number = 0
ORDER BY a.cohort_month, a.month_number
"""
)
COHORT_REVENUE_SQL = (
    "WITH "
    + COHORT_CTE
    + """
SELECT strftime(cohort_month, '%Y-%m') AS cohort, month_number, count(*) AS customers,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue
FROM cohort_activity GROUP BY cohort_month, month_number
"""
)
COHORT_CUMULATIVE_SPEND_SQL = (
    "WITH "
    + COHORT_CTE
    + """
, per AS (SELECT cohort_month, month_number, sum(cents) AS c FROM cohort_activity GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS size, max(month_number) AS last FROM cohort_activity GROUP BY 1),
sizes0 AS (SELECT cohort_month, count(*) AS size FROM cohort_activity WHERE month_number = 0 GROUP BY 1),
grid AS (SELECT s.cohort_month, z.size, g.m AS month_number
         FROM sizes s JOIN sizes0 z ON s.cohort_month = z.cohort_month,
         LATERAL (SELECT unnest(range(0, s.last + 1)) AS m) g),
cum AS (SELECT g.cohort_month, g.month_number, g.size,
               sum(coalesce(p.c, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_number) AS cc
        FROM grid g LEFT JOIN per p ON g.cohort_month = p.cohort_month AND g.month_number = p.month_number)
SELECT strftime(cohort_month, '%Y-%m') AS cohort, CAST(month_number AS BIGINT) AS month_number,
       CAST(size AS BIGINT) AS cohort_size, CAST(cc AS DOUBLE) / 100.0 AS cumulative_revenue,
       CAST(sign(cc) * ((2 * abs(cc) + size) // (2 * size)) AS DOUBLE) / 100.0 AS revenue_per_customer
FROM cum
"""
)
NEW_VS_RETURNING_MONTHLY_SQL = (
    "WITH "
    + COHORT_CTE
    + """
SELECT activity_month AS month,
       count(*) FILTER (WHERE activity_month = cohort_month) AS new_customers,
       count(*) FILTER (WHERE activity_month > cohort_month) AS returning_customers,
       CAST(coalesce(sum(cents) FILTER (WHERE activity_month = cohort_month), 0) AS DOUBLE) / 100.0 AS new_revenue,
       CAST(coalesce(sum(cents) FILTER (WHERE activity_month > cohort_month), 0) AS DOUBLE) / 100.0 AS returning_revenue
FROM cohort_activity GROUP BY 1
"""
)
