"""RFM (recency, frequency, monetary) metrics, equal-count scores and named segments.

Per-customer totals come from the customer dimension; the snapshot is one row (the last
sale plus one day) broadcast to every customer.  Scores are exact equal-count tiles by
their cut points (see :mod:`giftledger.operators.ranking`), so no task ever holds all customers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of, div_half_away
from giftledger.operators.cleaning import SILVER_LINES_CTE
from giftledger.operators.ranking import with_tiles
from giftledger.operators.star import GOLD_CTE, customer_dimension

SEGMENTS = ["Champions", "Loyal Customers", "At Risk", "Lost Customers", "Standard Buyers"]
NOT_SCORED = "Not Scored"


def snapshot_of(fact: DataFrame) -> DataFrame:
    """One row: the date one day after the latest line of the fact."""
    return fact.agg(F.date_add(F.to_date(F.max("invoice_timestamp")), 1).alias("snapshot_date"))


def rfm_metrics(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """recency_days, frequency and monetary per customer with positive lifetime spend."""
    snapshot = snapshot_of(fact)
    return (
        customers.where(F.col("lifetime_spend") > 0)
        .crossJoin(F.broadcast(snapshot))
        .select(
            "customer_id",
            "country",
            F.datediff(F.col("snapshot_date"), F.to_date("last_order_timestamp")).cast("long").alias("recency_days"),
            F.col("total_orders").cast("long").alias("frequency"),
            F.col("lifetime_spend").alias("monetary"),
        )
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """Adds r_score, f_score and m_score: equal-count tiles, 5 best, ties by customer_id.

    With ``partitions`` the customers are first spread over so many; the scores stay the same.
    """
    if partitions is not None:
        metrics = metrics.repartition(partitions)
    keys = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": cents_of(F.col("monetary"))}
    return with_tiles(metrics, keys, "customer_id", tiles).select(
        "customer_id", "country", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def segment_of(r, f):
    """Segment name from recency and frequency scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4), F.lit("Champions"))
        .when((r >= 3) & (f >= 3), F.lit("Loyal Customers"))
        .when((r <= 2) & (f >= 3), F.lit("At Risk"))
        .when((r <= 2) & (f <= 2), F.lit("Lost Customers"))
        .otherwise(F.lit("Standard Buyers"))
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Adds customer_segment; m_score is carried but no rule reads it."""
    return scores.withColumn("customer_segment", segment_of(F.col("r_score"), F.col("f_score")))


def _segment_sums(segments: DataFrame, keys: list[str]) -> DataFrame:
    return segments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency_days").alias("recency_sum"),
        F.sum("frequency").alias("frequency_sum"),
        F.sum(cents_of(F.col("monetary"))).alias("cents"),
    )


def segment_report(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency and orders (1 dp), mean and total spend (2 dp), by revenue."""
    sums = _segment_sums(segments, ["customer_segment"])

    def one_dp(c: str):
        return div_half_away(F.col(c) * 10, F.col("customers")).cast("double") / F.lit(10.0)

    return sums.orderBy(F.col("cents").desc(), F.col("customer_segment").asc()).select(
        "customer_segment",
        F.col("customers").cast("long").alias("total_customers"),
        one_dp("recency_sum").alias("avg_recency_days"),
        one_dp("frequency_sum").alias("avg_orders"),
        amount_from_cents(div_half_away(F.col("cents"), F.col("customers"))).alias("avg_lifetime_spend"),
        amount_from_cents(F.col("cents")).alias("total_revenue"),
    )


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Per segment: customers, unrounded mean spend and total spend, by revenue."""
    sums = _segment_sums(segments, ["customer_segment"])
    return sums.orderBy(F.col("cents").desc(), F.col("customer_segment").asc()).select(
        "customer_segment",
        F.col("customers").cast("long").alias("total_customers"),
        (F.col("cents").cast("double") / (F.col("customers").cast("double") * F.lit(100.0))).alias("avg_spend"),
        amount_from_cents(F.col("cents")).alias("total_revenue"),
    )


def segment_by_country(segments: DataFrame) -> DataFrame:
    """Customers and total spend per (country, segment); NULL country is a group."""
    sums = _segment_sums(segments, ["country", "customer_segment"])
    return sums.select(
        "country",
        "customer_segment",
        F.col("customers").cast("long").alias("customers"),
        amount_from_cents(F.col("cents")).alias("total_monetary"),
    )


def rfm_as_of(silver: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Segments as they stood at ``as_of``: every step uses only lines before it."""
    before = silver.where(F.col("invoice_timestamp") < F.lit(as_of).cast("timestamp_ntz"))
    customers = customer_dimension(before)
    segments = rfm_segments(rfm_scores(rfm_metrics(customers, before)))
    return segments.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "customer_segment",
        F.lit(as_of.date()).alias("as_of_date"),
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (from_segment, to_segment); one side missing reads 'Not Scored'."""
    moved = before.select("customer_id", F.col("customer_segment").alias("from_segment")).join(
        after.select("customer_id", F.col("customer_segment").alias("to_segment")), "customer_id", "full_outer"
    )
    return moved.groupBy(
        F.coalesce("from_segment", F.lit(NOT_SCORED)).alias("from_segment"),
        F.coalesce("to_segment", F.lit(NOT_SCORED)).alias("to_segment"),
    ).agg(F.count(F.lit(1)).cast("long").alias("customers"))


# Reference SQL (DuckDB).  NTILE with customer_id as the final tie-break.
RFM_CTE = (
    GOLD_CTE
    + """,
snapshot AS (SELECT CAST(max(invoice_timestamp) AS DATE) + 1 AS snapshot_date FROM fact),
rfm_metrics AS (
  SELECT customer_id, country, CAST(snapshot_date - CAST(last_order_timestamp AS DATE) AS BIGINT) AS recency_days,
         total_orders AS frequency, lifetime_spend AS monetary
  FROM dim_customers, snapshot WHERE lifetime_spend > 0
),
rfm_scores AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS BIGINT) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS BIGINT) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS BIGINT) AS m_score
  FROM rfm_metrics
),
rfm_segments AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                 WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
                 WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                 WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers'
                 ELSE 'Standard Buyers' END AS customer_segment
  FROM rfm_scores
),
seg_sums AS (
  SELECT customer_segment, count(*) AS n, sum(recency_days) AS rs, sum(frequency) AS fs,
         sum(CAST(round(monetary * 100) AS BIGINT)) AS c
  FROM rfm_segments GROUP BY 1
)
"""
)

RFM_METRICS_SQL = "WITH " + RFM_CTE + " SELECT * FROM rfm_metrics"
RFM_SCORES_SQL = "WITH " + RFM_CTE + " SELECT * FROM rfm_scores"
RFM_SEGMENTS_SQL = "WITH " + RFM_CTE + " SELECT * FROM rfm_segments"
RFM_SEGMENT_REPORT_SQL = (
    "WITH "
    + RFM_CTE
    + """
SELECT customer_segment, n AS total_customers,
       CAST((2 * rs * 10 + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_recency_days,
       CAST((2 * fs * 10 + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_orders,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100.0 AS avg_lifetime_spend,
       CAST(c AS DOUBLE) / 100.0 AS total_revenue
FROM seg_sums ORDER BY c DESC, customer_segment
"""
)
RFM_SEGMENT_REVENUE_SQL = (
    "WITH "
    + RFM_CTE
    + """
SELECT customer_segment, n AS total_customers, CAST(c AS DOUBLE) / (CAST(n AS DOUBLE) * 100.0) AS avg_spend,
       CAST(c AS DOUBLE) / 100.0 AS total_revenue
FROM seg_sums ORDER BY c DESC, customer_segment
"""
)
SEGMENT_BY_COUNTRY_SQL = (
    "WITH "
    + RFM_CTE
    + """
SELECT country, customer_segment, count(*) AS customers,
       CAST(sum(CAST(round(monetary * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_monetary
FROM rfm_segments GROUP BY 1, 2
"""
)


def _segments_ctes(lines: str, p: str) -> str:
    """DuckDB CTEs named ``{p}segments`` etc.: RFM segments computed from the view ``lines``."""
    return f"""
{p}cc AS (SELECT customer_id, country, count(*) AS n FROM {lines} WHERE country IS NOT NULL GROUP BY 1, 2),
{p}tc AS (SELECT customer_id, country FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rk FROM {p}cc) WHERE rk = 1),
{p}dim AS (
  SELECT s.customer_id, t.country, max(invoice_timestamp) AS last_ts, count(DISTINCT invoice_no) AS orders,
         sum(CASE WHEN NOT is_cancellation THEN CAST(round(total_amount * 100) AS BIGINT) ELSE 0 END) AS c
  FROM {lines} s LEFT JOIN {p}tc t ON s.customer_id = t.customer_id GROUP BY 1, 2),
{p}snap AS (SELECT CAST(max(invoice_timestamp) AS DATE) + 1 AS d FROM {lines}),
{p}metrics AS (
  SELECT customer_id, country, CAST(d - CAST(last_ts AS DATE) AS BIGINT) AS recency_days, orders AS frequency,
         CAST(c AS DOUBLE) / 100.0 AS monetary FROM {p}dim, {p}snap WHERE c > 0),
{p}segments AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                 WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
                 WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                 WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers'
                 ELSE 'Standard Buyers' END AS customer_segment
  FROM (SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS BIGINT) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS BIGINT) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS BIGINT) AS m_score
  FROM {p}metrics))
"""


_BEFORE_AS_OF = ", before_as_of AS (SELECT * FROM silver WHERE invoice_timestamp < TIMESTAMP '2021-01-01 00:00:00'),"

RFM_AS_OF_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + _BEFORE_AS_OF
    + _segments_ctes("before_as_of", "then_")
    + """
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, customer_segment,
       DATE '2021-01-01' AS as_of_date FROM then_segments
"""
)

SEGMENT_MIGRATION_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + _BEFORE_AS_OF
    + _segments_ctes("before_as_of", "then_")
    + ","
    + _segments_ctes("silver", "now_")
    + """
SELECT coalesce(a.customer_segment, 'Not Scored') AS from_segment,
       coalesce(b.customer_segment, 'Not Scored') AS to_segment, count(*) AS customers
FROM then_segments a FULL OUTER JOIN now_segments b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""
)
