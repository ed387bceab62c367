"""Sales reporting over the fact: KPIs, rankings, calendar series and invoice summaries.

Distinct counts of invoices and customers are taken after a first aggregation to one row
per (group, invoice, customer), which Spark combines on the map side.  The distinct
count then runs over invoice-level rows, not lines.  All money is summed as BIGINT cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions import (
    amount_from_cents,
    cents_of,
    div_half_away,
    floor_div,
    month_start,
    weekday_monday1,
)
from giftledger.operators.cleaning import SILVER_LINES_CTE
from giftledger.operators.ranking import POSITION, TOTAL, with_positions
from giftledger.operators.star import GOLD_CTE


def _money(c: str):
    return amount_from_cents(F.col(c))


def _aov(cents: str, orders: str):
    """Unrounded revenue / orders, rounded to cents; NULL when there are no orders."""
    return amount_from_cents(div_half_away(F.col(cents), F.col(orders)))


def _per_invoice(fact: DataFrame, keys: list) -> DataFrame:
    """One row per (keys, invoice_no, customer_id) with line-level sums."""
    return fact.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.sum(cents_of(F.col("total_amount"))).alias("cents"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("is_cancellation"), cents_of(F.col("total_amount"))).otherwise(F.lit(0))).alias(
            "cancel_cents"
        ),
    )


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: total_revenue, total_orders, active_customers, avg_order_value.

    Revenue is net of cancellations.  With no lines: (NULL, 0, 0, NULL).
    """
    per_invoice = _per_invoice(fact, [])
    return per_invoice.agg(
        F.sum("cents").alias("cents"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
    ).select(
        _money("cents").alias("total_revenue"),
        F.col("total_orders").cast("long"),
        F.col("active_customers").cast("long"),
        _aov("cents", "total_orders").alias("avg_order_value"),
    )


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest net revenue, with units sold.

    The fact is reduced to one row per stock code before it meets the product dimension,
    so the join is code-to-code.  Codes sharing a name merge; NULL names form a group.
    """
    per_code = fact.groupBy("stock_code").agg(
        F.sum("quantity").alias("units"), F.sum(cents_of(F.col("total_amount"))).alias("cents")
    )
    return _top_names(per_code.join(products.select("stock_code", "product_name"), "stock_code"), n)


def _top_names(named: DataFrame, n: int) -> DataFrame:
    by_name = named.groupBy("product_name").agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    return (
        by_name.orderBy(F.col("cents").desc(), F.col("product_name").asc_nulls_last())
        .limit(n)
        .select(
            "product_name",
            F.col("units").cast("long").alias("units_sold"),
            _money("cents").alias("total_revenue"),
        )
    )


def _name_order(lines: str):
    """Sorts a code's descriptions: most lines first, ties to the lowest; NULL is no name."""
    described = F.col("product_description").isNotNull()
    return F.when(described, F.struct((-F.col(lines)).alias("fewer"), F.col("product_description")))


def top_products_of_lines(silver: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`top_products`, from cleaned lines in one scan.

    One aggregation per (stock code, description) gives both the code's sums and its name.
    """
    per_description = silver.where(F.col("stock_code").isNotNull()).groupBy("stock_code", "product_description").agg(
        F.sum("quantity").alias("units"),
        F.sum(cents_of(F.col("total_amount"))).alias("cents"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_code = per_description.groupBy("stock_code").agg(
        F.min_by("product_description", _name_order("lines")).alias("product_name"),
        F.sum("units").alias("units"),
        F.sum("cents").alias("cents"),
    )
    return _top_names(per_code, n)


def _period_figures(fact: DataFrame, key_name: str, key) -> DataFrame:
    per_invoice = _per_invoice(fact.withColumn(key_name, key), [key_name])
    return per_invoice.groupBy(key_name).agg(
        F.sum("cents").alias("cents"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("cancel_cents").alias("cancel_cents"),
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per calendar month: revenue, orders, customers, lines, average order value, cancelled amount."""
    return _period_figures(fact, "month", month_start(F.col("invoice_timestamp"))).select(
        "month",
        _money("cents").alias("revenue"),
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        F.col("lines").cast("long"),
        _aov("cents", "orders").alias("avg_order_value"),
        _money("cancel_cents").alias("cancelled_amount"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per calendar date with lines: revenue, orders, customers, units."""
    return _period_figures(fact, "sale_date", F.to_date("invoice_timestamp")).select(
        "sale_date",
        _money("cents").alias("revenue"),
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        F.col("units").cast("long"),
    )


def country_sales(silver: DataFrame) -> DataFrame:
    """Per (trimmed) country of the lines: revenue, orders, customers, average order value."""
    return _period_figures(silver, "country", F.col("country")).select(
        "country",
        _money("cents").alias("revenue"),
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        _aov("cents", "orders").alias("avg_order_value"),
    )


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Lines, orders and revenue by weekday (1 = Monday) and hour of the zoneless timestamp."""
    keyed = fact.select(
        weekday_monday1(F.col("invoice_timestamp")).alias("weekday"),
        F.hour("invoice_timestamp").cast("int").alias("hour"),
        "invoice_no",
        cents_of(F.col("total_amount")).alias("cents"),
    )
    per_invoice = keyed.groupBy("weekday", "hour", "invoice_no").agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("lines")
    )
    return per_invoice.groupBy("weekday", "hour").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count("invoice_no").cast("long").alias("orders"),
        _money_sum("cents").alias("revenue"),
    )


def _money_sum(c: str):
    return amount_from_cents(F.sum(c))


def top_products_per_country(silver: DataFrame, n: int = 5) -> DataFrame:
    """Per country, the ``n`` stock codes with the highest net revenue.

    The lines are scanned once, into one row per (country, stock code, description).  A
    code's name is its most frequent description in all countries; ties go to the lowest.
    The rank filter over the per-country window lets Spark keep only the leading rows of
    each country inside every task before the shuffle.
    """
    code, description = Window.partitionBy("stock_code"), Window.partitionBy("stock_code", "product_description")
    per_code = (
        silver.groupBy("country", "stock_code", "product_description")
        .agg(
            F.sum(cents_of(F.col("total_amount"))).alias("cents"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("described", F.sum("lines").over(description))
        .withColumn("product_name", F.min_by("product_description", _name_order("described")).over(code))
        # NULL codes are sold but have no name.
        .withColumn("product_name", F.when(F.col("stock_code").isNotNull(), F.col("product_name")))
        .groupBy("country", "stock_code")
        .agg(F.sum("cents").alias("cents"), F.sum("units").alias("units"), F.first("product_name").alias("product_name"))
    )
    order = Window.partitionBy("country").orderBy(F.col("cents").desc(), F.col("stock_code").asc())
    top = per_code.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select(
        "country",
        F.col("rank").cast("int"),
        "stock_code",
        "product_name",
        F.col("units").cast("long"),
        _money("cents").alias("revenue"),
    )


def invoice_totals(fact: DataFrame) -> DataFrame:
    """One row per non-NULL invoice number: customer, time, lines, units, net amount, cancellation."""
    return (
        fact.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_timestamp").alias("invoice_timestamp"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(cents_of(F.col("total_amount"))).alias("cents"),
            F.bool_or("is_cancellation").alias("has_cancellation"),
        )
        .select(
            "invoice_no",
            "customer_id",
            "invoice_timestamp",
            F.col("lines").cast("long"),
            F.col("units").cast("long"),
            _money("cents").alias("net_amount"),
            "has_cancellation",
        )
    )


def order_value_percentiles(invoices: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile and mean of order values.

    Orders are invoices without cancelled lines.  Ranks come from a range-partitioned
    numbering, so no task ever holds all orders.
    """
    orders = invoices.where(~F.col("has_cancellation")).select(
        "invoice_no", cents_of(F.col("net_amount")).alias("cents")
    )
    ranked = with_positions(orders, [F.col("cents").asc(), F.col("invoice_no").asc()], partitions)

    def nearest_rank(pct: int):
        # smallest position k with k >= pct% of n, i.e. ceil(pct * n / 100)
        return floor_div(F.col(TOTAL) * pct + 99, F.lit(100))

    picked = ranked.select(
        F.when(F.col(POSITION) == nearest_rank(50), F.col("cents")).alias("c50"),
        F.when(F.col(POSITION) == nearest_rank(90), F.col("cents")).alias("c90"),
        F.when(F.col(POSITION) == nearest_rank(99), F.col("cents")).alias("c99"),
        "cents",
    )
    return picked.agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("c50").alias("c50"),
        F.max("c90").alias("c90"),
        F.max("c99").alias("c99"),
        F.sum("cents").alias("cents"),
    ).select(
        F.col("orders").cast("long"),
        _money("c50").alias("p50"),
        _money("c90").alias("p90"),
        _money("c99").alias("p99"),
        amount_from_cents(div_half_away(F.col("cents"), F.col("orders"))).alias("mean_value"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Number of orders per basket size (distinct stock codes) over invoices without cancellations."""
    per_order = (
        fact.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.count_distinct("stock_code").alias("basket_size"), F.bool_or("is_cancellation").alias("cancelled"))
        .where(~F.col("cancelled"))
    )
    return per_order.groupBy(F.col("basket_size").cast("long").alias("basket_size")).agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    )


def customer_monthly_spend(fact: DataFrame) -> DataFrame:
    """Per (customer, month): net spend, orders and units."""
    keyed = fact.withColumn("month", month_start(F.col("invoice_timestamp")))
    per_invoice = keyed.groupBy("customer_id", "month", "invoice_no").agg(
        F.sum(cents_of(F.col("total_amount"))).alias("cents"), F.sum("quantity").alias("units")
    )
    return per_invoice.groupBy("customer_id", "month").agg(
        _money_sum("cents").alias("net_amount"),
        F.count("invoice_no").cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
    )


def product_monthly_units(fact: DataFrame) -> DataFrame:
    """Per (stock code, month): net units, gross units (non-cancelled lines) and net revenue."""
    return fact.groupBy("stock_code", month_start(F.col("invoice_timestamp")).alias("month")).agg(
        F.sum("quantity").cast("long").alias("net_units"),
        F.sum(F.when(~F.col("is_cancellation"), F.col("quantity")).otherwise(F.lit(0))).cast("long").alias(
            "gross_units"
        ),
        _money_sum_expr(cents_of(F.col("total_amount"))).alias("revenue"),
    )


def _money_sum_expr(c):
    return amount_from_cents(F.sum(c))


def product_return_rates(fact: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned or cancelled, and their ratio (4 dp)."""
    sums = fact.groupBy("stock_code").agg(
        F.sum(
            F.when((F.col("quantity") > 0) & ~F.col("is_cancellation"), F.col("quantity")).otherwise(F.lit(0))
        ).alias("sold"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(F.lit(0))).alias("returned"),
    )
    rate = div_half_away(F.col("returned").cast("long") * 10000, F.col("sold").cast("long")).cast("double") / F.lit(
        10000.0
    )
    return sums.select(
        "stock_code",
        F.col("sold").cast("long").alias("sold_units"),
        F.col("returned").cast("long").alias("returned_units"),
        rate.alias("return_rate"),
    )


def monthly_cancellations(fact: DataFrame) -> DataFrame:
    """Per month: flagged lines, C-prefixed invoices, cancelled amount and the flagged share of lines."""
    keyed = fact.select(
        month_start(F.col("invoice_timestamp")).alias("month"),
        "is_cancellation",
        F.when(F.col("invoice_no").startswith("C"), F.col("invoice_no")).alias("c_invoice"),
        cents_of(F.col("total_amount")).alias("cents"),
    )
    per_invoice = keyed.groupBy("month", "c_invoice").agg(
        F.count_if(F.col("is_cancellation")).alias("flagged"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("is_cancellation"), F.col("cents")).otherwise(F.lit(0))).alias("cancel_cents"),
    )
    agg = per_invoice.groupBy("month").agg(
        F.sum("flagged").alias("flagged"),
        F.count("c_invoice").alias("c_invoices"),
        F.sum("cancel_cents").alias("cancel_cents"),
        F.sum("lines").alias("lines"),
    )
    share = div_half_away(F.col("flagged") * 10000, F.col("lines")).cast("double") / F.lit(10000.0)
    return agg.select(
        "month",
        F.col("flagged").cast("long").alias("cancelled_lines"),
        F.col("c_invoices").cast("long").alias("cancelled_invoices"),
        _money("cancel_cents").alias("cancelled_amount"),
        share.alias("line_share"),
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime spend; ties to the lower customer id."""
    top = customers.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc()).limit(n)
    order = Window.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "country",
        "lifetime_spend",
        "total_orders",
    )


# Reference SQL (DuckDB) over a view named invoice_lines.
_AOV = "CAST(sign(c) * ((2 * abs(c) + o) // (2 * o)) AS DOUBLE) / 100.0"

SALES_KPIS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + f"""
SELECT CAST(c AS DOUBLE) / 100.0 AS total_revenue, o AS total_orders, k AS active_customers,
       CASE WHEN o > 0 THEN {_AOV} END AS avg_order_value
FROM (SELECT sum(cents) AS c, count(DISTINCT invoice_no) AS o, count(DISTINCT customer_id) AS k FROM fact)
"""
)

TOP_PRODUCTS_SQL = (
    "WITH "
    + GOLD_CTE
    + """
SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.cents) AS DOUBLE) / 100.0 AS total_revenue
FROM fact f JOIN dim_products p ON f.stock_code = p.stock_code
GROUP BY p.product_name
ORDER BY sum(f.cents) DESC, p.product_name ASC NULLS LAST
LIMIT 10
"""
)

MONTHLY_SALES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + f"""
SELECT month, CAST(c AS DOUBLE) / 100.0 AS revenue, o AS orders, k AS customers, n AS lines,
       CASE WHEN o > 0 THEN {_AOV} END AS avg_order_value, CAST(x AS DOUBLE) / 100.0 AS cancelled_amount
FROM (SELECT CAST(date_trunc('month', invoice_timestamp) AS DATE) AS month, sum(cents) AS c,
             count(DISTINCT invoice_no) AS o, count(DISTINCT customer_id) AS k, count(*) AS n,
             sum(CASE WHEN is_cancellation THEN cents ELSE 0 END) AS x
      FROM fact GROUP BY 1)
"""
)

DAILY_SALES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT CAST(invoice_timestamp AS DATE) AS sale_date, CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact GROUP BY 1
"""
)

COUNTRY_SALES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + f"""
SELECT country, CAST(c AS DOUBLE) / 100.0 AS revenue, o AS orders, k AS customers,
       CASE WHEN o > 0 THEN {_AOV} END AS avg_order_value
FROM (SELECT country, sum(CAST(round(total_amount * 100) AS BIGINT)) AS c, count(DISTINCT invoice_no) AS o,
             count(DISTINCT customer_id) AS k FROM silver GROUP BY 1)
"""
)

WEEKDAY_HOUR_PROFILE_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT CAST(isodow(invoice_timestamp) AS INTEGER) AS weekday, CAST(hour(invoice_timestamp) AS INTEGER) AS hour,
       count(*) AS lines, count(DISTINCT invoice_no) AS orders, CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue
FROM fact GROUP BY 1, 2
"""
)

TOP_PRODUCTS_PER_COUNTRY_SQL = (
    "WITH "
    + GOLD_CTE
    + """
, per_code AS (
  SELECT country, stock_code, sum(CAST(round(total_amount * 100) AS BIGINT)) AS c, sum(quantity) AS u
  FROM silver GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY c DESC, stock_code) AS rk FROM per_code
)
SELECT r.country, CAST(r.rk AS INTEGER) AS rank, r.stock_code, p.product_name, CAST(r.u AS BIGINT) AS units,
       CAST(r.c AS DOUBLE) / 100.0 AS revenue
FROM ranked r LEFT JOIN dim_products p ON r.stock_code = p.stock_code
WHERE r.rk <= 5
"""
)

INVOICE_TOTALS_CTE = """
invoices AS (
  SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_timestamp) AS invoice_timestamp,
         count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(cents) AS cents,
         bool_or(is_cancellation) AS has_cancellation
  FROM fact WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
"""

INVOICE_TOTALS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + ","
    + INVOICE_TOTALS_CTE
    + """
SELECT invoice_no, customer_id, invoice_timestamp, lines, units, CAST(cents AS DOUBLE) / 100.0 AS net_amount,
       has_cancellation FROM invoices
"""
)

ORDER_VALUE_PERCENTILES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + ","
    + INVOICE_TOTALS_CTE
    + """
, o AS (SELECT cents, row_number() OVER (ORDER BY cents, invoice_no) AS pos, count(*) OVER () AS n
        FROM invoices WHERE NOT has_cancellation)
SELECT count(*) AS orders,
       CAST(max(CASE WHEN pos = (50 * n + 99) // 100 THEN cents END) AS DOUBLE) / 100.0 AS p50,
       CAST(max(CASE WHEN pos = (90 * n + 99) // 100 THEN cents END) AS DOUBLE) / 100.0 AS p90,
       CAST(max(CASE WHEN pos = (99 * n + 99) // 100 THEN cents END) AS DOUBLE) / 100.0 AS p99,
       CASE WHEN count(*) > 0 THEN
         CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100.0 END
         AS mean_value
FROM o
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT CAST(basket_size AS BIGINT) AS basket_size, count(*) AS orders FROM (
  SELECT invoice_no, count(DISTINCT stock_code) AS basket_size FROM fact
  WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING NOT bool_or(is_cancellation))
GROUP BY 1
"""
)

CUSTOMER_MONTHLY_SPEND_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT customer_id, CAST(date_trunc('month', invoice_timestamp) AS DATE) AS month,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS net_amount, count(DISTINCT invoice_no) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact GROUP BY 1, 2
"""
)

PRODUCT_MONTHLY_UNITS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT stock_code, CAST(date_trunc('month', invoice_timestamp) AS DATE) AS month,
       CAST(sum(quantity) AS BIGINT) AS net_units,
       CAST(sum(CASE WHEN NOT is_cancellation THEN quantity ELSE 0 END) AS BIGINT) AS gross_units,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue
FROM fact GROUP BY 1, 2
"""
)

PRODUCT_RETURN_RATES_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT stock_code, s AS sold_units, r AS returned_units,
       CASE WHEN s <> 0 THEN CAST(sign(r) * ((2 * abs(r) * 10000 + s) // (2 * s)) AS DOUBLE) / 10000.0 END AS return_rate
FROM (SELECT stock_code,
             CAST(sum(CASE WHEN quantity > 0 AND NOT is_cancellation THEN quantity ELSE 0 END) AS BIGINT) AS s,
             CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS r
      FROM fact GROUP BY 1)
"""
)

MONTHLY_CANCELLATIONS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT month, f AS cancelled_lines, ci AS cancelled_invoices, CAST(x AS DOUBLE) / 100.0 AS cancelled_amount,
       CAST((2 * f * 10000 + n) // (2 * n) AS DOUBLE) / 10000.0 AS line_share
FROM (SELECT CAST(date_trunc('month', invoice_timestamp) AS DATE) AS month,
             count(*) FILTER (WHERE is_cancellation) AS f,
             count(DISTINCT CASE WHEN starts_with(invoice_no, 'C') THEN invoice_no END) AS ci,
             sum(CASE WHEN is_cancellation THEN cents ELSE 0 END) AS x, count(*) AS n
      FROM fact GROUP BY 1)
"""
)

TOP_CUSTOMERS_SQL = (
    "WITH "
    + GOLD_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, country, lifetime_spend, total_orders
FROM dim_customers ORDER BY lifetime_spend DESC, customer_id LIMIT 10
"""
)
