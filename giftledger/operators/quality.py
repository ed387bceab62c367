"""Data-quality reports over raw and cleaned lines.

Each report reduces the data with one hash aggregation (combined on the map side)
before any collection step, so group sizes are bounded by distinct values, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions import clean_text
from giftledger.operators.cleaning import SILVER_LINES_CTE
from giftledger.operators.star import GOLD_CTE
from giftledger.operators.whole_rows import by_whole_row
from giftledger.schemas import BRONZE_COLUMNS


def duplicate_line_groups(bronze: DataFrame) -> DataFrame:
    """Distinct raw lines that occur at least twice, with their number of copies."""
    return (
        by_whole_row(bronze.select(*BRONZE_COLUMNS), bronze.count())
        .groupBy(*BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*BRONZE_COLUMNS, F.col("copies").cast("long"))
    )


def description_variants(bronze: DataFrame) -> DataFrame:
    """Stock codes with two or more raw descriptions, and how many remain after cleaning."""
    per_text = bronze.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy(F.col("StockCode").alias("stock_code"))
        .agg(
            F.count("Description").alias("distinct_raw"),
            F.count_distinct(clean_text(F.col("Description"))).alias("distinct_clean"),
            F.sum(F.when(F.col("Description").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_lines"),
        )
        .where(F.col("distinct_raw") >= 2)
        .select(
            "stock_code",
            F.col("distinct_raw").cast("long"),
            F.col("distinct_clean").cast("long"),
            F.col("null_lines").cast("long"),
        )
    )


def shared_product_names(products: DataFrame) -> DataFrame:
    """Product names held by two or more stock codes, with the sorted codes."""
    return (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("stock_codes"))
        .withColumn("code_count", F.size("stock_codes").cast("long"))
        .where(F.col("code_count") >= 2)
    )


def customer_country_conflicts(silver: DataFrame) -> DataFrame:
    """Customers whose lines carry several countries: the countries, the one the customer
    dimension picks (most lines, ties to the lowest) and whether the top count was tied."""
    per_country = (
        silver.where(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_country.groupBy("customer_id").agg(
        F.collect_list(F.struct("n", "country")).alias("counts"),
        F.max("n").alias("top"),
        F.min_by("country", F.struct((-F.col("n")).alias("neg"), F.col("country"))).alias("chosen_country"),
    )
    return grouped.where(F.size("counts") >= 2).select(
        "customer_id",
        F.sort_array(F.transform("counts", lambda x: x["country"])).alias("countries"),
        F.size("counts").cast("long").alias("country_count"),
        "chosen_country",
        (F.size(F.filter("counts", lambda x: x["n"] == F.col("top"))) >= 2).alias("tied"),
    )


def unflagged_returns(silver: DataFrame) -> DataFrame:
    """Negative-quantity silver lines on invoices whose number does not start with upper-case C."""
    c_invoice = F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    return silver.where((F.col("quantity") < 0) & ~c_invoice).select(
        "invoice_no", "stock_code", "quantity", "invoice_timestamp", "customer_id", "total_amount"
    )


def _value_text(df: DataFrame, name: str):
    """A column as text for distinct counting; doubles by value, so -0.0 equals 0.0."""
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype in ("double", "float"):
        c = c + F.lit(0.0)
    return c.cast("string")


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Per raw column: row count, NULL count and exact distinct non-NULL values.

    The columns are unpivoted to (column, value) and reduced to distinct pairs with their
    multiplicity, so every column is profiled in one shuffle.
    """
    as_text = bronze.select(*[_value_text(bronze, c).alias(c) for c in BRONZE_COLUMNS])
    long = as_text.unpivot([], BRONZE_COLUMNS, "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # a row without lines for each column, so that an empty table has a profile too
    names = F.explode(F.array(*[F.lit(c) for c in BRONZE_COLUMNS]))
    none = bronze.sparkSession.range(1).select(names.alias("column_name"), F.lit(None).cast("string"), F.lit(0).cast("long"))
    pairs = pairs.unionAll(none)
    return pairs.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).cast("long").alias("null_count"),
        F.count("value").cast("long").alias("distinct_count"),
    )


# Reference SQL (DuckDB) over a view named invoice_lines.
DUPLICATE_LINE_GROUPS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
"""

DESCRIPTION_VARIANTS_SQL = """
SELECT StockCode AS stock_code, count(DISTINCT Description) AS distinct_raw,
       count(DISTINCT trim(upper(replace(Description, 'ß', 'SS')),
         ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
         || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239)
         || chr(8287) || chr(12288))) AS distinct_clean,
       count(*) FILTER (WHERE Description IS NULL) AS null_lines
FROM invoice_lines GROUP BY StockCode HAVING count(DISTINCT Description) >= 2
"""

SHARED_PRODUCT_NAMES_SQL = (
    "WITH "
    + GOLD_CTE
    + """
SELECT product_name, list_sort(list(stock_code)) AS stock_codes, count(*) AS code_count
FROM dim_products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
)

CUSTOMER_COUNTRY_CONFLICTS_SQL = (
    "WITH "
    + GOLD_CTE
    + """
, per AS (SELECT customer_id, list_sort(list(country)) AS countries, count(*) AS country_count,
                 max(n) AS top
          FROM country_counts GROUP BY 1),
ties AS (SELECT c.customer_id, count(*) AS at_top FROM country_counts c JOIN per p
         ON c.customer_id = p.customer_id AND c.n = p.top GROUP BY 1)
SELECT p.customer_id, p.countries, p.country_count, d.country AS chosen_country, t.at_top >= 2 AS tied
FROM per p JOIN ties t ON p.customer_id = t.customer_id JOIN dim_customers d ON p.customer_id = d.customer_id
WHERE p.country_count >= 2
"""
)

UNFLAGGED_RETURNS_SQL = (
    "WITH "
    + SILVER_LINES_CTE
    + """
SELECT invoice_no, stock_code, quantity, invoice_timestamp, customer_id, total_amount FROM silver
WHERE quantity < 0 AND NOT coalesce(starts_with(invoice_no, 'C'), false)
"""
)

BRONZE_PROFILE_SQL = """
SELECT 'InvoiceNo' AS column_name, count(*) AS row_count, count(*) - count(InvoiceNo) AS null_count,
       count(DISTINCT InvoiceNo) AS distinct_count FROM invoice_lines
UNION ALL SELECT 'StockCode', count(*), count(*) - count(StockCode), count(DISTINCT StockCode) FROM invoice_lines
UNION ALL SELECT 'Description', count(*), count(*) - count(Description), count(DISTINCT Description) FROM invoice_lines
UNION ALL SELECT 'Quantity', count(*), count(*) - count(Quantity), count(DISTINCT Quantity) FROM invoice_lines
UNION ALL SELECT 'InvoiceDate', count(*), count(*) - count(InvoiceDate), count(DISTINCT InvoiceDate) FROM invoice_lines
UNION ALL SELECT 'UnitPrice', count(*), count(*) - count(UnitPrice), count(DISTINCT UnitPrice) FROM invoice_lines
UNION ALL SELECT 'CustomerID', count(*), count(*) - count(CustomerID), count(DISTINCT CustomerID) FROM invoice_lines
UNION ALL SELECT 'Country', count(*), count(*) - count(Country), count(DISTINCT Country) FROM invoice_lines
"""
