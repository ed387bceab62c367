"""Declared schemas of every stored table.  Nothing is inferred at run time."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Raw invoice lines, named as in the shop's export header.
BRONZE = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", LongType()),
        StructField("InvoiceDate", TimestampNTZType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", DoubleType()),
        StructField("Country", StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

SILVER = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("product_description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_timestamp", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("customer_id", IntegerType()),
        StructField("country", StringType()),
        StructField("is_cancellation", BooleanType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

DIM_CUSTOMERS = StructType(
    [
        StructField("customer_id", IntegerType()),
        StructField("country", StringType()),
        StructField("first_order_timestamp", TimestampNTZType()),
        StructField("last_order_timestamp", TimestampNTZType()),
        StructField("total_orders", LongType()),
        StructField("lifetime_spend", DoubleType()),
    ]
)

DIM_PRODUCTS = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("product_name", StringType()),
        StructField("avg_unit_price", DoubleType()),
    ]
)

FACT_SALES = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("customer_id", IntegerType()),
        StructField("stock_code", StringType()),
        StructField("invoice_timestamp", TimestampNTZType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("is_cancellation", BooleanType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

# The delivery feed: bronze line columns plus landing metadata.
DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        *BRONZE.fields,
    ]
)

# A binary-file listing, as spark.read.format("binaryFile") produces it.
BINARY_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

# Distinct invoices of each customer, with the hash bucket of the invoice number.
INVOICE_PAIRS = StructType(
    [
        StructField("customer_id", IntegerType()),
        StructField("invoice_no", StringType()),
        StructField("invoice_bucket", IntegerType()),
    ]
)
