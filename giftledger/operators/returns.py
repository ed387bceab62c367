"""Returned units traced back to the invoices that sold them.

Lines are first added up to one row per customer, stock code and invoice, and codes that a
customer never returned are dropped.  What is left is settled in time order like a stack: a
sale puts its units on top, a return takes them from there.  The rows of a partition are
sorted and read as a stream, so a task holds the open sales of one customer and code only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = ["customer_id", "stock_code"]
_MATCHES = (
    "customer_id int, stock_code string, return_invoice_no string, sale_invoice_no string, units bigint, "
    "returned_on date, sold_on date"
)


def invoice_units(fact: DataFrame) -> DataFrame:
    """Units sold and returned, and the earliest time, per customer, stock code and invoice number.

    Lines without an invoice number are left out.  Positive quantities on cancelled lines are
    neither sales nor returns.
    """
    quantity = F.col("quantity").cast("long")
    return (
        fact.where(F.col("invoice_no").isNotNull())
        .groupBy(*_KEY, "invoice_no")
        .agg(
            F.sum(F.when((quantity > 0) & ~F.col("is_cancellation"), quantity).otherwise(0)).alias("sold"),
            F.sum(F.when(quantity < 0, -quantity).otherwise(0)).alias("returned"),
            F.min("invoice_timestamp").alias("time"),
        )
    )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted events (customer_id, stock_code, invoice_no, day, is_return, units) to matches."""
    names = [part.split()[0] for part in _MATCHES.split(", ")]
    kinds = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32()]
    key, open_sales = None, []
    for batch in batches:
        matches = []
        for customer, code, invoice, day, is_return, units in zip(*(column.to_pylist() for column in batch.columns)):
            if (customer, code) != key:
                key, open_sales = (customer, code), []
            if not is_return:
                open_sales.append((invoice, day, units))
                continue
            while units and open_sales:
                sale, sold_on, left = open_sales.pop()
                taken = min(units, left)
                matches.append((customer, code, invoice, sale, taken, day, sold_on))
                units -= taken
                if left > taken:
                    open_sales.append((sale, sold_on, left - taken))
            if units:
                matches.append((customer, code, invoice, None, units, day, None))
        columns = zip(*matches) if matches else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def returns_matched_to_sales(fact: DataFrame) -> DataFrame:
    """One row per return and the sale it takes units from, with their number and the days between.

    Returns are settled by time, then invoice number.  Each takes units from the customer's
    latest sales of the code up to its own time, its own invoice included; equal times go to
    the highest invoice number.  Units that no sale covers form a row without a sale.
    """
    events = (
        invoice_units(fact)
        .repartition(*_KEY)
        .withColumn("ever_returned", F.sum("returned").over(Window.partitionBy(*_KEY)))
        .where("ever_returned > 0")
        .selectExpr(
            *_KEY, "invoice_no", "time",
            "inline(array(named_struct('is_return', false, 'units', sold), named_struct('is_return', true, 'units', returned)))",
        )
        .where("units > 0")
    )
    return (
        events.sortWithinPartitions(*_KEY, "time", "is_return", "invoice_no")
        .select(*_KEY, "invoice_no", F.to_date("time").alias("day"), "is_return", "units")
        .mapInArrow(_settle, _MATCHES)
        .select(
            *_KEY, "return_invoice_no", "sale_invoice_no", "units",
            F.datediff("returned_on", "sold_on").cast("long").alias("days_since_sale"),
        )
    )
