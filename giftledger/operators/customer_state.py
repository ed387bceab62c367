"""Incremental upkeep of the customer dimension.

Rebuilding the dimension from all history costs a pass over every line.  Instead the
stored dimension keeps two small companions that make each field mergeable:
per-(customer, country) line counts, for the most frequent country with its tie rule,
and the distinct (customer, invoice) pairs, so an invoice number seen on both sides of a
merge counts once.  Times merge by min and max, spend by exact cent sums.

Each pair carries ``invoice_bucket``, a hash bucket of its invoice number.  A merge looks
for earlier sightings of the new invoices only in the buckets those invoices fall in;
stored partitioned by bucket, the lookup reads only those partitions, and it stays exact
because an invoice number always hashes to the same bucket.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of


class CustomerState(NamedTuple):
    dimension: DataFrame
    country_counts: DataFrame
    invoices: DataFrame


def _country_counts(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


INVOICE_BUCKETS = 32


def invoice_bucket(invoice_no: Column) -> Column:
    """Hash bucket (0 to INVOICE_BUCKETS - 1) of an invoice number."""
    return F.pmod(F.xxhash64(invoice_no), F.lit(INVOICE_BUCKETS)).cast("int")


def _invoices(silver: DataFrame) -> DataFrame:
    """Distinct (customer_id, invoice_no, invoice_bucket) of lines with an invoice number."""
    return (
        silver.where(F.col("invoice_no").isNotNull())
        .select("customer_id", "invoice_no")
        .distinct()
        .withColumn("invoice_bucket", invoice_bucket(F.col("invoice_no")))
    )


def _order_counts(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias(name))


def _sums(silver: DataFrame) -> DataFrame:
    return silver.groupBy("customer_id").agg(
        F.min("invoice_timestamp").alias("first_order_timestamp"),
        F.max("invoice_timestamp").alias("last_order_timestamp"),
        F.sum(F.when(~F.col("is_cancellation"), cents_of(F.col("total_amount"))).otherwise(F.lit(0))).alias(
            "spend_cents"
        ),
    )


def _top_country(counts: DataFrame) -> DataFrame:
    """Most lines wins; ties go to the lowest country."""
    return counts.groupBy("customer_id").agg(
        F.min_by("country", F.struct((-F.col("lines")).alias("neg"), F.col("country"))).alias("country")
    )


def _dimension(totals: DataFrame, top: DataFrame) -> DataFrame:
    """Dimension rows from per-customer totals (with ``orders`` and ``spend_cents``) and top countries."""
    return (
        totals.join(top, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "first_order_timestamp",
            "last_order_timestamp",
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("total_orders"),
            amount_from_cents(F.col("spend_cents")).alias("lifetime_spend"),
        )
    )


def customer_state(silver: DataFrame) -> CustomerState:
    """The customer dimension and its merge companions, built from silver lines."""
    counts = _country_counts(silver)
    invoices = _invoices(silver)
    orders = _order_counts(invoices, "orders")
    totals = _sums(silver).join(orders, "customer_id", "left")
    return CustomerState(_dimension(totals, _top_country(counts)), counts, invoices)


def merge_customer_state(existing: CustomerState, delta: DataFrame) -> CustomerState:
    """Merge new silver lines into a stored customer state without reading old lines.

    Customers seen again are updated, new ones inserted, the rest kept unchanged.
    """
    return merge_with_new_invoices(existing, delta)[0]


def merge_with_new_invoices(existing: CustomerState, delta: DataFrame) -> tuple[CustomerState, DataFrame]:
    """As :func:`merge_customer_state`, also returning the (customer, invoice) pairs that
    are new, so a store can append them instead of rewriting every pair."""
    delta_counts = _country_counts(delta)
    counts = (
        existing.country_counts.unionByName(delta_counts)
        .groupBy("customer_id", "country")
        .agg(F.sum("lines").alias("lines"))
    )
    delta_pairs = _invoices(delta)
    # At most INVOICE_BUCKETS rows, so broadcasting them is always safe.
    buckets = delta_pairs.select("invoice_bucket").distinct()
    seen = existing.invoices.join(F.broadcast(buckets), "invoice_bucket", "left_semi")
    new_pairs = delta_pairs.join(seen, ["customer_id", "invoice_no", "invoice_bucket"], "left_anti")
    invoices = existing.invoices.unionByName(new_pairs)
    new_orders = _order_counts(new_pairs, "new_orders")

    old = existing.dimension.select(
        "customer_id",
        F.col("first_order_timestamp").alias("old_first"),
        F.col("last_order_timestamp").alias("old_last"),
        F.col("total_orders").alias("old_orders"),
        cents_of(F.col("lifetime_spend")).alias("old_cents"),
    )
    merged = (
        old.join(_sums(delta), "customer_id", "full_outer")
        .join(new_orders, "customer_id", "left")
        .select(
            "customer_id",
            F.least("old_first", "first_order_timestamp").alias("first_order_timestamp"),
            F.greatest("old_last", "last_order_timestamp").alias("last_order_timestamp"),
            (F.coalesce("old_orders", F.lit(0)) + F.coalesce("new_orders", F.lit(0))).alias("orders"),
            (F.coalesce("old_cents", F.lit(0)) + F.coalesce("spend_cents", F.lit(0))).alias("spend_cents"),
        )
    )
    return CustomerState(_dimension(merged, _top_country(counts)), counts, invoices), new_pairs
