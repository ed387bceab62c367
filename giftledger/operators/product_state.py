"""What the product dimension is made of, in a form to which new lines can be added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, exact_price, mean_cents


def product_sums(silver: DataFrame) -> DataFrame:
    """Lines and exact sum of prices per stock code and description."""
    return silver.groupBy("stock_code", "product_description").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_price(F.col("unit_price"))).alias("prices")
    )


def add_product_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("stock_code", "product_description")
        .agg(F.sum("lines").alias("lines"), F.sum("prices").alias("prices"))
    )


def products_of_sums(sums: DataFrame) -> DataFrame:
    """The product dimension: the description of most lines (ties to the lowest) and the mean price."""
    described = F.when(F.col("product_description").isNotNull(), F.struct((-F.col("lines")).alias("fewer"), "product_description"))
    return (
        sums.groupBy("stock_code")
        .agg(
            F.min_by("product_description", described).alias("product_name"),
            F.sum("prices").alias("prices"),
            F.sum("lines").alias("lines"),
        )
        .select("stock_code", "product_name", amount_from_cents(mean_cents(F.col("prices"), F.col("lines"))).alias("avg_unit_price"))
    )
