"""Gold tables that become visible only after they were checked against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.functions import cents_of
from giftledger.sources.tables import new_version, publish, write_version

CHECKS = ["customer_missing", "customer_repeated", "product_missing", "product_repeated", "spend_differs"]


def _missing(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Fact lines whose key is on no row of the dimension; a NULL key is never there."""
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(dimension.select(key), key, "left_anti")


def _repeated(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.groupBy(key).count().where("count > 1").select(F.lit(1).alias("n"))


def _other_spend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose lifetime spend is not the sum of their lines that are no cancellations."""
    spent = fact.groupBy("customer_id").agg(
        F.sum(F.when(~F.col("is_cancellation"), cents_of(F.col("total_amount"))).otherwise(0)).alias("cents")
    )
    same = cents_of(F.col("lifetime_spend")).eqNullSafe(F.col("cents")) & F.col("cents").isNotNull()
    return customers.join(spent, "customer_id", "left").where(~same).select(F.lit(1).alias("n"))


def gold_violations(customers: DataFrame, products: DataFrame, fact: DataFrame) -> dict[str, int]:
    """How many rows or keys break each rule between the three gold tables."""
    found = {
        "customer_missing": _missing(fact, customers, "customer_id"),
        "customer_repeated": _repeated(customers, "customer_id"),
        "product_missing": _missing(fact, products, "stock_code"),
        "product_repeated": _repeated(products, "stock_code"),
        "spend_differs": _other_spend(fact, customers),
    }
    return {name: found[name].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for name in CHECKS}


def publish_checked_gold(
    spark: SparkSession, root: str, candidate: str, customers: DataFrame, products: DataFrame, fact: DataFrame
) -> DataFrame:
    """Writes a candidate version of the gold tables and publishes it if it passes every check.

    The checks read what was written.  After a refusal, readers keep the version published
    before.  Returns (candidate, check_name, violations, published), one row per check.
    """
    version, tables = new_version(), {"dim_customers": customers, "dim_products": products, "fact_sales": fact}
    paths = {name: write_version(df, root, name, version) for name, df in tables.items()}
    violations = gold_violations(*(spark.read.parquet(path) for path in paths.values()))
    accepted = not any(violations.values())
    if accepted:
        publish(spark, root, version, [(name, path, -1) for name, path in paths.items()])
    rows = [(candidate, name, n, accepted) for name, n in violations.items()]
    return spark.createDataFrame(rows, "candidate string, check_name string, violations bigint, published boolean")
