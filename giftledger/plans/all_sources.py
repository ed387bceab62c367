"""Bronze, silver and gold from several sources of invoice lines at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of
from giftledger.operators import star
from giftledger.operators.cleaning import keep_condition, silver_projection
from giftledger.schemas import BRONZE_COLUMNS
from giftledger.sources.tables import new_version, publish, write_version

ALL = "all"


def build_from_sources(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Builds all layers over the union of ``sources``, each line with the name of its source.

    Repeated lines are kept, within a source and between them.  The five tables are published
    together.  Returns (source, bronze_lines, fact_lines, customers, revenue) with one row per
    source, also for one without lines, and one named ``all``.
    """
    version, paths = new_version(), {}

    def put(name: str, df: DataFrame) -> DataFrame:
        paths[name] = write_version(df, root, name, version)
        return spark.read.schema(df.schema).parquet(paths[name])

    lines = None
    for name, own in sources.items():
        tagged = own.select(F.lit(name).alias("source"), *BRONZE_COLUMNS)
        lines = tagged if lines is None else lines.unionByName(tagged)
    bronze = put("bronze", lines)
    silver = put("silver", silver_projection(bronze.where(keep_condition()), carry=("source",)))
    put("dim_customers", star.customer_dimension(silver))
    put("dim_products", star.product_dimension(silver))
    fact = put("fact_sales", silver.select("source", *star.FACT_COLUMNS))
    publish(spark, root, version, [(name, path, -1) for name, path in paths.items()])

    # one row per source and customer, so that a customer of several sources counts once in all
    per_customer = fact.groupBy("source", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents_of(F.col("total_amount"))).alias("cents")
    )
    sold = per_customer.cube("source").agg(
        F.grouping("source").alias("whole"),
        F.sum("lines").alias("fact_lines"),
        F.count_distinct("customer_id").alias("customers"),
        amount_from_cents(F.sum("cents")).alias("revenue"),
    )
    stored = bronze.cube("source").agg(F.grouping("source").alias("whole"), F.count(F.lit(1)).alias("bronze_lines"))
    label = F.when(F.col("whole") == 1, F.lit(ALL)).otherwise(F.col("source")).alias("source")
    names = spark.createDataFrame([(name,) for name in (*sources, ALL)], "source string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        names.join(stored.select(label, "bronze_lines"), "source", "left")
        .join(sold.select(label, "fact_lines", "customers", "revenue"), "source", "left")
        .select("source", count("bronze_lines"), count("fact_lines"), count("customers"), "revenue")
    )
