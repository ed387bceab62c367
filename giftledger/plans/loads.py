"""Nightly loads: new invoice lines added to the stored layers without reading the old lines.

Bronze, silver and the fact grow by a folder for each load.  The dimensions are merged from
companion tables: lines per customer and country, the invoices of each customer, and lines and
price sums per product description.  One manifest publishes all tables of a load together with
its name.  So a load that stopped anywhere has changed nothing that readers see, and a load
whose name is already there is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from giftledger.operators import product_state, star
from giftledger.operators.cleaning import clean_lines
from giftledger.operators.customer_state import CustomerState, customer_state, merge_with_new_invoices
from giftledger.plans.layers import LAYER_TABLES
from giftledger.schemas import INVOICE_PAIRS
from giftledger.sources.tables import (
    TableNotFound,
    count_rows,
    manifests,
    new_version,
    publish,
    read_invoice_lines,
    write_version,
)

COUNTRY_COUNTS, INVOICES, PRODUCT_SUMS = "customer_country_counts", "customer_invoices", "product_sums"
# Manifest entries of this kind name the loads that the tables hold; they have no rows of their own.
LOAD = "load "

_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("rows_before", LongType()), StructField("rows_after", LongType())]
)


class _Tables:
    """The folders of every table in one published state, and those written to replace or extend them."""

    def __init__(self, spark: SparkSession, root: str, folders: dict[str, list[str]]):
        self.spark, self.root, self.folders, self.version = spark, root, folders, new_version()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders[name])

    def invoices(self) -> DataFrame:
        reader = self.spark.read.schema(INVOICE_PAIRS).option("basePath", f"{self.root}/{INVOICES}")
        return reader.parquet(*self.folders[INVOICES]).select(*INVOICE_PAIRS.fieldNames())

    def rows(self) -> dict[str, int]:
        return {name: self.read(name).count() if self.folders.get(name) else 0 for name in LAYER_TABLES}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.folders[name] = []
        return self.add(name, df)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as a further folder of the table and reads just that back."""
        by_bucket = name == INVOICES
        path = write_version(df.hint("rebalance", "invoice_bucket") if by_bucket else df, self.root, name, self.version, ("invoice_bucket",) if by_bucket else ())
        # bucket folders of a part without rows don't exist, so it is left out
        if not by_bucket or count_rows(self.spark, path, df.schema):
            self.folders[name] = [*self.folders.get(name, []), path]
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        publish(self.spark, self.root, self.version, [(name, path, -1) for name, paths in self.folders.items() for path in paths])


def stored_tables(spark: SparkSession, root: str) -> _Tables:
    """The state that the newest manifest with a bronze table and companions describes."""
    entries = manifests(spark, root)
    newest = entries.where(F.col("table_name").isin("bronze", PRODUCT_SUMS)).groupBy("version").agg(F.count_distinct("table_name").alias("tables"))
    last = newest.agg(F.max(F.struct("version", "tables")).alias("last")).first().last
    if last is None or last.tables < 2:
        raise TableNotFound(f"no layers that loads can be added to under {root}")
    folders: dict[str, list[str]] = {}
    for row in entries.where(F.col("version") == last.version).orderBy("seq").collect():
        folders.setdefault(row.table_name, []).append(row.path)
    return _Tables(spark, root, folders)


def build_loadable_layers(spark: SparkSession, source_path: str, root: str) -> dict[str, int]:
    """Bronze, silver and gold as ``build_layers`` builds them, with the companions that loads need."""
    tables = _Tables(spark, root, {})
    bronze = tables.replace("bronze", read_invoice_lines(spark, source_path))
    silver = tables.replace("silver", clean_lines(bronze))
    customers = customer_state(silver)
    tables.replace("dim_customers", customers.dimension)
    sums = tables.replace(PRODUCT_SUMS, product_state.product_sums(silver))
    tables.replace("dim_products", product_state.products_of_sums(sums))
    tables.replace("fact_sales", star.sales_fact(silver))
    tables.replace(COUNTRY_COUNTS, customers.country_counts)
    tables.replace(INVOICES, customers.invoices)
    tables.publish()
    return tables.rows()


def add_load(spark: SparkSession, root: str, name: str, lines: DataFrame) -> DataFrame:
    """Adds raw ``lines`` to all layers under ``root``, once per load ``name``.

    Returns (table_name, rows_before, rows_after), read from the stored tables.  A load that is
    already there changes nothing.  Only one load may run at a time.
    """
    tables = stored_tables(spark, root)
    before = tables.rows()
    if LOAD + name not in tables.folders:
        silver = tables.add("silver", clean_lines(tables.add("bronze", lines)))
        tables.add("fact_sales", star.sales_fact(silver))
        stored = CustomerState(tables.read("dim_customers"), tables.read(COUNTRY_COUNTS), tables.invoices())
        customers, new_invoices = merge_with_new_invoices(stored, silver)
        tables.replace("dim_customers", customers.dimension)
        tables.replace(COUNTRY_COUNTS, customers.country_counts)
        tables.add(INVOICES, new_invoices)
        added = product_state.add_product_sums(tables.read(PRODUCT_SUMS), product_state.product_sums(silver))
        tables.replace("dim_products", product_state.products_of_sums(tables.replace(PRODUCT_SUMS, added)))
        tables.folders[LOAD + name] = [""]
        tables.publish()
    after = tables.rows()
    return spark.createDataFrame([(table, before[table], after[table]) for table in LAYER_TABLES], _REPORT)
