"""The delivery feed as a stream: exactly-once landing, cleaning and live figures.

Landed files arrive in a folder in landing order (batch_id).  One streaming query hands
each micro-batch to ``foreachBatch``:

1. Every row is marked as a first landing or a replay.  The line numbers that landed
   before are stored per file and block of lines, and only blocks that the micro-batch
   touches are looked up.  So the first landing of each (source_file, line_no) wins
   however the stream is cut into micro-batches.
2. The marked rows become the feed tables below, published as one version of the table
   store.  The version id starts with the epoch id, and an epoch that was already
   published is skipped on replay, so a restart at any point neither loses nor repeats
   rows.

Tables (``A`` = appended per epoch, ``S`` = state replaced per epoch):

- A ``feed_landed``: first landings, the bronze landing table.
- A ``feed_landed_blocks``: their line numbers, one row per file and block of lines.
- A ``feed_watermarks``: per landing batch of the epoch its watermark and row counts.
- A ``feed_silver``: cleaned first landings; the files also hold watermark and lateness.
- A ``feed_late``: silver lines later than their batch's watermark.
- A ``feed_batches``: per landing batch counts and its latest invoice time; a batch that
  spans two epochs has a row for each part, which readers add up.
- A ``feed_invoice_parts``: silver lines summed per (date, hour, invoice, customer, late),
  partitioned by a bucket of the date: a folder for every date would cost more than its rows.
- A ``feed_kpis``: headline figures after every landing batch, kept incrementally.
- S ``feed_code_totals``: units and cents per stock code.
- S ``feed_top_products``: the ten stock codes with the highest net revenue so far.
- S ``dim_customers`` and ``customer_country_counts``: the customer dimension, upserted.
- A ``customer_invoices``: the (customer, invoice) pairs first seen in each epoch,
  partitioned by a hash bucket of the invoice number.

The watermark of landing batch b is the latest InvoiceDate of all rows in batches
before b, minus the lateness limit (48 hours); the first batch has none.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from giftledger.functions import amount_from_cents, cents_of, div_half_away, hour_start, seconds_between
from giftledger.operators.cleaning import keep_condition, silver_projection
from giftledger.operators.customer_state import (
    CustomerState,
    customer_state,
    invoice_bucket,
    merge_with_new_invoices,
)
from giftledger.schemas import BRONZE_COLUMNS, DELIVERIES, INVOICE_PAIRS, SILVER
from giftledger.sources.tables import (
    Catalog,
    TableNotFound,
    compact_appended,
    publish,
    small_table,
    version_path,
    write_version,
)

LATENESS = _dt.timedelta(hours=48)
TOP_PRODUCTS = 10
# Landed line numbers are remembered per block of this many lines of a file.
LINES_PER_BLOCK = 10_000
# Consecutive dates are stored in this many folders in turn.
DATE_BUCKETS = 32
# Tables of one epoch that are written at the same time: planning one takes longer than its small jobs.
CONCURRENT_WRITES = 9

LANDED_BLOCKS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_block", LongType()),
        StructField("lines", ArrayType(IntegerType())),
    ]
)
LANDED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("batch_id", LongType()),
        StructField("landed_at", TimestampType()),
        *[f for f in DELIVERIES.fields if f.name in BRONZE_COLUMNS],
    ]
)
FEED_SILVER = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("batch_id", LongType()),
        *SILVER.fields,
    ]
)
LATE = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("batch_id", LongType()),
        StructField("invoice_no", StringType()),
        StructField("invoice_timestamp", TimestampNTZType()),
        StructField("total_amount", DoubleType()),
        StructField("watermark", TimestampNTZType()),
        StructField("lateness_minutes", LongType()),
    ]
)
BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("landed_rows", LongType()),
        StructField("replayed_rows", LongType()),
        StructField("new_rows", LongType()),
        StructField("kept_rows", LongType()),
        StructField("late_rows", LongType()),
        StructField("max_invoice_date", TimestampNTZType()),
    ]
)
INVOICE_PARTS = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("window_start", TimestampNTZType()),
        StructField("invoice_no", StringType()),
        StructField("customer_id", IntegerType()),
        StructField("is_late", BooleanType()),
        StructField("cents", LongType()),
        StructField("lines", LongType()),
        StructField("date_bucket", IntegerType()),
    ]
)
CODE_TOTALS = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("units", LongType()),
        StructField("cents", LongType()),
    ]
)
KPIS = StructType(
    [
        StructField("epoch", LongType()),
        StructField("batch_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("cents", LongType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_orders", LongType()),
        StructField("active_customers", LongType()),
        StructField("avg_order_value", DoubleType()),
    ]
)
CUSTOMER_IDS = StructType([StructField("customer_id", IntegerType())])


def _line_block() -> Column:
    return F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK)).alias("line_block")


def landed_blocks(landed: DataFrame) -> DataFrame:
    """The line numbers of landed lines, one row per file and block of lines."""
    return landed.groupBy("source_file", _line_block()).agg(F.collect_list("line_no").alias("lines"))


def mark_replays(deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Deliveries with ``is_replay`` set on every row that is not the first landing of its line.

    ``landed`` has the blocks of lines that landed before.
    """
    touched = deliveries.select(F.col("source_file").alias("file"), _line_block().alias("block")).distinct()
    same_block = F.col("source_file").eqNullSafe(F.col("file")) & F.col("line_block").eqNullSafe(F.col("block"))
    before = landed.join(touched, same_block, "left_semi").select("source_file", F.explode("lines").alias("line_no"))
    rows = deliveries.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    landings = Window.partitionBy("source_file", "line_no").orderBy("is_new", "batch_id", "delivery_id")
    return rows.withColumn("is_replay", F.row_number().over(landings) > 1).where("is_new").drop("is_new")


PARTITIONING = {"feed_invoice_parts": ("date_bucket",), "customer_invoices": ("invoice_bucket",)}


def _epoch_prefix(epoch: int) -> str:
    return f"epoch-{epoch:012d}-"


def _previous_customer_state(catalog: Catalog) -> CustomerState | None:
    """The stored customer state; its invoice pairs are the union of all appended versions."""
    try:
        return CustomerState(
            catalog.current("dim_customers"),
            catalog.current("customer_country_counts"),
            catalog.appended("customer_invoices", INVOICE_PAIRS),
        )
    except TableNotFound:
        return None


def _current_or_empty(catalog: Catalog, table: str, schema) -> DataFrame:
    try:
        return catalog.current(table)
    except TableNotFound:
        return small_table(catalog.spark, [], schema)


def process_epoch(spark: SparkSession, root: str, deliveries: DataFrame, epoch: int) -> None:
    """Turn one micro-batch of deliveries into the feed tables and publish them."""
    prefix = _epoch_prefix(epoch)
    catalog = Catalog(spark, root)
    if catalog.has_version_prefix(prefix):
        return
    rows = mark_replays(deliveries, catalog.appended("feed_landed_blocks", LANDED_BLOCKS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _publish_epoch(spark, catalog, rows, epoch, prefix)
    finally:
        rows.unpersist()


def _publish_epoch(spark: SparkSession, catalog: Catalog, rows: DataFrame, epoch: int, prefix: str) -> None:
    root = catalog.root
    version = prefix + _dt.datetime.now(_dt.timezone.utc).strftime("%H%M%S%f")
    written = []

    def write(output: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = output
        partition_by = PARTITIONING.get(name, ())
        if not partition_by:
            return name, write_version(df, root, name, version), -1
        # One writer per folder, or each of them would leave a file in every folder.
        df = df.repartition(*partition_by)
        # An empty partitioned version has no partition folders; its count lets readers skip it.
        rows_written = Observation()
        path = write_version(df.observe(rows_written, F.count(F.lit(1)).alias("rows")), root, name, version, partition_by)
        return name, path, rows_written.get["rows"]

    def stored(name: str, df: DataFrame) -> DataFrame:
        """The table as it was written: what is built on it has a short plan and repeats no work."""
        written.append(write((name, df)))
        return spark.read.schema(df.schema).parquet(version_path(root, name, version))

    landed = stored("feed_landed", rows.where(~F.col("is_replay")).select(*LANDED.fieldNames()))
    per_batch = rows.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("is_replay")).alias("replayed_rows"),
        F.max("InvoiceDate").alias("max_invoice_date"),
    )
    watermarks = _watermarks(catalog, per_batch.select("batch_id", "max_invoice_date"))
    marks = stored("feed_watermarks", per_batch.join(F.broadcast(watermarks), "batch_id"))

    silver = silver_projection(landed.where(keep_condition()), ("source_file", "line_no", "batch_id"))
    is_late = F.coalesce(F.col("invoice_timestamp") < F.col("watermark"), F.lit(False))
    silver_marked = stored(
        "feed_silver",
        silver.join(F.broadcast(marks.select("batch_id", "watermark")), "batch_id").withColumn("is_late", is_late),
    )

    late = silver_marked.where("is_late").select(
        "source_file",
        "line_no",
        "batch_id",
        "invoice_no",
        "invoice_timestamp",
        "total_amount",
        "watermark",
        F.floor(seconds_between(F.col("watermark"), F.col("invoice_timestamp")) / F.lit(60)).alias("lateness_minutes"),
    )
    counts = silver_marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.count_if(F.col("is_late")).alias("late_rows")
    )
    batches = marks.join(counts, "batch_id", "left").select(
        "batch_id",
        "landed_at",
        F.col("landed_rows").cast("long"),
        F.col("replayed_rows").cast("long"),
        (F.col("landed_rows") - F.col("replayed_rows")).cast("long").alias("new_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "max_invoice_date",
    )
    cents = cents_of(F.col("total_amount"))
    parts = silver_marked.groupBy(
        F.to_date("invoice_timestamp").alias("sale_date"),
        hour_start(F.col("invoice_timestamp")).alias("window_start"),
        "invoice_no",
        "customer_id",
        "is_late",
    ).agg(F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("lines"))
    parts = parts.withColumn("date_bucket", F.pmod(F.unix_date("sale_date"), F.lit(DATE_BUCKETS)))
    code_totals = (
        _current_or_empty(catalog, "feed_code_totals", CODE_TOTALS)
        .unionByName(silver_marked.groupBy("stock_code").agg(F.sum("quantity").alias("units"), F.sum(cents).alias("cents")))
        .groupBy("stock_code")
        .agg(F.sum("units").cast("long").alias("units"), F.sum("cents").cast("long").alias("cents"))
    )
    silver_rows = silver_marked.select(*FEED_SILVER.fieldNames())
    previous = _previous_customer_state(catalog)
    if previous is None:
        customers = customer_state(silver_rows)
        new_pairs = customers.invoices
    else:
        customers, new_pairs = merge_with_new_invoices(previous, silver_rows)
    outputs = [
        ("feed_landed_blocks", landed_blocks(landed)),
        ("feed_late", late),
        ("feed_batches", batches),
        ("feed_invoice_parts", parts),
        ("feed_code_totals", code_totals),
        ("dim_customers", customers.dimension),
        ("customer_country_counts", customers.country_counts),
        ("customer_invoices", new_pairs),
        ("feed_kpis", _figures_after_each_batch(catalog, epoch, marks, silver_marked)),
    ]

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        written += pool.map(write, outputs)
    totals = spark.read.parquet(version_path(root, "feed_code_totals", version))
    written.append(write(("feed_top_products", rank_top_products(totals, TOP_PRODUCTS))))
    # The manifest makes the whole epoch visible at once; it is the epoch's commit.
    publish(spark, root, version, written)


def _watermarks(catalog: Catalog, latest: DataFrame) -> DataFrame:
    """(batch_id, watermark) of this epoch's landing batches, given their latest invoice times.

    Only batches below a batch count for it.  Of the stored ones, those below the epoch's
    first batch enter as one maximum; later ones are batches that an earlier epoch began.
    """
    stored = catalog.appended("feed_batches", BATCHES).select("batch_id", "max_invoice_date")
    # One row each, so broadcasting them is always safe.
    stored = stored.crossJoin(F.broadcast(latest.agg(F.min("batch_id").alias("first_batch"))))
    prior = stored.where("batch_id < first_batch").agg(F.max("max_invoice_date").alias("prior"))
    begun = stored.where("batch_id >= first_batch").select("batch_id", "max_invoice_date")
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        latest.unionByName(begun)
        .groupBy("batch_id")
        .agg(F.max("max_invoice_date").alias("latest"))
        .crossJoin(F.broadcast(prior))
        .select(
            "batch_id",
            (
                F.greatest("prior", F.max("latest").over(before))
                - F.expr(f"INTERVAL {int(LATENESS.total_seconds())} SECONDS")
            ).alias("watermark"),
        )
    )


def _figures_after_each_batch(catalog: Catalog, epoch: int, batches: DataFrame, silver_marked: DataFrame) -> DataFrame:
    """Headline figures after every landing batch of this epoch, from the figures before it.

    Revenue adds up.  An invoice or a customer counts in the batch that brings it first:
    invoices are looked up among the stored (customer, invoice) pairs of earlier epochs, only
    in the invoice buckets this epoch touches (dynamic partition pruning skips the others),
    customers in the stored customer dimension.
    """
    latest = F.max_by(F.struct("cents", "total_orders", "active_customers"), F.struct("epoch", "batch_id"))
    # One row even before the first epoch; revenue stays NULL until a line is kept.
    prior = catalog.appended("feed_kpis", KPIS).agg(latest.alias("latest")).select(
        F.col("latest.cents").alias("prior_cents"),
        F.coalesce("latest.total_orders", F.lit(0)).alias("prior_orders"),
        F.coalesce("latest.active_customers", F.lit(0)).alias("prior_customers"),
    )
    first_batch = F.min("batch_id").alias("batch_id")
    invoices = (
        silver_marked.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(first_batch)
        .withColumn("invoice_bucket", invoice_bucket(F.col("invoice_no")))
    )
    # At most INVOICE_BUCKETS rows, so broadcasting them is always safe.
    buckets = invoices.select("invoice_bucket").distinct()
    seen = (
        catalog.appended("customer_invoices", INVOICE_PAIRS)
        .join(F.broadcast(buckets), "invoice_bucket", "left_semi")
        .select("invoice_no", "invoice_bucket")
    )
    known = _current_or_empty(catalog, "dim_customers", CUSTOMER_IDS).select("customer_id")
    orders = invoices.join(seen, ["invoice_no", "invoice_bucket"], "left_anti")
    customers = silver_marked.groupBy("customer_id").agg(first_batch).join(known, "customer_id", "left_anti")
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # From here on there is one row per landing batch of the epoch.
    figures = (
        batches.select("batch_id", "landed_at")
        .join(silver_marked.groupBy("batch_id").agg(F.sum(cents_of(F.col("total_amount"))).alias("new_cents")), "batch_id", "left")
        .join(orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_orders")), "batch_id", "left")
        .join(customers.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_customers")), "batch_id", "left")
        .crossJoin(F.broadcast(prior))
        .withColumn("added", F.sum("new_cents").over(so_far))
        .select(
            "batch_id",
            "landed_at",
            F.coalesce(F.col("prior_cents") + F.col("added"), "prior_cents", "added").alias("cents"),
            (F.col("prior_orders") + F.coalesce(F.sum("new_orders").over(so_far), F.lit(0))).alias("orders"),
            (F.col("prior_customers") + F.coalesce(F.sum("new_customers").over(so_far), F.lit(0))).alias("customers"),
        )
    )
    return figures.select(
        F.lit(epoch).cast("long").alias("epoch"),
        "batch_id",
        "landed_at",
        F.col("cents").cast("long"),
        amount_from_cents(F.col("cents")).alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("active_customers"),
        amount_from_cents(div_half_away(F.col("cents"), F.col("orders"))).alias("avg_order_value"),
    )


def run_feed(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    bytes_per_trigger: int | None = None,
):
    """Start (or resume) the feed query over a landing folder of delivery files, subfolders included.

    A micro-batch takes up to ``files_per_trigger`` files or, if ``bytes_per_trigger`` is given,
    files of up to that size together: a backlog of many small files then needs few
    micro-batches.  With ``available_now`` the query processes every file present and stops; the
    checkpoint makes a later run continue where this one ended.  Returns the query.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    deliveries = (
        spark.readStream.schema(DELIVERIES)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    adaptive = "spark.sql.adaptive.enabled"

    def process(rows: DataFrame, epoch: int) -> None:
        # The stream has a session of its own, without adaptive execution for the sake of state stores.
        # Here that would mean a task and a file per shuffle partition, however few the rows.
        rows.sparkSession.conf.set(adaptive, spark.conf.get(adaptive))
        rows.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        process_epoch(spark, root, rows, epoch)

    writer = (
        deliveries.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName(f"feed_{abs(hash(root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Final results over the feed tables -----------------------------------------------

def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """First landings: one row per (source_file, line_no)."""
    return Catalog(spark, root).appended("feed_landed", LANDED)


def feed_silver(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).appended("feed_silver", FEED_SILVER)


FIGURES = ["total_revenue", "total_orders", "active_customers", "avg_order_value"]


def feed_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The latest headline figures (one row)."""
    latest = F.max_by(F.struct(*FIGURES), F.struct("epoch", "batch_id")).alias("latest")
    return Catalog(spark, root).appended("feed_kpis", KPIS).agg(latest).select(
        "latest.total_revenue",
        F.coalesce("latest.total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("latest.active_customers", F.lit(0)).alias("active_customers"),
        "latest.avg_order_value",
    )


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures after every landing batch: the series behind a live chart."""
    # A batch that spans two epochs has figures from both; the later ones are complete.
    latest = F.max_by(F.struct("landed_at", *FIGURES), "epoch").alias("latest")
    return Catalog(spark, root).appended("feed_kpis", KPIS).groupBy("batch_id").agg(latest).select("batch_id", "latest.*")


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and orders per event-time hour, late lines left out."""
    parts = Catalog(spark, root).appended("feed_invoice_parts", INVOICE_PARTS).where(~F.col("is_late"))
    per_invoice = parts.groupBy("window_start", "invoice_no").agg(
        F.sum("cents").alias("cents"), F.sum("lines").alias("lines")
    )
    return per_invoice.groupBy("window_start").agg(
        amount_from_cents(F.sum("cents")).alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count("invoice_no").cast("long").alias("orders"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "revenue",
        "lines",
        "orders",
    )


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).appended("feed_late", LATE)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).current("dim_customers")


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar date: distinct customers, orders and revenue, late lines included."""
    parts = Catalog(spark, root).appended("feed_invoice_parts", INVOICE_PARTS)
    per_invoice = parts.groupBy("sale_date", "invoice_no").agg(F.sum("cents").alias("cents"))
    customers = parts.groupBy("sale_date").agg(F.count_distinct("customer_id").cast("long").alias("active_customers"))
    orders = per_invoice.groupBy("sale_date").agg(
        F.count("invoice_no").cast("long").alias("orders"), amount_from_cents(F.sum("cents")).alias("revenue")
    )
    return customers.join(orders, "sale_date").select("sale_date", "active_customers", "orders", "revenue")


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: rows received, replays, new rows, rows kept by cleaning and late rows."""
    counts = ["landed_rows", "replayed_rows", "new_rows", "kept_rows", "late_rows"]
    parts = Catalog(spark, root).appended("feed_batches", BATCHES)
    return parts.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"), *[F.sum(c).alias(c) for c in counts])


def rank_top_products(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` stock codes with the highest exact net revenue; ties to the lower code."""
    order = Window.orderBy(F.col("cents").desc(), F.col("stock_code").asc())
    top = totals.orderBy(F.col("cents").desc(), F.col("stock_code").asc()).limit(n)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "stock_code",
        F.col("units").alias("units_sold"),
        amount_from_cents(F.col("cents")).alias("total_revenue"),
    )


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ranking refreshed by the latest epoch, best first."""
    ranking = Catalog(spark, root).current("feed_top_products")
    return ranking.orderBy("rank").select("stock_code", "units_sold", "total_revenue")


APPENDED_TABLES = {
    "feed_landed": (LANDED, ()),
    "feed_landed_blocks": (LANDED_BLOCKS, ()),
    "feed_silver": (FEED_SILVER, ()),
    "feed_late": (LATE, ()),
    "feed_batches": (BATCHES, ()),
    "feed_invoice_parts": (INVOICE_PARTS, ("date_bucket",)),
    "feed_kpis": (KPIS, ()),
    "customer_invoices": (INVOICE_PAIRS, ("invoice_bucket",)),
}


def compact_feed(spark: SparkSession, root: str) -> list[str]:
    """Compact every append-only feed table into one version each; safe while the feed runs.

    Returns the tables that were compacted.
    """
    return [
        name
        for name, (schema, partition_by) in APPENDED_TABLES.items()
        if compact_appended(spark, root, name, schema, partition_by)
    ]
