"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and ``tables_dir``, a folder holding the raw tables as
Parquet (``invoice_lines.parquet`` and friends), and returns the job's result as a
DataFrame without collecting it.  Jobs that store tables write them into the table
store under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import (
    activity,
    approx,
    baskets,
    cleaning,
    cohorts,
    country_history,
    deliveries,
    models,
    quality,
    recommendations,
    returns,
    rfm,
    sales,
    star,
)
from giftledger.plans import all_sources, dashboard, ingest, layers
from giftledger.sources.tables import read_invoice_lines

# The past date that the point-in-time RFM views look back to.
RFM_AS_OF = _dt.datetime(2021, 1, 1)
# Cut-off of the churn model: churn means no purchase in the 90 days from it.
CHURN_CUTOFF = _dt.datetime(2021, 6, 1)


def _lines_path(tables_dir: str) -> str:
    return f"{tables_dir}/invoice_lines.parquet"


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, _lines_path(tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(invoice_lines(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.sales_fact(silver(spark, tables_dir))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.customer_dimension(silver(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.product_dimension(silver(spark, tables_dir))


# Layers -------------------------------------------------------------------------

def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines: kept, typed and normalised invoice lines."""
    return silver(spark, tables_dir)


def silver_clean_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines without exact repeats."""
    return cleaning.clean_lines(invoice_lines(spark, tables_dir), dedupe=True)


def silver_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept and dropped line counts."""
    bronze = invoice_lines(spark, tables_dir)
    return cleaning.cleaning_audit(bronze, cleaning.clean_lines(bronze))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines that cleaning drops, with the reason, published as a quarantine table."""
    return layers.quarantine_rejects(spark, _lines_path(tables_dir), layers.store_for(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products(spark, tables_dir)


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact(spark, tables_dir)


def gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver(spark, tables_dir)
    return star.star_counts(star.customer_dimension(s), star.product_dimension(s), star.sales_fact(s))


# Stored layers ----------------------------------------------------------------------

def bronze_store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw lines as the bronze table; its shape read back."""
    return layers.store_bronze(spark, invoice_lines(spark, tables_dir), layers.store_for(spark, tables_dir))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store silver; raw, kept and dropped counts."""
    return layers.build_silver(spark, _lines_path(tables_dir), layers.store_for(spark, tables_dir))


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, then the star schema from the stored silver; the three counts."""
    root = layers.store_for(spark, tables_dir)
    layers.build_silver(spark, _lines_path(tables_dir), root)
    return layers.build_gold(spark, root)


def build_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold in one job; row count per table."""
    return layers.build_layers(spark, _lines_path(tables_dir), layers.store_for(spark, tables_dir))


def analytics_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers, then the segment report (returned) and the cohort report from stored gold."""
    root = layers.store_for(spark, tables_dir)
    layers.build_layers(spark, _lines_path(tables_dir), root)
    return layers.analytics_reports(spark, root).segments


def dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers, then store the data behind every dashboard panel; row count per panel."""
    root = layers.store_for(spark, tables_dir)
    layers.build_layers(spark, _lines_path(tables_dir), root)
    return dashboard.store_panels(spark, root)


def all_sources_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All layers over the export, the delivery feed and the workbooks together; figures per source."""
    sources = {
        "export": invoice_lines(spark, tables_dir),
        "feed": deliveries.first_landings(_deliveries(spark, tables_dir)),
        "workbooks": workbook_ingest_lenient(spark, tables_dir),
    }
    return all_sources.build_from_sources(spark, sources, layers.store_for(spark, f"{tables_dir}#all-sources"))


# Deliveries ------------------------------------------------------------------------

def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/line_deliveries.parquet")


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed as late lines landed."""
    return deliveries.revenue_restatements(_deliveries(spark, tables_dir))


# Sales ---------------------------------------------------------------------------

def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_kpis(fact(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products_of_lines(silver(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_sales(fact(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_sales(fact(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.weekday_hour_profile(fact(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_sales(silver(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products_per_country(silver(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.invoice_totals(fact(spark, tables_dir))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_value_percentiles(sales.invoice_totals(fact(spark, tables_dir)))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_distribution(fact(spark, tables_dir))


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_monthly_spend(fact(spark, tables_dir))


def product_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_monthly_units(fact(spark, tables_dir))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_return_rates(fact(spark, tables_dir))


def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units with the invoices that sold them."""
    return returns.returns_matched_to_sales(fact(spark, tables_dir))


def monthly_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_cancellations(fact(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_customers(customers(spark, tables_dir))


def trailing_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active on each date and in the 28 days up to it."""
    return activity.trailing_active_customers(fact(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer, by what buyers of the same products bought."""
    return recommendations.product_recommendations(fact(spark, tables_dir))


# Customers over time ---------------------------------------------------------------

def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each customer ordered from one country."""
    return country_history.customer_country_periods(silver(spark, tables_dir))


def sales_by_country_of_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales by the country each customer ordered from at the time."""
    return country_history.sales_by_country_of_time(fact(spark, tables_dir), dim_customers_history(spark, tables_dir))


# RFM -----------------------------------------------------------------------------

def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver(spark, tables_dir)
    return rfm.rfm_metrics(star.customer_dimension(s), star.sales_fact(s))


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(_metrics(spark, tables_dir)))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_scores(_metrics(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments(spark, tables_dir)


def rfm_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.segment_report(_segments(spark, tables_dir))


def rfm_segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.segment_revenue(_segments(spark, tables_dir))


def segment_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.segment_by_country(_segments(spark, tables_dir))


def rfm_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_as_of(silver(spark, tables_dir), RFM_AS_OF)


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.segment_migration(rfm_as_of(spark, tables_dir), _segments(spark, tables_dir))


# Cohorts -------------------------------------------------------------------------

def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(fact(spark, tables_dir))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_activity(fact(spark, tables_dir))


def cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_report(cohorts.cohort_activity(fact(spark, tables_dir)))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.cohort_activity(fact(spark, tables_dir)))


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention pivoted to one column per month 0 to 11 (a fixed schema)."""
    retention = cohorts.cohort_retention(cohorts.cohort_activity(fact(spark, tables_dir)))
    return cohorts.cohort_matrix(retention, months=list(range(12)))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(fact(spark, tables_dir))


def cohort_cumulative_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_cumulative_spend(fact(spark, tables_dir))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.new_vs_returning_monthly(fact(spark, tables_dir))


# Data quality ----------------------------------------------------------------------

def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_groups(invoice_lines(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.description_variants(invoice_lines(spark, tables_dir))


def shared_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_product_names(products(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_country_conflicts(silver(spark, tables_dir))


def unflagged_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unflagged_returns(silver(spark, tables_dir))


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_profile(invoice_lines(spark, tables_dir))


# Approximate summaries -------------------------------------------------------------

def approx_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_customers(silver(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(fact(spark, tables_dir))


def approx_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_customers_per_country(silver(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(sales.invoice_totals(fact(spark, tables_dir)))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(_metrics(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(silver(spark, tables_dir))


def sampled_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_sales_kpis(fact(spark, tables_dir))


# Workbooks -------------------------------------------------------------------------

def _workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/workbook_files.parquet")


def _workbook_store(spark: SparkSession, tables_dir: str) -> str:
    return layers.store_for(spark, f"{tables_dir}/workbook_files.parquet")


def bronze_ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict workbook load into bronze; fails, writing nothing, if any file is unreadable."""
    return ingest.ingest_workbooks(spark, _workbook_files(spark, tables_dir), _workbook_store(spark, tables_dir))


def workbook_ingest_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook load that quarantines unreadable files instead of failing."""
    return ingest.ingest_workbooks_lenient(
        spark, _workbook_files(spark, tables_dir), _workbook_store(spark, tables_dir)
    )


def workbook_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per workbook file."""
    return ingest.audit_workbooks(spark, _workbook_files(spark, tables_dir), _workbook_store(spark, tables_dir))


# Baskets ---------------------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(fact(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    itemsets, n = baskets.mine_itemsets(fact(spark, tables_dir))
    return baskets.association_rules(itemsets, n)


def copurchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.copurchase_components(fact(spark, tables_dir))


# Models ----------------------------------------------------------------------------

def rfm_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.rfm_kmeans_segments(_metrics(spark, tables_dir))


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.churn_propensity(fact(spark, tables_dir), CHURN_CUTOFF)


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-month spend forecast from the day after the last sale."""
    lines = fact(spark, tables_dir)
    last = lines.agg(F.max("invoice_timestamp")).first()[0]
    last = last or RFM_AS_OF  # a table without lines has no customers to forecast at any date
    as_of = _dt.datetime.combine(last.date() + _dt.timedelta(days=1), _dt.time())
    return models.customer_value_forecast(lines, as_of)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_demand_forecast(fact(spark, tables_dir))
