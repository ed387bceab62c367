"""Jobs that change or read the stored layers: loads, dashboard panels, checked gold, all sources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftledger.operators import star
from giftledger.plans import all_sources, dashboard, jobs, layers, loads
from giftledger.schemas import BRONZE
from giftledger.sources import tables
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def halves(spark, data_root):
    """Lines before and after July 2021, and all of them."""
    lines = jobs.invoice_lines(spark, f"{data_root}/sf0.001").checkpoint()
    early = F.col("InvoiceDate") < F.lit(dt.datetime(2021, 7, 1)).cast("timestamp_ntz")
    return lines.where(early), lines.where(~early), lines


def stored(spark, root):
    return {name: as_bag(tables.read_current(spark, root, name).collect()) for name in layers.LAYER_TABLES}


def test_loads_need_their_companion_tables(spark, data_root, scratch, halves):
    with pytest.raises(tables.TableNotFound):
        loads.add_load(spark, scratch, "first", halves[1])
    layers.build_layers(spark, f"{data_root}/sf0.001/invoice_lines.parquet", scratch)
    with pytest.raises(tables.TableNotFound):
        loads.add_load(spark, scratch, "first", halves[1])


def test_panels_need_every_gold_table(spark, data_root, scratch):
    tables.write_and_publish(spark, scratch, [("fact_sales", star.sales_fact(jobs.silver(spark, f"{data_root}/sf0.001")))])
    with pytest.raises(tables.TableNotFound, match="dim_customers, dim_products"):
        dashboard.store_panels(spark, scratch)
    with pytest.raises(tables.TableNotFound):
        tables.read_current(spark, scratch, "kpis")


def test_panels_equal_their_jobs_and_are_replaced(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    layers.build_layers(spark, f"{folder}/invoice_lines.parquet", scratch)
    queries = {
        "kpis": jobs.sales_kpis,
        "rfm_customers": jobs.rfm_segments,
        "segment_summary": jobs.rfm_segment_revenue,
        "cohort_matrix": jobs.cohort_matrix,
        "top_products": jobs.top_products,
    }
    for _ in range(2):
        counts = {row.panel: row.row_count for row in dashboard.store_panels(spark, scratch).collect()}
    for panel, query in queries.items():
        rows = tables.read_current(spark, scratch, panel).collect()
        assert as_bag(rows) == as_bag(query(spark, folder).collect()) and counts[panel] == len(rows)


def test_sources_are_built_together(spark, scratch):
    # made-up lines: customer 1 orders through both sources, the third source is empty
    line = lambda customer, price: ("1", "A", "X", 2, dt.datetime(2021, 1, 1), price, customer, "UK")
    frame = lambda rows: spark.createDataFrame(rows, BRONZE)
    sources = {"shop": frame([line(1.0, 1.5), line(None, 1.0)]), "feed": frame([line(1.0, 2.0), line(2.0, 3.0)]), "files": frame([])}
    for _ in range(2):
        report = all_sources.build_from_sources(spark, sources, scratch)
    assert {tuple(row) for row in report.collect()} == {
        ("shop", 2, 1, 1, 3.0), ("feed", 2, 2, 2, 10.0), ("files", 0, 0, 0, None), ("all", 4, 3, 2, 13.0),
    }
    assert tables.read_current(spark, scratch, "dim_customers").count() == 2
    assert "source" in tables.read_current(spark, scratch, "fact_sales").columns
