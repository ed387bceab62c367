"""Stored layers: versioned writes, reruns, missing inputs, failure isolation and the upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from giftledger.operators.star import customer_dimension
from giftledger.plans import layers
from giftledger.sources import tables
from giftledger.sources.tables import TableNotFound, read_current, read_invoice_lines
from tests.helpers import as_bag


def test_bronze_round_trip_and_rerun(spark, data_root, scratch):
    src = f"{data_root}/odd/invoice_lines.parquet"
    lines = read_invoice_lines(spark, src)
    for _ in range(2):
        shape = layers.store_bronze(spark, lines, scratch).first()
    assert tuple(shape) == (lines.count(), 8)
    stored = read_current(spark, scratch, "bronze")
    assert stored.schema == lines.schema
    assert as_bag(stored.collect()) == as_bag(lines.collect())


def test_missing_input_fails_before_writing(spark, scratch):
    with pytest.raises(Exception):
        layers.build_silver(spark, f"{scratch}/nothing_here.parquet", scratch)
    with pytest.raises(TableNotFound):
        read_current(spark, scratch, "silver")
    with pytest.raises(TableNotFound):
        layers.build_gold(spark, scratch)
    with pytest.raises(TableNotFound):
        layers.analytics_reports(spark, scratch)


def test_failing_stage_publishes_nothing(spark, data_root, scratch, monkeypatch):
    src = f"{data_root}/odd/invoice_lines.parquet"
    layers.build_layers(spark, src, scratch)
    before = read_current(spark, scratch, "silver").inputFiles()
    real = tables.write_version
    calls = {"n": 0}

    def failing(df, root, table, version):
        calls["n"] += 1
        if table == "dim_products":
            raise RuntimeError("stage failed")
        return real(df, root, table, version)

    monkeypatch.setattr(layers, "write_version", failing)
    with pytest.raises(RuntimeError):
        layers.build_layers(spark, src, scratch)
    assert calls["n"] == 4  # bronze, silver, dim_customers, then the failure; fact_sales never ran
    assert read_current(spark, scratch, "silver").inputFiles() == before


def test_analytics_reports_from_gold(spark, data_root, scratch):
    layers.build_layers(spark, f"{data_root}/odd/invoice_lines.parquet", scratch)
    reports = layers.analytics_reports(spark, scratch)
    segments = reports.segments.collect()
    revenue = [r.total_revenue for r in segments]
    assert revenue == sorted(revenue, reverse=True)
    cohorts = [r.cohort for r in reports.cohorts.collect()]
    assert cohorts == sorted(cohorts) and len(cohorts) <= 6
