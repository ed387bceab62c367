"""Physical plans: filters reach the scan, unused columns are pruned, and the analytic jobs
run without Python evaluation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from giftledger.operators import sales, star
from giftledger.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filters_reach_the_scan(spark, data_root):
    plan = plan_of(jobs.silver_clean(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(UnitPrice), IsNotNull(CustomerID), GreaterThan(UnitPrice,0.0)]" in plan
    assert "Exchange" not in plan


def test_kpis_read_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.sales_kpis(spark, f"{data_root}/sf0.01"))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("Description", "StockCode", "Country", "InvoiceDate"):
        assert unused not in schema


@pytest.mark.parametrize(
    "job",
    [
        jobs.dim_customers,
        jobs.dim_products,
        jobs.sales_kpis,
        jobs.top_products,
        jobs.monthly_sales,
        jobs.cohort_retention,
        jobs.cohort_report,
        jobs.customer_country_conflicts,
        jobs.bronze_profile,
        jobs.top_products_per_country,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_analytic_plans(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_products_reduce_before_the_join(spark, data_root):
    silver = jobs.silver(spark, f"{data_root}/sf0.01")
    plan = plan_of(sales.top_products(star.sales_fact(silver), star.product_dimension(silver)))
    tree = plan.split("\n\n")[0]
    join_at = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = "\n".join(tree.splitlines()[join_at:])
    assert below.count("HashAggregate") >= 4  # partial and final aggregation on each side


@pytest.mark.parametrize(
    "job",
    [jobs.top_products, jobs.top_products_per_country, jobs.cohort_cumulative_spend, jobs.cohort_retention],
    ids=lambda j: j.__name__,
)
def test_lines_are_scanned_once(spark, data_root, job):
    tree = plan_of(job(spark, f"{data_root}/sf0.01")).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_top_products_from_lines_equal_those_from_the_star(spark, data_root):
    for folder in ("sf0.01", "odd"):
        silver = jobs.silver(spark, f"{data_root}/{folder}")
        from_star = sales.top_products(star.sales_fact(silver), star.product_dimension(silver))
        assert sales.top_products_of_lines(silver).collect() == from_star.collect()
