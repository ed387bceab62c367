"""Edge cases of the cleaning, RFM, cohort and ranking rules.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from giftledger.operators import cohorts, quality, rfm
from giftledger.plans import jobs
from giftledger.schemas import BRONZE

T0 = dt.datetime(2021, 3, 1, 12, 0)


def line(inv="1", code="A", desc="X", qty=1, ts=T0, price=1.0, cust=1.0, country="UK"):
    return (inv, code, desc, qty, ts, price, cust, country)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    d = f"{data_root}/odd"
    before = {
        "cohorts": sorted(map(tuple, jobs.cohort_activity(spark, d).collect())),
        "hours": sorted(map(tuple, jobs.weekday_hour_profile(spark, d).collect())),
        "rfm": sorted(map(tuple, jobs.rfm_metrics(spark, d).collect())),
    }
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {
            "cohorts": sorted(map(tuple, jobs.cohort_activity(spark, d).collect())),
            "hours": sorted(map(tuple, jobs.weekday_hour_profile(spark, d).collect())),
            "rfm": sorted(map(tuple, jobs.rfm_metrics(spark, d).collect())),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_profile_of_an_empty_table_names_every_column(spark):
    rows = quality.bronze_profile(spark.createDataFrame([], BRONZE)).collect()
    assert sorted(tuple(r) for r in rows) == sorted((c, 0, 0, 0) for c in BRONZE.names)
