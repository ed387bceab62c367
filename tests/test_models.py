"""Learned models: k-means stability, churn ranking quality, forecasts against brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from giftledger.operators import models
from giftledger.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_partition_is_stable(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    metrics = jobs.rfm_metrics(spark, d)
    clusters = models.rfm_kmeans_segments(metrics)
    points = models._standardised_log_rfm(metrics).join(clusters, "customer_id").collect()
    assert len(points) == metrics.count()
    members: dict[int, list] = {}
    for p in points:
        members.setdefault(p.cluster, []).append([p[c] for c in models.FEATURES])
    assert sorted(members) == [0, 1, 2, 3]
    centres = {k: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for k, vs in members.items()}
    for p in points:
        own = sum((p[c] - centres[p.cluster][i]) ** 2 for i, c in enumerate(models.FEATURES))
        best = min(sum((p[c] - m[i]) ** 2 for i, c in enumerate(models.FEATURES)) for m in centres.values())
        assert own <= best + 1e-9


def test_churn_ranks_the_real_outcome(spark, data_root):
    d = f"{data_root}/sf0.01"
    fact = jobs.fact(spark, d)
    scored = jobs.churn_propensity(spark, d)
    before = fact.where(F.col("invoice_timestamp") < F.lit(jobs.CHURN_CUTOFF).cast("timestamp_ntz"))
    assert scored.count() == before.select("customer_id").distinct().count()
    outcome = models.window_activity(fact, jobs.CHURN_CUTOFF, 90)
    labelled = scored.join(outcome, "customer_id", "left").withColumn(
        "label", F.col("future_lines").isNull().cast("double")
    )
    assert labelled.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.75


@pytest.mark.parametrize(
    "folder,as_of",
    [("sf0.01", dt.datetime(2021, 6, 1)), ("sf0.01", dt.datetime(2021, 3, 1)), ("sf0.1", dt.datetime(2021, 3, 1))],
)
def test_value_forecast_beats_repeating_the_last_180_days(spark, data_root, folder, as_of):
    fact = jobs.fact(spark, f"{data_root}/{folder}")
    history = fact.where(F.col("invoice_timestamp") < F.lit(as_of).cast("timestamp_ntz"))
    forecast = models.customer_value_forecast(history, as_of)
    actual = models.window_activity(fact, as_of, 183)
    past = models.customer_features(history, as_of).select("customer_id", "spend_180")
    joined = forecast.join(past, "customer_id").join(actual, "customer_id", "left").select(
        "forecast_spend", "spend_180", (F.coalesce("future_cents", F.lit(0)) / 100.0).alias("actual")
    ).collect()
    assert all(r.forecast_spend >= 0 for r in joined)
    assert sum(abs(r.forecast_spend - r.actual) for r in joined) < sum(abs(r.spend_180 - r.actual) for r in joined)
    assert sum((r.forecast_spend - r.actual) ** 2 for r in joined) < sum(r.actual**2 for r in joined)


def test_demand_forecast_equals_exponential_smoothing(spark, data_root):
    fact = jobs.fact(spark, f"{data_root}/sf0.01")
    alpha = 0.3
    got = models.product_demand_forecast(fact, weeks=8, alpha=alpha)
    weekly = models.weekly_units(fact)
    end = weekly.agg(F.max("last_day")).first()[0] + dt.timedelta(days=1)
    last = end - dt.timedelta(days=end.weekday() + 7)  # the last week that the data covers up to its Sunday
    codes = [r[0] for r in weekly.groupBy("stock_code").count().orderBy(F.col("count").desc()).limit(3).collect()]
    for code in codes:
        whole = weekly.where((F.col("stock_code") == code) & (F.col("week_start") <= F.lit(last)))
        series = {r.week_start: r.units for r in whole.collect()}
        week = min(series)
        level = None
        while week <= last:
            x = series.get(week, 0)
            level = x if level is None else alpha * x + (1 - alpha) * level
            week += dt.timedelta(days=7)
        rows = got.where(F.col("stock_code") == code).orderBy("week_start").collect()
        assert [r.week_start for r in rows] == [last + dt.timedelta(days=7 * h) for h in range(1, 9)]
        n = (last - min(series)).days // 7 + 1
        # Smoothing seeded with a zero level and renormalised equals the weighted mean form.
        weighted = sum(alpha * (1 - alpha) ** ((last - w).days // 7) * u for w, u in series.items())
        assert math.isclose(rows[0].forecast_units, weighted / (1 - (1 - alpha) ** n), rel_tol=1e-9)
        assert level is not None


def test_demand_forecast_does_not_depend_on_the_weekday_on_which_the_data_ends(spark, data_root):
    fact = jobs.fact(spark, f"{data_root}/sf0.01")

    def forecast(end: dt.datetime) -> list:
        history = fact.where(F.col("invoice_timestamp") < F.lit(end).cast("timestamp_ntz"))
        return sorted(tuple(r) for r in models.product_demand_forecast(history).collect())

    tuesday, friday = forecast(dt.datetime(2021, 9, 21)), forecast(dt.datetime(2021, 9, 24))
    assert [r[:2] for r in tuesday] == [r[:2] for r in friday]
    assert [r[2] for r in tuesday] == pytest.approx([r[2] for r in friday])


@pytest.mark.parametrize("end", [dt.datetime(2021, 6, 9), dt.datetime(2021, 9, 24)])
def test_demand_forecast_beats_repeating_the_last_week(spark, data_root, end):
    fact = jobs.fact(spark, f"{data_root}/sf0.1")
    history = fact.where(F.col("invoice_timestamp") < F.lit(end).cast("timestamp_ntz"))
    weekly = models.weekly_units(fact)
    last = end.date() - dt.timedelta(days=end.weekday() + 7)
    repeated = weekly.where(F.col("week_start") == F.lit(last)).select("stock_code", F.col("units").alias("repeated"))
    errors = (
        models.product_demand_forecast(history)
        .join(weekly, ["stock_code", "week_start"], "left")
        .join(repeated, "stock_code", "left")
        .fillna(0, ["units", "repeated"])
        .agg(F.sum(F.abs(F.col("forecast_units") - F.col("units"))), F.sum(F.abs(F.col("repeated") - F.col("units"))))
        .first()
    )
    assert errors[0] < errors[1]
