"""Learned customer and product models on Spark ML.

- ``rfm_kmeans_segments``: four clusters in standardised log-RFM space.  Spark's k-means
  gives the starting centres; a few Lloyd rounds then run to a fixed point, so every
  customer sits with its nearest centroid and every centroid is its members' mean.
- ``churn_propensity``: probability that a customer buys nothing in the 90 days after a
  cut-off.  A logistic model is trained one horizon earlier (features before
  cut-off − 90 days, labels from the 90 days after that) and applied at the cut-off, so
  no label window leaks into training.
- ``customer_value_forecast``: net spend over the next six months as a learned multiple
  of each customer's spend in the last 180 days, fitted one horizon back.
- ``product_demand_forecast``: weekly units per stock code for the next eight weeks by
  simple exponential smoothing, computed as one weighted aggregation per code.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.functions import amount_from_cents, cents_of

FEATURES = ["lr", "lf", "lm"]


def _standardised_log_rfm(metrics: DataFrame) -> DataFrame:
    logs = metrics.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("lr"),
        F.log1p(F.col("frequency").cast("double")).alias("lf"),
        F.log1p(F.col("monetary").cast("double")).alias("lm"),
    )
    stats = logs.agg(*[F.avg(c).alias(f"{c}_mean") for c in FEATURES], *[F.stddev_pop(c).alias(f"{c}_sd") for c in FEATURES])
    # `stats` is one row, so broadcasting it is always safe.
    joined = logs.crossJoin(F.broadcast(stats))
    scaled = [
        F.when(F.col(f"{c}_sd") > 0, (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd")).otherwise(F.lit(0.0)).alias(c)
        for c in FEATURES
    ]
    return joined.select("customer_id", *scaled)


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), lowest index on exact ties."""
    dists = [
        sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(FEATURES, centre)) for centre in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best.cast("int")


def rfm_kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """customer_id and cluster (0 to k−1): a stable k-means partition of standardised log RFM."""
    points = _standardised_log_rfm(metrics).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-12, featuresCol="features").fit(vectors)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    assigned = points.withColumn("cluster", _nearest(centres)).checkpoint(eager=True)
    while True:
        # At most k rows: the centroids of the current assignment.
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        by_cluster = {r["cluster"]: tuple(r[c] for c in FEATURES) for r in means}
        centres = [by_cluster.get(i, centres[i]) for i in range(len(centres))]
        moved = assigned.withColumn("next", _nearest(centres)).checkpoint(eager=True)
        changed = moved.where(F.col("next") != F.col("cluster")).limit(1).count()
        assigned = moved.select("customer_id", *FEATURES, F.col("next").alias("cluster"))
        if changed == 0:
            return assigned.select("customer_id", "cluster")


def customer_features(fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per customer with lines before ``as_of``: recency, tenure, orders, spend and recent activity."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    before = fact.where(F.col("invoice_timestamp") < cut)
    day = F.to_date(cut)

    def since(days: int) -> Column:
        return F.col("invoice_timestamp") >= F.lit(as_of - _dt.timedelta(days=days)).cast("timestamp_ntz")

    # The distinct counts below copy their input, so the lines of an invoice are combined first.
    cents = cents_of(F.col("total_amount"))
    month = F.trunc(F.to_date("invoice_timestamp"), "month")
    invoices = before.groupBy("customer_id", "invoice_no", month.alias("month")).agg(
        F.min("invoice_timestamp").alias("first_line"),
        F.max("invoice_timestamp").alias("invoice_timestamp"),
        F.sum(cents).alias("cents"),
        F.sum(F.when(since(180), cents).otherwise(F.lit(0))).alias("cents_180"),
    )
    return invoices.groupBy("customer_id").agg(
        F.datediff(day, F.to_date(F.max("invoice_timestamp"))).cast("double").alias("recency"),
        F.datediff(day, F.to_date(F.min("first_line"))).cast("double").alias("tenure"),
        F.log1p(F.count_distinct("invoice_no").cast("double")).alias("log_orders"),
        F.count_distinct(F.when(since(90), F.col("invoice_no"))).cast("double").alias("orders_90"),
        F.count_distinct(F.when(since(180), F.col("invoice_no"))).cast("double").alias("orders_180"),
        F.count_distinct("month").cast("double").alias("active_months"),
        amount_from_cents(F.sum("cents")).alias("net_spend"),
        amount_from_cents(F.sum("cents_180")).alias("spend_180"),
    )


FEATURE_COLUMNS = ["recency", "tenure", "log_orders", "orders_90", "orders_180", "active_months", "net_spend", "spend_180"]


def window_activity(fact: DataFrame, start: _dt.datetime, days: int) -> DataFrame:
    """Per customer: net cents and lines in [start, start + days)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(start + _dt.timedelta(days=days)).cast("timestamp_ntz")
    return (
        fact.where((F.col("invoice_timestamp") >= lo) & (F.col("invoice_timestamp") < hi))
        .groupBy("customer_id")
        .agg(F.sum(cents_of(F.col("total_amount"))).alias("future_cents"), F.count(F.lit(1)).alias("future_lines"))
    )


def churn_training_set(fact: DataFrame, cutoff: _dt.datetime, horizon_days: int = 90) -> DataFrame:
    """Features before ``cutoff`` and label 1.0 when nothing is bought in the next ``horizon_days``."""
    future = window_activity(fact, cutoff, horizon_days)
    return (
        customer_features(fact, cutoff)
        .join(future, "customer_id", "left")
        .withColumn("label", F.when(F.col("future_lines").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def churn_propensity(fact: DataFrame, cutoff: _dt.datetime, horizon_days: int = 90) -> DataFrame:
    """customer_id and churn_probability for every customer with a line before ``cutoff``."""
    train = churn_training_set(fact, cutoff - _dt.timedelta(days=horizon_days), horizon_days)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(customer_features(fact, cutoff))
    return scored.select("customer_id", vector_to_array(F.col("probability"))[1].alias("churn_probability"))


def _months_after(day: _dt.datetime, months: int) -> _dt.datetime:
    y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
    return day.replace(year=y, month=m + 1, day=min(day.day, calendar.monthrange(y, m + 1)[1]))


def customer_value_forecast(fact: DataFrame, as_of: _dt.datetime, horizon_months: int = 6) -> DataFrame:
    """Forecast net spend per customer over the ``horizon_months`` after ``as_of``.

    The forecast is b × (net spend in the 180 days before ``as_of``, at least 0).  b is the
    ratio of the totals one horizon back: what the customers of that date spent in a window
    exactly as long as the one forecast, over what they had spent in the 180 days before it.
    Least squares would leave b to the few largest customers.  Output: customer_id,
    as_of_date, horizon_months and forecast_spend.
    """
    horizon_days = (_months_after(as_of, horizon_months) - as_of).days
    train_cut = as_of - _dt.timedelta(days=horizon_days)
    future = window_activity(fact, train_cut, horizon_days)
    train = (
        customer_features(fact, train_cut)
        .join(future, "customer_id", "left")
        .withColumn("label", amount_from_cents(F.coalesce(F.col("future_cents"), F.lit(0))))
    )
    spent = F.sum(F.greatest("spend_180", F.lit(0.0)))
    ratio = train.agg(F.coalesce(F.sum("label") / F.when(spent > 0, spent), F.lit(0.0)).alias("ratio"))
    # `ratio` is one row, so broadcasting it is always safe.
    scored = customer_features(fact, as_of).crossJoin(F.broadcast(ratio))
    return scored.select(
        "customer_id",
        F.lit(as_of.date()).alias("as_of_date"),
        F.lit(horizon_months).cast("int").alias("horizon_months"),
        F.greatest(F.col("spend_180") * F.col("ratio"), F.lit(0.0)).alias("forecast_spend"),
    )


def weekly_units(fact: DataFrame) -> DataFrame:
    """Units sold (positive quantities on non-cancelled lines) per stock code and ISO week start."""
    sold = fact.where((F.col("quantity") > 0) & ~F.col("is_cancellation"))
    week = F.date_sub(F.to_date("invoice_timestamp"), F.weekday("invoice_timestamp"))
    return sold.groupBy("stock_code", week.alias("week_start")).agg(
        F.sum("quantity").cast("long").alias("units"), F.max(F.to_date("invoice_timestamp")).alias("last_day")
    )


def product_demand_forecast(fact: DataFrame, weeks: int = 8, alpha: float = 0.3) -> DataFrame:
    """Weekly units per stock code for the ``weeks`` weeks after the last complete week.

    A week is complete if the data reaches its Sunday; sales of an unfinished week are left
    out, and codes first sold in it have no forecast yet.  Simple exponential smoothing runs
    over each code's weekly series from its first sale to the last complete week, with weeks without sales counted as zero.  The smoothed
    level is one weighted sum per code, sum(alpha (1 - alpha)^age units) / (1 - (1 - alpha)^n),
    so zero weeks need no rows.  Output: stock_code, week_start, forecast_units.
    """
    series = weekly_units(fact)
    day_after = F.date_add(F.max("last_day"), 1)
    last = series.agg(F.date_sub(day_after, F.weekday(day_after) + 7).alias("last_week"))
    # `last` is one row, so broadcasting it is always safe.
    aged = (
        series.crossJoin(F.broadcast(last))
        .where(F.col("week_start") <= F.col("last_week"))
        .withColumn("age", (F.datediff("last_week", "week_start") / 7).cast("int"))
    )
    decay = 1.0 - alpha
    level = aged.groupBy("stock_code", "last_week").agg(
        F.sum(F.lit(alpha) * F.pow(F.lit(decay), F.col("age")) * F.col("units")).alias("weighted"),
        (F.max("age") + 1).alias("n_weeks"),
    )
    smoothed = level.withColumn("level", F.col("weighted") / (F.lit(1.0) - F.pow(F.lit(decay), F.col("n_weeks"))))
    ahead = smoothed.select(
        "stock_code", "last_week", "level", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("step")
    )
    return ahead.select(
        "stock_code",
        F.date_add("last_week", F.col("step") * 7).alias("week_start"),
        F.col("level").alias("forecast_units"),
    )
