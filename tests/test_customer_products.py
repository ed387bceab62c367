"""Returns traced to sales, recommendations and country periods against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from giftledger.operators import country_history, recommendations, returns, star
from giftledger.plans import jobs
from giftledger.schemas import FACT_SALES, SILVER
from tests.helpers import as_bag


def settled(lines) -> list[tuple]:
    """Every returned unit takes the latest open sale of its customer and code, unit by unit."""
    invoices = collections.defaultdict(lambda: [0, 0, dt.datetime.max])
    for line in lines:
        if line.invoice_no is not None:
            own = invoices[line.customer_id, line.stock_code, line.invoice_no]
            own[0] += line.quantity if line.quantity > 0 and not line.is_cancellation else 0
            own[1] -= min(line.quantity, 0)
            own[2] = min(own[2], line.invoice_timestamp)
    open_units = {key: own[0] for key, own in invoices.items()}
    found = collections.Counter()
    of_code = collections.defaultdict(list)
    for key, own in invoices.items():
        of_code[key[:2]].append((own[2], key[2]))
    for key, (_, returned, time) in sorted(invoices.items(), key=lambda item: (item[1][2], item[0][2])):
        sales = sorted((x for x in of_code[key[:2]] if x[0] <= time), reverse=True)
        for sold_at, sale in sales:
            taken = min(returned, open_units[*key[:2], sale])
            open_units[*key[:2], sale] -= taken
            returned -= taken
            if taken:
                found[*key, sale, (time.date() - sold_at.date()).days] += taken
        if returned:
            found[*key, None, None] += returned
    return [(customer, code, invoice, sale, units, days) for (customer, code, invoice, sale, days), units in found.items()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_returns_equal_a_unit_by_unit_settlement(spark, data_root, folder):
    lines = jobs.fact(spark, f"{data_root}/{folder}")
    found = jobs.returns_matched_to_sales(spark, f"{data_root}/{folder}").collect()
    assert as_bag(found) == as_bag(settled(lines.collect()))
    assert any(row.sale_invoice_no is None for row in found)


def test_returns_with_equal_times_and_open_remainders(spark):
    rng, start = random.Random(4), dt.datetime(2021, 3, 1)
    rows = []
    for i in range(600):
        at, units = start + dt.timedelta(hours=rng.randint(0, 60)), rng.choice([1, 2, 5, 9, -1, -3, -8])
        rows.append((rng.choice(["1", "2", "C3", None, str(i)]), rng.randint(1, 3), rng.choice(["A", "a", None]), at, units, 1.0, 1.0, units < 0))
    fact = spark.createDataFrame(rows, FACT_SALES)
    assert as_bag(returns.returns_matched_to_sales(fact).collect()) == as_bag(settled(fact.collect()))
    assert returns.returns_matched_to_sales(fact.limit(0)).count() == 0


def test_recommendations_do_not_depend_on_blocks(spark, data_root, monkeypatch):
    fact = jobs.fact(spark, f"{data_root}/odd").checkpoint()
    whole = recommendations.product_recommendations(fact).collect()
    monkeypatch.setattr(recommendations, "BLOCK_CODES", 90)
    monkeypatch.setattr(recommendations, "GROUP_CUSTOMERS", 60)
    assert as_bag(recommendations.product_recommendations(fact).collect()) == as_bag(whole)
    assert recommendations.product_recommendations(fact.limit(0)).count() == 0


def test_counts_of_shared_buyers_are_not_shuffled_for_every_group(spark, data_root, capsys):
    recommendations.product_recommendations(jobs.fact(spark, f"{data_root}/odd")).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "hashpartitioning(group" not in plan


def test_a_country_that_returns_gets_a_new_period(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    countries = [(1, "UK"), (1, "FR"), (2, "UK"), (3, "FR"), (3, "FR"), (3, "UK"), (4, None), (5, "UK"), (6, "uk")]
    rows = [(str(n), "A", None, 1, day(n), 1.0, 1.0, 7, country, False) for n, country in countries]
    silver = spark.createDataFrame(rows, SILVER)
    periods = country_history.customer_country_periods(silver)
    expected = [(7, "FR", day(1), day(2)), (7, "UK", day(2), day(3)), (7, "FR", day(3), day(5)), (7, "UK", day(5), day(6)), (7, "uk", day(6), None)]
    assert as_bag(periods.drop("is_current").collect()) == as_bag(expected)
    sales = country_history.sales_by_country_of_time(star.sales_fact(silver), periods)
    assert {r.country: r.lines for r in sales.collect()} == {"FR": 6, "UK": 2, "uk": 1}
    # lines before a customer's first period, or of a customer without one, have no country
    late = country_history.sales_by_country_of_time(star.sales_fact(silver), periods.where(F.col("valid_from") > day(2)))
    assert {r.country: r.lines for r in late.collect()} == {None: 3, "FR": 4, "UK": 1, "uk": 1}
