"""Approximate summaries stay inside their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

import pytest
from giftledger.plans import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rfm_score_laws(spark, data_root, folder):
    scores = jobs.approx_rfm_scores(spark, f"{data_root}/{folder}").collect()
    n = len(scores)
    for metric, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1), ("monetary", "m_score", 1)):
        pairs = sorted((sign * r[metric], r[score]) for r in scores)
        by_value: dict = {}
        for value, s in pairs:
            by_value.setdefault(value, set()).add(s)
        assert all(len(s) == 1 for s in by_value.values())
        assert all(pairs[i][1] <= pairs[i + 1][1] for i in range(n - 1))
        for s in range(1, 5):
            share = sum(1 for _, x in pairs if x <= s) / n
            held = [v for v, x in pairs if x <= s]
            boundary_share = (sum(1 for v, _ in pairs if v == held[-1]) / n) if held else 0.0
            assert abs(share - s / 5) <= 0.01 + boundary_share


def test_sampled_kpis_within_fifteen_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    exact = jobs.sales_kpis(spark, d).first()
    est = jobs.sampled_sales_kpis(spark, d).first()
    assert est.sample_orders > 0
    assert math.isclose(est.est_total_orders, est.sample_orders * 100)
    assert abs(est.est_total_revenue - exact.total_revenue) <= 0.15 * abs(exact.total_revenue)
    assert abs(est.est_total_orders - exact.total_orders) <= 0.15 * exact.total_orders
    assert abs(est.est_avg_order_value - exact.avg_order_value) <= 0.15 * abs(exact.avg_order_value)
