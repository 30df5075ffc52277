"""Approximate counts stay within 5% of the exact counts, with the exact set
of dates and products, and the top-k membership bounds hold."""

from __future__ import annotations

import pytest

from roastlab import jobs


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_daily_sessions_within_bound(spark, request, which):
    src = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in jobs.daily_kpis(spark, src).select("metric_date", "sessions").collect()}
    events_days = {r[0] for r in jobs.stage_web_events(spark, src).select("event_date").distinct().collect()}
    approx = {r[0]: r[1] for r in jobs.approx_daily_sessions(spark, src).collect()}
    assert set(approx) == events_days
    for day, est in approx.items():
        assert abs(est - exact[day]) <= 0.05 * exact[day], (day, est, exact[day])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_product_views_and_top(spark, request, which):
    src = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in jobs.viewed_products(spark, src).select("product_id", "product_view_sessions").collect()}
    approx = {r[0]: r[1] for r in jobs.approx_product_view_sessions(spark, src).collect()}
    assert set(approx) == set(exact)
    for p, est in approx.items():
        assert abs(est - exact[p]) <= 0.05 * exact[p]
    top = jobs.approx_top_viewed_products(spark, src).collect()
    ranked = sorted(exact.values(), reverse=True)
    k = ranked[min(20, len(ranked)) - 1]
    ids = [r[0] for r in top]
    assert len(ids) == len(set(ids)) == min(20, len(exact))
    assert [r[1] for r in top] == sorted([r[1] for r in top], reverse=True)
    for p, e in exact.items():
        if e > 1.05 * k:
            assert p in ids
        if e < 0.95 * k:
            assert p not in ids
