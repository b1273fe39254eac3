"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest

from storeledger.plans import jobs
from storeledger.plans.model import Retail


@pytest.fixture(params=["small", "odd"])
def source(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_buyers_estimate(spark, source):
    exact = {r.storeid: r.buyer_count for r in jobs.distinct_buyers_by_store(spark, source).collect()}
    estimate = {r.storeid: r.buyer_count
                for r in jobs.approx_distinct_buyers_by_store(spark, source).collect()}
    assert exact.keys() == estimate.keys()
    for store, count in exact.items():
        allowed = 2 if count < 40 else 0.05 * count
        assert abs(estimate[store] - count) <= allowed


def test_top_articles_estimate(spark, source):
    exact = {r.articleid: r.units for r in jobs.units_by_article(spark, source).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    got = jobs.approx_top_articles(spark, source, k=10).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len({r.articleid for r in got}) == len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.units_est - exact.get(r.articleid, 0)) <= 0.001 * total
        assert exact.get(r.articleid, 0) >= kth - 0.002 * total
