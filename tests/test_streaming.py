"""Streams deliver the batch results, across re-deliveries and restarts."""

from __future__ import annotations

from collections import Counter

import pytest

from storeledger.plans import jobs, reports
from storeledger.plans.model import Retail
from storeledger.sources.tables import read_source
from storeledger.streaming import jobs as streams
from tests.conftest import rows_of


def arriving(spark, source_dir, table, folder):
    """The table as three batch files plus a file re-delivering some rows."""
    df = read_source(spark, source_dir, table)
    df.repartition(3).write.parquet(folder)
    df.sample(fraction=0.1, seed=3).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("arriving")
    return {t: arriving(spark, small_dir, t, str(base / t))
            for t in ("purchases", "purchase_lines", "shopper_records")}


def same(a, b):
    assert Counter(rows_of(a)) == Counter(rows_of(b))


def test_order_count_by_store(spark, small_dir, staged, tmp_path):
    retail = Retail.read(spark, small_dir)

    def run():
        return rows_of(streams.stream_order_count_by_store(
            spark, staged["purchases"], retail.stores, str(tmp_path)))

    first = run()
    again = run()
    counts = reports.order_counts_by_store(retail.orders)
    batch = counts.join(retail.stores, counts.store == retail.stores.storeid)
    expected = rows_of(batch.select("storeid", "name", "customer_count"))
    assert Counter(first) == Counter(expected) == Counter(again)


def test_avg_age_by_store(spark, small_dir, staged, tmp_path):
    retail = Retail.read(spark, small_dir)
    got = streams.stream_avg_age_by_store(spark, staged["purchases"], retail.stores,
                                          retail.customers, str(tmp_path))
    batch = reports.store_summary(retail.orders, retail.stores, retail.customers)
    expected = batch.filter("avg_age IS NOT NULL").select("storeid", "name", "avg_age")
    same(got, expected)


def test_units_by_article(spark, small_dir, staged, tmp_path):
    retail = Retail.read(spark, small_dir)
    got = streams.stream_units_by_article(spark, staged["purchase_lines"], retail.orders,
                                          retail.articles, str(tmp_path))
    same(got, jobs.units_by_article(spark, small_dir))


def test_dedupe_lines(spark, small_dir, staged, tmp_path):
    got = streams.stream_dedupe_lines(spark, staged["purchase_lines"], str(tmp_path))
    same(got, read_source(spark, small_dir, "purchase_lines").distinct())


def test_order_details_from_two_streams(spark, small_dir, staged, tmp_path):
    retail = Retail.read(spark, small_dir)
    got = streams.stream_order_details(spark, staged["purchases"], staged["purchase_lines"],
                                       retail.articles, str(tmp_path))
    same(got, retail.details)


def test_line_validation(spark, small_dir, staged, tmp_path):
    retail = Retail.read(spark, small_dir)
    got = streams.stream_line_validation(spark, staged["purchase_lines"], retail.orders,
                                         retail.articles, str(tmp_path))
    assert got.count() == retail.lines.count()
    bad = {r.lineid: tuple(r.reasons) for r in got.filter("size(reasons) > 0").collect()}
    missing_article = {r.row_id for r in jobs.check_foreign_keys(spark, small_dir)
                       .filter("fk_column = 'article'").collect()}
    assert missing_article <= {k for k, v in bad.items() if "missing:article" in v}


def test_load_customers(spark, small_dir, staged, tmp_path):
    got = streams.stream_load_customers(spark, staged["shopper_records"], str(tmp_path))
    same(got, Retail.read(spark, small_dir).customers)
