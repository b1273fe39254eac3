"""How many rows one task gets, on orders made up for the test."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from storeledger.operators import integrity, joins, task_sizes
from storeledger.plans import catalog, jobs, model, reports
from storeledger.schema import PURCHASE_LINES, PURCHASES, SOURCE_SCHEMAS
from tests.golden import write_golden


def test_more_lines_make_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model, "LINES_PER_TASK", 100, raising=False)
    sources = model.Retail.read(spark, write_golden(spark, str(tmp_path))).sources
    orders = spark.createDataFrame([(i, 1, 1) for i in range(2000)], PURCHASES)
    lines = spark.createDataFrame([(i, i // 2, 1, 1) for i in range(4000)], PURCHASE_LINES)
    details = model.Retail(replace(sources, purchases=orders, purchase_lines=lines)).details
    sizes = [r["count"] for r in details.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) < 200


@pytest.fixture
def many_articles(spark, tmp_path, monkeypatch):
    """Tables with too many articles to broadcast; article 1 is on half of the
    4,000 lines, of which 50 are delivered twice and 8 name no article."""
    monkeypatch.setattr(model, "LINES_PER_TASK", 100)
    monkeypatch.setattr(model, "BROADCAST_ARTICLES", 10, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    articles = [(i, f"article {i}", "5") for i in range(1, 500)]
    lines = [(i, i // 2, 1 if i % 2 else (i % 500 or None), 1) for i in range(4000)]
    sources = model.Retail.read(spark, write_golden(spark, str(tmp_path))).sources
    yield replace(sources,
                  article_records=spark.createDataFrame(articles, SOURCE_SCHEMAS["article_records"]),
                  purchases=spark.createDataFrame([(i, 1, 1) for i in range(2000)], PURCHASES),
                  purchase_lines=spark.createDataFrame(lines + lines[1:51], PURCHASE_LINES))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_of_a_frequent_article_do_not_share_a_task(many_articles):
    details = model.Retail(many_articles).details
    assert largest_task(details) < 200
    rows = details.collect()
    assert len({r.ordersarticlesid for r in rows}) == len(rows) == 3992
    assert all(r.orderid == r.order == r.ordersarticlesid // 2 and r.name == f"article {r.article}" for r in rows)


def test_units_are_whole_with_many_articles(many_articles):
    retail = model.Retail(many_articles)
    totals = reports.store_article_units(retail.details, retail.stores).collect()
    assert {r.articleid: r.units for r in totals} == {1: 2000} | {i: 8 for i in range(2, 500, 2)}
    assert all(r.storeid == 1 and r.cart_value == 5 * r.units for r in totals)


def test_totals_of_many_pairs_are_added_up_in_small_tasks(spark, tmp_path, monkeypatch):
    """4,000 pairs of a store and an article, made up for the test, each on two lines."""
    monkeypatch.setattr(model, "LINES_PER_TASK", 100)
    made_up = {"shop_records": [(i, f"store {i}", "1 Quay") for i in range(40)],
               "article_records": [(i, f"article {i}", "5") for i in range(100)],
               "purchases": [(i, i % 40, 1) for i in range(80)],
               "purchase_lines": [(i, i % 80, i // 80, 1) for i in range(8000)]}
    folder = write_golden(spark, str(tmp_path))
    for name, rows in made_up.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    totals = jobs.store_article_units(spark, folder)
    assert {tuple(r) for r in totals.collect()} == {(s, a, 2, 2, 10) for s in range(40) for a in range(100)}
    assert largest_task(totals) < 200


def test_frequent_values_are_joined_in_small_tasks(many_articles):
    articles = model.Retail(many_articles).articles
    joined = joins.join_distinct_spread(many_articles.purchase_lines, "article", articles, "articleid",
                                        tasks=40, spread_by="orderid", most=100)
    assert joined.count() == 3992
    assert largest_task(joined) < 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)


def largest_task(rows) -> int:
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


def test_repeated_keys_are_counted_in_small_tasks(spark, tmp_path, small_tasks):
    sources = model.Retail.read(spark, write_golden(spark, str(tmp_path))).sources
    lines = spark.createDataFrame([(i // 2, 1, 1, 1) for i in range(8000)], PURCHASE_LINES)
    found = integrity.check_primary_key({"purchase_lines": lines, "purchases": sources.purchases})
    repeated = found.where("table_name = 'purchase_lines'")
    assert repeated.where("row_count = 2").count() == 4000
    assert largest_task(repeated) < 200


def test_lines_without_order_are_found_in_small_tasks(spark, tmp_path, small_tasks):
    sources = model.Retail.read(spark, write_golden(spark, str(tmp_path))).sources
    lines = spark.createDataFrame([(i, 10**6 + i, None, 1) for i in range(4000)], PURCHASE_LINES)
    tables = {name: sources.table(name) for name in ("shop_records", "shopper_records", "article_records", "purchases")}
    found = integrity.check_foreign_keys({**tables, "purchase_lines": lines}).where("child_table = 'purchase_lines'")
    assert found.count() == 4000
    assert largest_task(found) < 200


def test_new_rows_are_appended_in_small_tasks(spark, tmp_path, small_tasks):
    rows = spark.createDataFrame([(i, i % 7, None) for i in range(4000)], PURCHASES)
    stored = catalog.append_batches(spark, [rows, rows], str(tmp_path / "orders"), PURCHASES)
    assert stored.count() == 4000
    files = stored.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 200
