"""Refreshing, deleting and re-ingesting stored tables, on rows made up for these tests."""

from __future__ import annotations

from storeledger.plans import ingest, maintenance
from storeledger.plans.model import Retail
from tests.conftest import rows_of
from tests.golden import write_golden


def test_second_ingest_replaces_the_first(spark, small_dir, tmp_path):
    first, second = (sorted(rows_of(ingest.ingest_retail_dataset(spark, Retail.read(spark, small_dir), str(tmp_path / "db"))))
                     for _ in range(2))
    assert first == second


def test_refresh_inserts_updates_and_keeps(spark, small_dir, tmp_path):
    retail = Retail.read(spark, small_dir)
    stored = {"customers": retail.customers, "articles": retail.articles,
              "stores": spark.createDataFrame([(1, "Shop", "A st"), (2, "Old", "B st"), (3, "Kept", "C st")], retail.stores.schema)}
    feeds = {"shopper_records": retail.shopper_records, "article_records": retail.article_records,
             "shop_records": spark.createDataFrame([(1, "Shop", "A st"), (2, "old", "B st"), (3, "Kept", None), (4, "New", "D st")],
                                                   retail.shop_records.schema)}
    report = maintenance.refresh_from_feeds(spark, stored, feeds, str(tmp_path / "one"))
    assert sorted(tuple(r)[1:] for r in report.where("table_name = 'stores'").collect()) == [
        (1, "Shop", "unchanged"), (2, "old", "updated"), (3, "Kept", "unchanged"), (4, "New", "inserted")]
    assert report.where("table_name != 'stores' and change != 'unchanged'").count() == 0
    refused = spark.read.parquet(str(tmp_path / "one" / "quarantine"))
    assert [tuple(r) for r in refused.where("table_name = 'shop_records'").select("row_id", "reasons").collect()] == [
        (3, ["domain:street_address"])]
    now = {table: spark.read.parquet(str(tmp_path / "one" / table)) for table in stored}
    again = maintenance.refresh_from_feeds(spark, now, feeds, str(tmp_path / "two"))
    assert again.where("change != 'unchanged'").count() == 0


def test_unknown_ids_remove_nothing(spark, small_dir, tmp_path):
    report = maintenance.remove_records(spark, Retail.read(spark, small_dir), str(tmp_path / "db"), stores=[-5], orders=[-5])
    assert all(r.rows_deleted == r.rows_changed == 0 for r in report.collect())


def test_records_go_with_what_depends_on_them(spark, tmp_path):
    retail = Retail.read(spark, write_golden(spark, str(tmp_path / "source")))
    ids = {"stores": [2], "customers": [2], "articles": [6], "orders": [1, 77]}
    report = maintenance.remove_records(spark, retail, str(tmp_path / "db"), **ids)
    customers = retail.customers.count()
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {
        "stores": (1, 0, 4), "customers": (1, 0, customers - 1), "articles": (1, 0, 4), "orders": (2, 1, 8), "order_lines": (7, 0, 2)}
    left = {name: sorted(rows_of(spark.read.parquet(str(tmp_path / "db" / name))), key=str) for name in ("orders", "order_lines", "stores", "articles")}
    assert left["orders"] == sorted([(2, 1, 1), (3, 1, None), (5, 3, 1), (6, 3, 3), (7, 5, 4), (8, None, 1), (9, 1, None), (10, 99, 1)], key=str)
    assert left["order_lines"] == [(5, 2, 1, 1), (7, 50, 1, 1)]
    assert {r[0] for r in left["stores"]} == {1, 3, 4, 5} and {r[0] for r in left["articles"]} == {1, 2, 3, 4}
