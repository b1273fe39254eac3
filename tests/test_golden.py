"""Queries on the golden tables, with row order checked where it matters."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storeledger.plans import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_store_directory_ignores_case_and_trailing_blanks(spark, golden):
    assert rows(jobs.store_directory(spark, golden)) == [
        ("apple", "2 Mill"), ("Apple  ", "3 Park"), ("Banana", "4 Lane"),
        ("Corner", "5 Dock"), ("Zest", "1 Quay")]


def test_avg_age_is_weighted_by_orders(spark, golden):
    assert rows(jobs.avg_age_by_store(spark, golden)) == [
        (Decimal("20.0000"), "Apple  "), (Decimal("33.3333"), "Zest"),
        (Decimal("60.0000"), "apple"), (Decimal("100.0000"), "Corner")]


def test_customer_count_counts_orders_not_buyers(spark, golden):
    assert rows(jobs.customer_count_by_store(spark, golden)) == [
        (1, "apple"), (1, "Corner"), (2, "Apple  "), (3, "Zest")]


def test_distinct_buyers(spark, golden):
    assert sorted(rows(jobs.distinct_buyers_by_store(spark, golden))) == [
        (1, "Zest", 2), (2, "apple", 1), (3, "Apple  ", 2), (5, "Corner", 1)]


@pytest.mark.parametrize("articleid, expected", [
    (2, [("foil", 45)]), (6, [("Neg", -45)]), (1, [("Tea, Iced", 66)]),
    (5, []), (99, []), (None, [])])
def test_article_price(spark, golden, articleid, expected):
    assert rows(jobs.article_price(spark, golden, articleid=articleid)) == expected


@pytest.mark.parametrize("orderid, expected", [
    (3, [(2, "Bo", "De Vries")]), (6, []), (None, []), (42, [])])
def test_order_customer(spark, golden, orderid, expected):
    assert rows(jobs.order_customer(spark, golden, orderid=orderid)) == expected


@pytest.mark.parametrize("orderid, expected", [
    (1, [("foil", 45, 1), ("foil", 45, 1), ("foil", 10, 5), ("Tea, Iced", 66, 2)]),
    (2, [("Neg", -45, None), ("Tea, Iced", 66, 1)]),
    (3, []), (4, []), (None, [])])
def test_shopping_cart(spark, golden, orderid, expected):
    assert rows(jobs.shopping_cart(spark, golden, orderid=orderid)) == expected


def test_all_shopping_carts_match_single_carts(spark, golden):
    carts = jobs.all_shopping_carts(spark, golden)
    for orderid in (1, 2):
        ordered = (carts.filter(f"orderid = {orderid}").orderBy("position")
                   .select("name", "price", "amount"))
        assert rows(ordered) == rows(jobs.shopping_cart(spark, golden, orderid=orderid))


def test_quarantine_reasons(spark, golden):
    found = {(t, i): tuple(r) for t, i, r in rows(jobs.quarantine_bad_records(spark, golden))}
    assert found == {
        ("shop_records", 6): ("domain:street_address",),
        ("shopper_records", 3): ("domain:age",),
        ("shopper_records", 5): ("domain:gender",),
        ("article_records", 5): ("domain:price",),
        ("purchases", 6): ("missing:customer",),
        ("purchases", 8): ("null:store",),
        ("purchases", 9): ("null:customer",),
        ("purchases", 10): ("missing:store",),
        ("purchase_lines", 6): ("null:amount",),
        ("purchase_lines", 7): ("missing:order",),
        ("purchase_lines", 8): ("missing:article",),
        ("purchase_lines", 9): ("null:article",),
    }


def test_ingest_counts(spark, golden):
    assert sorted(rows(jobs.ingest_retail_dataset(spark, golden))) == [
        ("articles", 5, 1), ("customers", 3, 2), ("order_lines", 5, 4),
        ("orders", 6, 4), ("stores", 5, 1)]
    details = spark.table("order_details")
    assert details.count() == 5


def test_integrity_checks_find_planted_violations(spark, golden):
    assert sorted(rows(jobs.check_not_null(spark, golden))) == [
        ("purchase_lines", "amount", 6), ("purchase_lines", "article", 9),
        ("purchases", "customer", 9), ("purchases", "store", 8)]
    assert sorted(rows(jobs.check_primary_key(spark, golden))) == [
        ("purchase_lines", 1, 2), ("purchases", 1, 2), ("shop_records", 2, 2)]
    assert sorted(rows(jobs.check_foreign_keys(spark, golden))) == [
        ("purchase_lines", "orderid", 7, 50), ("purchases", "store", 10, 99)]
    assert sorted(rows(jobs.check_domains(spark, golden))) == [
        ("article_records", 5, "price", "127.50"),
        ("shop_records", 6, "street_address", "x" * 251),
        ("shopper_records", 3, "age", None),
        ("shopper_records", 5, "gender", "FM")]


def test_reports_on_details(spark, golden):
    assert sorted(rows(jobs.cart_value_by_order(spark, golden))) == [
        (1, 4, 9, 66 * 2 + 45 + 45 + 10 * 5), (2, 2, 1, 66)]
    assert sorted(rows(jobs.repeated_cart_articles(spark, golden))) == [(1, 2, 2, 2)]
    assert sorted(rows(jobs.unsold_articles(spark, golden))) == [(4, "Unsold", 127)]
    assert sorted(rows(jobs.same_name_articles(spark, golden))) == [
        ("FOIL", 2, [2, 3], [45, 10])]
    assert sorted(rows(jobs.same_name_stores(spark, golden))) == [("APPLE", 2, [2, 3])]
    assert sorted(rows(jobs.stores_without_orders(spark, golden))) == [(4, "Banana", "4 Lane")]
    assert sorted(rows(jobs.orders_without_lines(spark, golden))) == [
        (3, 1, 2), (5, 3, 1), (6, 3, 3), (7, 5, 4), (8, None, 1), (9, 1, None), (10, 99, 1)]
    assert sorted(rows(jobs.order_size_histogram(spark, golden))) == [(0, 7), (2, 2), (4, 1)]


def test_store_summary_keeps_stores_without_orders(spark, golden):
    summary = {r[0]: tuple(r) for r in rows(jobs.store_summary(spark, golden))}
    assert summary[4] == (4, "Banana", "4 Lane", 0, None)
    assert summary[1] == (1, "Zest", "1 Quay", 3, Decimal("33.3333"))


def test_legacy_and_accent_insensitive_orders(spark, tmp_path):
    # Made-up store names with accents and case differences.
    stores = [(1, "Ärla", "a"), (2, "arla", "b"), (3, "Ølby", "c"), (4, "Oxby", "d"),
              (5, "Zeta", "e"), (6, "ase", "f")]
    folder = str(tmp_path)
    write_golden(spark, folder)
    from storeledger.schema import SHOP_RECORDS
    spark.createDataFrame(stores, SHOP_RECORDS).write.mode("overwrite").parquet(
        f"{folder}/shop_records.parquet")
    legacy = [r[1] for r in rows(jobs.store_directory_legacy_collation(spark, folder))]
    # Accents fold to the base letter; Ø keeps its own weight after Z.
    assert legacy == ["a", "b", "f", "d", "e", "c"]
    insensitive = [r[1] for r in rows(jobs.store_directory_accent_insensitive(spark, folder))]
    assert insensitive == ["a", "b", "f", "c", "d", "e"]
