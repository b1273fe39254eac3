"""Reports on the golden tables against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storeledger.plans import jobs
from tests.golden import write_golden

ANN, BO, DI = (1, "Ann", "O'Neil"), (2, "Bo", "De Vries"), (4, "Di", "Berg")

EXPECTED = {
    "value_by_store": [(1, "Zest", 2, 10, 272 + 66)],
    "orders_per_customer": [(*ANN, 5), (*BO, 2), (*DI, 1)],
    "units_by_article": [(1, "Tea, Iced", 2, 3), (2, "foil", 2, 2), (3, "foil", 1, 5), (6, "Neg", 1, 0)],
    "top_articles_by_units": [(1, 3, "foil", 5), (2, 1, "Tea, Iced", 3), (3, 2, "foil", 2), (4, 6, "Neg", 0)],
    "avg_age_of_distinct_buyers_by_store": [
        (1, "Zest", 2, Decimal("40.0000")), (2, "apple", 1, Decimal("60.0000")), (3, "Apple  ", 1, Decimal("20.0000")), (5, "Corner", 1, Decimal("100.0000"))],
    "amount_histogram": [(None, 1, 1 / 9), (1, 6, 6 / 9), (2, 1, 1 / 9), (5, 1, 1 / 9)],
    "integrity_report": [
        ("article_records", "domain", "price", 1), ("purchase_lines", "foreign_key", "orderid", 1), ("purchase_lines", "not_null", "amount", 1),
        ("purchase_lines", "not_null", "article", 1), ("purchase_lines", "primary_key", "lineid", 1), ("purchases", "foreign_key", "store", 1),
        ("purchases", "not_null", "customer", 1), ("purchases", "not_null", "store", 1), ("purchases", "primary_key", "orderid", 1),
        ("shop_records", "domain", "street_address", 1), ("shop_records", "primary_key", "rec_no", 1), ("shopper_records", "domain", "age", 1),
        ("shopper_records", "domain", "gender", 1)],
    "dedupe_repeated_rows": [("article_records", 6, 6), ("purchase_lines", 10, 9), ("purchases", 11, 10), ("shop_records", 7, 6), ("shopper_records", 5, 5)],
    "article_prices_batch": [(1, "Tea, Iced", 66), (2, "foil", 45), (3, "foil", 10), (6, "Neg", -45)],
    "orders_of_customer": [(1, 1, "Zest"), (2, 1, "Zest"), (5, 3, "Apple  "), (8, None, None), (10, 99, None)],
    "customer_directory": [(*DI, "f", 100), (*BO, "M", 60), (*ANN, "F", 20)],
    "store_article_units": [(1, 1, 2, 3, 198), (1, 2, 2, 2, 90), (1, 3, 1, 5, 50), (1, 6, 1, 0, 0)],
    "top_articles_by_store": [(1, 1, 3, "foil", 5), (1, 2, 1, "Tea, Iced", 3), (1, 3, 2, "foil", 2)],
    "article_price_bands": [(-45, 1, 1, 0), (10, 1, 1, 5), (45, 1, 2, 2), (66, 1, 2, 3), (127, 1, 0, 0)],
    "repeat_buyer_share_by_store": [(1, "Zest", 2, 1, 0.5), (2, "apple", 1, 0, 0.0), (3, "Apple  ", 2, 0, 0.0), (5, "Corner", 1, 0, 0.0)],
    "basket_size_by_store": [
        (1, "Zest", 4, 6, Decimal("1.5000"), 4), (2, "apple", 1, 2, Decimal("2.0000"), 2), (3, "Apple  ", 2, 0, Decimal("0.0000"), 0),
        (5, "Corner", 1, 0, Decimal("0.0000"), 0)],
    "buyer_age_bands_by_store": [
        (1, "Zest", 20, 2, 2 / 3), (1, "Zest", 60, 1, 1 / 3), (2, "apple", 60, 1, 1.0), (3, "Apple  ", 20, 1, 1.0), (5, "Corner", 100, 1, 1.0)],
    "articles_bought_together": [
        (1, 1, 2, 1, 0.5), (1, 2, 3, 1, 0.5), (1, 3, 6, 1, 0.5), (2, 1, 1, 1, 1.0), (2, 2, 3, 1, 1.0), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0), (6, 1, 1, 1, 1.0)],
}
ORDERED = {"customer_directory"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, golden, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, golden).collect()]
    if name not in ORDERED:
        found.sort(key=lambda row: tuple((value is not None, value) for value in row))
    assert found == EXPECTED[name]
