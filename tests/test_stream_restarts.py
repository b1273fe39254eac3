"""Streams stopped and started again while files arrive, with results worked out
by hand from the golden tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storeledger.plans.model import Retail
from storeledger.schema import SOURCE_SCHEMAS
from storeledger.streaming import jobs
from tests.golden import PURCHASE_LINES, TABLES, write_golden

REASONS = {6: ["null:amount"], 7: ["missing:order"], 8: ["missing:article"], 9: ["null:article"]}


@pytest.fixture(scope="module")
def retail(spark, tmp_path_factory):
    return Retail.read(spark, write_golden(spark, str(tmp_path_factory.mktemp("golden"))))


@pytest.fixture
def in_two_runs(spark, tmp_path):
    """Runs a stream on the first half of its tables, then again after all rows
    have arrived, those of the first half for the second time."""
    def run(stream, *tables):
        folders = [str(tmp_path / table) for table in tables]
        for whole in (False, True):
            for table, folder in zip(tables, folders, strict=True):
                rows = TABLES[table] if whole else TABLES[table][:len(TABLES[table]) // 2]
                spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(2).write.mode("append").parquet(folder)
            result = stream(*folders, str(tmp_path / "work"))
        return sorted(tuple(r) for r in result.collect())
    return run


def test_order_count_by_store(spark, retail, in_two_runs):
    assert in_two_runs(lambda orders, work: jobs.stream_order_count_by_store(spark, orders, retail.stores, work), "purchases") == [
        (1, "Zest", 3), (2, "apple", 1), (3, "Apple  ", 2), (5, "Corner", 1)]


def test_avg_age_by_store(spark, retail, in_two_runs):
    assert in_two_runs(lambda orders, work: jobs.stream_avg_age_by_store(
        spark, orders, retail.stores, retail.customers, work, files_per_batch=1), "purchases") == [
        (1, "Zest", Decimal("33.3333")), (2, "apple", Decimal(60)), (3, "Apple  ", Decimal(20)), (5, "Corner", Decimal(100))]


def test_units_by_article(spark, retail, in_two_runs, tmp_path):
    assert in_two_runs(lambda lines, work: jobs.stream_units_by_article(
        spark, lines, retail.orders, retail.articles, work), "purchase_lines") == [
        (1, "Tea, Iced", 2, 3), (2, "foil", 2, 2), (3, "foil", 1, 5), (6, "Neg", 1, 0)]
    assert not (tmp_path / "work" / "_progress" / "units_by_article" / "state").exists()


def test_dedupe_lines(spark, in_two_runs):
    found = in_two_runs(lambda lines, work: jobs.stream_dedupe_lines(spark, lines, work).fillna(-1), "purchase_lines")
    assert found == sorted({tuple(-1 if v is None else v for v in row) for row in PURCHASE_LINES})


def test_order_details(spark, retail, in_two_runs):
    found = in_two_runs(lambda orders, lines, work: jobs.stream_order_details(spark, orders, lines, retail.articles, work)
                        .select("orderid", "customer", "ordersarticlesid", "articleid", "price"), "purchases", "purchase_lines")
    assert found == [(1, 1, 1, 1, 66), (1, 1, 2, 2, 45), (1, 1, 3, 2, 45), (1, 1, 4, 3, 10), (2, 1, 5, 1, 66), (2, 1, 6, 6, -45)]


def test_arrived_rows_wait_on_disk(spark, retail, tmp_path):
    """Rows that arrived take no executor memory, and partners find each other over many small batches."""
    orders, lines, work = (tmp_path / name for name in ("orders", "lines", "work"))
    for table, folder in (("purchases", orders), ("purchase_lines", lines)):
        spark.createDataFrame(TABLES[table], SOURCE_SCHEMAS[table]).repartition(3).write.parquet(str(folder))
    found = jobs.stream_order_details(spark, str(orders), str(lines), retail.articles, str(work), files_per_batch=1)
    assert sorted(r.ordersarticlesid for r in found.collect()) == [1, 2, 3, 4, 5, 6]
    assert not (work / "_progress" / "order_details" / "state").exists()


def test_line_validation(spark, retail, in_two_runs, tmp_path):
    found = in_two_runs(lambda lines, work: jobs.stream_line_validation(
        spark, lines, retail.orders, retail.articles, work).select("lineid", "reasons"), "purchase_lines")
    assert found == [(line, REASONS.get(line, [])) for line in range(1, 10)]
    stored = {name: sorted(r.lineid for r in spark.read.parquet(str(tmp_path / "work" / name)).collect()) for name in ("lines", "quarantine")}
    assert stored == {"lines": [1, 2, 3, 4, 5], "quarantine": [6, 7, 8, 9]}
    assert not (tmp_path / "work" / "_progress" / "line_validation" / "state").exists()


def test_load_customers(spark, in_two_runs):
    assert in_two_runs(lambda records, work: jobs.stream_load_customers(spark, records, work), "shopper_records") == [
        (1, "Ann", "O'Neil", "F", 20), (2, "Bo", "De Vries", "M", 60), (4, "Di", "Berg", "f", 100)]
