"""Stored tables: appends that never store a row twice, and a bootstrap
that is done once, resumes after a stop and reopens in a new session."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from storeledger.plans import catalog
from storeledger.schema import PURCHASE_LINES, PURCHASES
from storeledger.sources.tables import RetailSources, read_source
from tests.conftest import rows_of


def test_table_write_read_returns_every_row(spark, odd_dir):
    got = catalog.table_write_read(spark, odd_dir)
    assert Counter(rows_of(got)) == Counter(rows_of(read_source(spark, odd_dir, "purchases")))


@pytest.mark.parametrize("table, schema", [("purchases", PURCHASES),
                                           ("purchase_lines", PURCHASE_LINES)])
def test_replayed_and_overlapping_batches_store_rows_once(spark, odd_dir, tmp_path, table, schema):
    df = read_source(spark, odd_dir, table)
    first, second = df.randomSplit([0.5, 0.5], seed=1)
    batches = [first, second, second, first.sample(fraction=0.3, seed=2), df]
    got = catalog.append_batches(spark, batches, str(tmp_path / table), schema)
    assert Counter(rows_of(got)) == Counter(rows_of(df.distinct()))


def listing(root: str) -> dict[str, float]:
    found = {}
    for folder, _, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            found[path] = os.path.getmtime(path)
    return found


def test_bootstrap_once_then_nothing_is_written(spark, small_dir, tmp_path):
    feeds = RetailSources.read(spark, small_dir)
    root = str(tmp_path / "db")
    first = sorted(rows_of(catalog.bootstrap(spark, feeds, root, database="boot_once")))
    before = listing(root)
    second = sorted(rows_of(catalog.bootstrap(spark, feeds, root, database="boot_once")))
    assert first == second
    assert listing(root) == before
    by_table = {r[0]: r for r in first}
    assert by_table["orders"] == ("orders", 200, 1, 200)
    lines = by_table["order_lines"]
    assert 200 <= lines[1] <= 2000 and lines[2] == 1 and lines[3] == lines[1]
    assert spark.table("boot_once.order_details").count() == lines[1]


def test_bootstrap_finishes_a_stopped_run(spark, small_dir, tmp_path):
    feeds = RetailSources.read(spark, small_dir)
    whole = sorted(rows_of(catalog.bootstrap(spark, feeds, str(tmp_path / "whole"),
                                             database="boot_whole")))
    root = str(tmp_path / "stopped")
    # A stopped run: stores finished, customers half written, no markers.
    from storeledger.plans.model import Retail
    retail = Retail(feeds)
    retail.stores.write.parquet(f"{root}/stores")
    retail.customers.limit(10).write.parquet(f"{root}/customers")
    resumed = sorted(rows_of(catalog.bootstrap(spark, feeds, root, database="boot_stopped")))
    assert resumed == whole
    for table in ("stores", "customers", "articles", "orders", "order_lines"):
        a = spark.read.parquet(f"{tmp_path}/whole/{table}")
        b = spark.read.parquet(f"{root}/{table}")
        assert Counter(rows_of(a)) == Counter(rows_of(b)), table


@pytest.mark.parametrize("last", ["stores", "orders", "order_lines"])
def test_a_stopped_rebuild_leaves_no_valid_marker(spark, small_dir, tmp_path, monkeypatch, last):
    feeds = RetailSources.read(spark, small_dir)
    root, name = str(tmp_path / "db"), f"boot_rebuilt_{last}"
    wanted = sorted(rows_of(catalog.bootstrap(spark, feeds, root, n=50, database=name)))
    write = catalog._write_marker

    def stop_after(spark, path, args):
        write(spark, path, args)
        if path.endswith(f"/_done/{last}") and args["n"] == 80:
            raise InterruptedError

    monkeypatch.setattr(catalog, "_write_marker", stop_after)
    with pytest.raises(InterruptedError):
        catalog.bootstrap(spark, feeds, root, n=80, database=name)
    monkeypatch.undo()
    with pytest.raises(FileNotFoundError):
        catalog.reopen_database(spark, root, database=name)
    assert sorted(rows_of(catalog.bootstrap(spark, feeds, root, n=50, database=name))) == wanted
    assert spark.read.parquet(f"{root}/orders").count() == 50


def test_reopen_registers_without_writing(spark, small_dir, tmp_path):
    feeds = RetailSources.read(spark, small_dir)
    root = str(tmp_path / "db")
    summary = {r[0]: r[1] for r in rows_of(catalog.bootstrap(spark, feeds, root,
                                                               database="boot_first"))}
    before = listing(root)
    reopened = catalog.reopen_database(spark.newSession(), root, database="boot_again")
    counts = {r[0]: (r[1], r[2]) for r in rows_of(reopened)}
    assert listing(root) == before
    for table, rows in summary.items():
        assert counts[table] == ("table", rows)
    assert counts["order_details"][0] == "view"
    assert counts["order_details"][1] == summary["order_lines"]


def test_create_tables_declares_typed_columns(spark, tmp_path):
    catalog.create_tables(spark, str(tmp_path / "db"), "typed_only")
    columns = [tuple(r) for r in catalog.table_columns(spark, "typed_only").collect()]
    assert len(columns) == 18
    assert ("customers", 5, "age", "tinyint") in columns
    assert ("articles", 3, "price", "tinyint") in columns
    assert ("order_lines", 2, "order", "bigint") in columns
    assert ("order_lines", 4, "amount", "int") in columns
    assert spark.table("typed_only.orders").count() == 0
