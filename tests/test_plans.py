"""Physical plans: filters reach the scans, no Python runs per row, and the
per-cart window needs no shuffle of its own."""

from __future__ import annotations

import contextlib
import inspect
import io

from pyspark.sql import functions as F

from storeledger.plans import jobs, lookups
from storeledger.plans.model import Retail, order_details
from storeledger.sources.tables import RetailSources


def plan_text(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_lookups_push_their_key_to_both_fact_scans(spark, small_dir):
    text = plan_text(jobs.shopping_cart(spark, small_dir, orderid=7))
    assert "EqualTo(orderid,7)" in text
    assert text.count("EqualTo(orderid,7)") >= 2
    assert "EqualTo(rec_no,7)" in plan_text(jobs.article_price(spark, small_dir, articleid=7))


def test_no_python_evaluation_in_batch_jobs(spark, small_dir):
    lookups_and_reports = [
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in {"load_stores", "load_customers", "load_articles",
                         "dedupe_repeated_rows", "quarantine_bad_records",
                         "ingest_retail_dataset", "assign_keys", "generate_orders",
                         "generate_order_lines", "remove_records"}]
    for name in lookups_and_reports:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_cart_window_reuses_the_order_partitioning(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        retail = Retail(RetailSources.read(spark, small_dir))
        details = order_details(retail.orders, retail.lines, F.broadcast(retail.articles))
        text = plan_text(lookups.all_shopping_carts(details))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    window_part = text.split("Window")[1]
    before_join = window_part.split("Join")[0]
    assert "Exchange" not in before_join
