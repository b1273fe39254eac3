"""A buyer holding a third of all orders: the row-level join with customers
is split by adaptive execution, and results stay whole."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from storeledger.plans import lookups, reports

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def skewed_tables(spark):
    # Made-up orders: customer 1 (a shared card) is on every third order.
    orders = spark.range(1, 30_001).select(
        F.col("id").alias("orderid"), (F.col("id") % 7 + 1).alias("store"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2)
        .alias("customer"))
    customers = spark.range(1, 2_002).select(
        F.col("id").alias("customerid"), F.concat(F.lit("F"), F.col("id")).alias("firstname"),
        F.lit("L").alias("lastname"), F.lit("F").alias("gender"),
        (F.col("id") % 90 + 10).cast("tinyint").alias("age"))
    return orders, customers


def final_plan(df) -> str:
    """The adaptive plan as executed: explain after the DataFrame has run."""
    df.collect()
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_row_level_customer_join_splits_the_hot_buyer(spark):
    orders, customers = skewed_tables(spark)
    with settings(spark):
        joined = lookups.order_customers_batch(orders, customers)
        plan = final_plan(joined)
        assert "skew=true" in plan
        assert joined.count() == 30_000


def test_reports_reduce_orders_per_buyer_before_the_join(spark):
    orders, customers = skewed_tables(spark)
    totals = reports.buyer_age_totals(orders, customers)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        totals.explain()
    plan = printed.getvalue()
    # The orders are aggregated per (store, customer) below the customer join.
    join_at = plan.index("Join")
    assert "keys=[store" in plan[join_at:]
    assert sum(r.order_count for r in totals.collect()) == 30_000


def test_copies_collapse_before_the_shuffle(spark):
    from storeledger.operators.dedupe import distinct_rows

    # Made-up lines: one row delivered 10,000 times among 10,000 others.
    copies = spark.range(10_000).select(F.lit(7).alias("lineid"), F.lit(1).alias("orderid"))
    others = spark.range(10_000).select((F.col("id") + 100).alias("lineid"),
                                        (F.col("id") % 500).alias("orderid"))
    deduped = distinct_rows(copies.unionByName(others))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        deduped.explain()
    plan = printed.getvalue()
    below_exchange = plan[plan.index("Exchange hashpartitioning(lineid"):]
    assert "HashAggregate" in below_exchange
    assert deduped.count() == 10_001


def test_cart_positions_for_a_very_large_order(spark):
    # Made-up carts: order 1 holds a third of all lines, with repeated names.
    rows = spark.range(1, 6_001).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 400 + 2).alias("orderid"),
        F.lit(1).alias("store"), F.lit(1).alias("customer"),
        F.col("id").alias("ordersarticlesid"),
        F.concat(F.lit("item "), (F.col("id") % 37).cast("string")).alias("name"),
        F.lit(5).cast("tinyint").alias("price"), F.lit(1).alias("amount"))
    carts = lookups.all_shopping_carts(rows).collect()
    assert len(carts) == 6_000
    hot = sorted((r.position, r.name, r.ordersarticlesid) for r in carts if r.orderid == 1)
    assert [p for p, _, _ in hot] == list(range(1, 2001))
    assert [x[1:] for x in hot] == sorted((x[1:] for x in hot), key=lambda x: (x[0].upper(), x[1]))
