"""Changes to stored tables: refreshing dimensions from new feeds, and deleting
records together with what depends on them.

Parquet folders can't be changed in place while they are read, so both jobs
write the tables anew under a folder of their own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.loaders import load_articles, load_customers, load_stores, rejected_records
from storeledger.plans.model import Retail

# Per dimension: its key, the column reports call its name, its feed and its loader.
DIMENSIONS = {
    "stores": ("storeid", "name", "shop_records", load_stores),
    "customers": ("customerid", "firstname", "shopper_records", load_customers),
    "articles": ("articleid", "name", "article_records", load_articles),
}


def merge_rows(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``delivered`` inserted, or put in the place of
    the row with the same ``key``, and ``change``: ``inserted``, ``updated``
    (some column differs, if only in case or blanks) or ``unchanged``."""
    columns = stored.columns
    old = stored.select(key, F.struct(*columns).alias("_old"))
    new = delivered.select(key, F.struct(*columns).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")), "updated")
              .otherwise("unchanged"))
    return (old.join(new, key, "full")
            .select(F.coalesce("_new", "_old").alias("_row"), change.alias("change"))
            .select("_row.*", "change"))


def refresh_from_feeds(spark: SparkSession, stored: dict[str, DataFrame],
                       feeds: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Bring the stored dimensions up to date with newly delivered feeds.

    ``feeds`` holds distinct feed records. Those the loaders accept are merged
    into the stored rows, the others go to ``quarantine``; a stored row without
    an accepted record stays. Writes the three tables and the quarantine under
    ``target_dir`` and returns ``table_name, row_id, name, change`` per row.
    """
    reports = []
    for table, (key, name, feed, load) in DIMENSIONS.items():
        merged = f"{target_dir}/changes/{table}"
        merge_rows(stored[table], load(feeds[feed]), key).write.parquet(merged)
        rows = spark.read.parquet(merged)
        rows.drop("change").write.parquet(f"{target_dir}/{table}")
        reports.append(rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                                   F.col(name).alias("name"), "change"))
    reduce(DataFrame.unionByName, [rejected_records(rows, feed) for feed, rows in feeds.items()]
           ).write.parquet(f"{target_dir}/quarantine")
    return reduce(DataFrame.unionByName, reports)


def remove_records(spark: SparkSession, retail: Retail, target_dir: str,
                   stores: Iterable[int] = (), customers: Iterable[int] = (),
                   articles: Iterable[int] = (), orders: Iterable[int] = ()) -> DataFrame:
    """Delete records by id and write the five tables under ``target_dir``.

    A store takes its orders with it, an order or an article its lines; orders of
    a deleted customer stay with a null customer. An id that its own table lacks
    has no effect. Returns ``table_name, rows_deleted, rows_changed, rows_left``.
    """
    before = {"stores": retail.stores, "customers": retail.customers,
              "articles": retail.articles, "orders": retail.orders, "order_lines": retail.lines}

    def named(column: str, table: str, key: str, ids: Iterable[int]) -> Column:
        """Whether ``column`` is one of ``ids`` that ``table`` holds; at most as
        many values as were asked for."""
        held = before[table].where(F.col(key).isin(list(ids))).select(key).distinct().collect()
        return F.coalesce(F.col(column).isin([row[0] for row in held]), F.lit(False))

    in_store = named("store", "stores", "storeid", stores)
    of_customer = named("customer", "customers", "customerid", customers)
    of_article = named("article", "articles", "articleid", articles)
    gone = in_store | F.coalesce(F.col("orderid").isin(list(orders)), F.lit(False))
    kept_orders = before["orders"].where(~gone)
    after = {
        "stores": before["stores"].where(~F.col("storeid").isin(list(stores))),
        "customers": before["customers"].where(~F.col("customerid").isin(list(customers))),
        "articles": before["articles"].where(~F.col("articleid").isin(list(articles))),
        "orders": kept_orders.withColumn("customer", F.when(~of_customer, F.col("customer"))),
        "order_lines": before["order_lines"].where(~of_article).join(
            before["orders"].where(gone).select("orderid"), "orderid", "left_anti").select(before["order_lines"].columns),
    }
    reports = []
    for table, rows in after.items():
        rows.write.parquet(f"{target_dir}/{table}")
        changed = kept_orders.where(of_customer).count() if table == "orders" else 0
        total = before[table].count()
        left = F.count(F.lit(1))
        reports.append(spark.read.parquet(f"{target_dir}/{table}").select(
            F.lit(table).alias("table_name"), (F.lit(total) - left).cast("long").alias("rows_deleted"),
            F.lit(changed).cast("long").alias("rows_changed"), left.alias("rows_left")))
    return reduce(DataFrame.unionByName, reports)
