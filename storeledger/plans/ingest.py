"""Ingest: load all five source tables into checked, typed tables.

Rules, applied to distinct rows:

* a feed record is written when its loader accepts it;
* an order is written when store and customer are non-null and name a
  written store and a written customer;
* a line is written when article and amount are non-null, its order is a
  written order and its article a written article.

Every other distinct row goes to the quarantine table with all its reasons:
``domain:<column>`` for feeds; ``null:<column>`` and ``missing:<column>``
(``missing:order`` for a line's order) for facts. Facts are checked against
the dimension tables as written, read back from storage, which also cuts the
lineage between the stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.joins import unknown_ids
from storeledger.operators.loaders import rejected_records
from storeledger.plans.model import Retail, order_details
from storeledger.schema import TABLE_ORDER, VIEW_NAME
from storeledger.session import new_run_dir

# Typed table written from each source table.
TARGET_OF_SOURCE = {
    "shop_records": "stores",
    "shopper_records": "customers",
    "article_records": "articles",
    "purchases": "orders",
    "purchase_lines": "order_lines",
}
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "row_id BIGINT, reasons ARRAY<STRING>, record STRING, table_name STRING"


def reason_list(*checks: tuple[Column, str]) -> Column:
    """The reasons whose condition holds, sorted, without nulls."""
    listed = F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks])
    return F.array_sort(F.array_compact(listed))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written at ``path`` and read back: made once, of a size Spark knows."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _flag(rows: DataFrame, column: str, unknown: DataFrame, flag: str) -> DataFrame:
    marked = unknown.withColumn(flag, F.lit(True))
    return (rows.join(marked, F.col(column) == F.col("_unknown"), "left")
            .drop("_unknown")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def checked_orders(orders: DataFrame, stores: DataFrame, customers: DataFrame,
                   folder: str) -> DataFrame:
    """Distinct orders with ``reasons``, empty for an order that is written.

    The unknown ids and the result are stored under ``folder``. Unknown ids are
    few, so Spark broadcasts them and the orders aren't shuffled to be marked.
    """
    store, customer = F.col("store"), F.col("customer")
    flagged = _flag(orders, "store", _stored(
        unknown_ids(orders, "store", stores, "storeid"), f"{folder}/unknown_stores"), "_store_unknown")
    flagged = _flag(flagged, "customer", _stored(
        unknown_ids(orders, "customer", customers, "customerid"), f"{folder}/unknown_customers"), "_customer_unknown")
    return _stored(flagged.select(
        "orderid", "store", "customer",
        reason_list((store.isNull(), "null:store"),
                    (F.col("_store_unknown"), "missing:store"),
                    (customer.isNull(), "null:customer"),
                    (F.col("_customer_unknown"), "missing:customer")).alias("reasons")), f"{folder}/checked_orders")


def checked_lines(lines: DataFrame, written_orders: DataFrame, articles: DataFrame,
                  folder: str) -> DataFrame:
    """Distinct lines with ``reasons``, empty for a line that is written; stored
    as :func:`checked_orders` does."""
    article = F.col("article")
    flagged = _flag(lines, "orderid", _stored(
        unknown_ids(lines, "orderid", written_orders, "orderid"), f"{folder}/unknown_orders"), "_order_unknown")
    flagged = _flag(flagged, "article", _stored(
        unknown_ids(lines, "article", articles, "articleid"), f"{folder}/unknown_articles"), "_article_unknown")
    return _stored(flagged.select(
        "lineid", "orderid", "article", "amount",
        reason_list((article.isNull(), "null:article"),
                    (F.col("amount").isNull(), "null:amount"),
                    (F.col("orderid").isNull() | F.col("_order_unknown"), "missing:order"),
                    (F.col("_article_unknown"), "missing:article")).alias("reasons")), f"{folder}/checked_lines")


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") == 0)


def _quarantined(checked: DataFrame, table: str, key: str) -> DataFrame:
    record_columns = [c for c in checked.columns if c != "reasons"]
    return (checked.filter(F.size("reasons") > 0)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "reasons",
                    F.to_json(F.struct(*record_columns)).alias("record")))


def quarantine_bad_records(retail: Retail, folder: str) -> DataFrame:
    """``table_name, row_id, reasons`` of every distinct row the ingest refuses.
    Intermediate tables go to ``folder``."""
    orders = checked_orders(retail.orders, retail.stores, retail.customers, folder)
    lines = checked_lines(retail.lines, _accepted(orders), retail.articles, folder)
    parts = [rejected_records(retail.table(feed), feed)
             for feed in ("shop_records", "shopper_records", "article_records")]
    parts.append(_quarantined(orders, "purchases", "orderid"))
    parts.append(_quarantined(lines, "purchase_lines", "lineid"))
    return reduce(DataFrame.unionByName, parts).select("table_name", "row_id", "reasons")


def ingest_retail_dataset(spark: SparkSession, retail: Retail, target_dir: str) -> DataFrame:
    """Write the five typed tables and the quarantine under ``target_dir``,
    define the ``order_details`` view over them, and return
    ``table_name, rows_written, rows_quarantined`` per typed table. A second
    ingest into the same folder replaces the first."""
    steps = new_run_dir(spark, "ingest-steps")

    def path(name: str) -> str:
        return f"{target_dir}/{name}"

    def write(df: DataFrame, name: str) -> DataFrame:
        return _stored(df, path(name))

    def quarantine(df: DataFrame, source: str) -> None:
        df.drop("table_name").write.mode("overwrite").parquet(path(f"{QUARANTINE}/table_name={source}"))

    written = {
        "stores": write(retail.stores, "stores"),
        "customers": write(retail.customers, "customers"),
        "articles": write(retail.articles, "articles"),
    }
    for feed in ("shop_records", "shopper_records", "article_records"):
        quarantine(rejected_records(retail.table(feed), feed), feed)

    orders = checked_orders(retail.orders, written["stores"], written["customers"], steps)
    # Facts are stored sorted by order id within each file, so the Parquet
    # row-group statistics let a lookup by order skip most of a file.
    written["orders"] = write(_accepted(orders).drop("reasons").sortWithinPartitions("orderid"),
                              "orders")
    quarantine(_quarantined(orders, "purchases", "orderid"), "purchases")

    lines = checked_lines(retail.lines, written["orders"], written["articles"], steps)
    typed_lines = _accepted(lines).select(
        F.col("lineid").alias("ordersarticlesid"), F.col("orderid").alias("order"),
        "article", "amount")
    written["order_lines"] = write(typed_lines.sortWithinPartitions("order"), "order_lines")
    quarantine(_quarantined(lines, "purchase_lines", "lineid"), "purchase_lines")

    view_lines = written["order_lines"].select(
        F.col("ordersarticlesid").alias("lineid"), F.col("order").alias("orderid"),
        "article", "amount")
    order_details(written["orders"], view_lines, written["articles"]).createOrReplaceTempView(
        VIEW_NAME)

    counts = reduce(DataFrame.unionByName, [
        written[t].select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
        for t in TABLE_ORDER
    ])
    target = F.create_map(*[x for s, t in TARGET_OF_SOURCE.items() for x in (F.lit(s), F.lit(t))])
    held = (spark.read.schema(QUARANTINE_SCHEMA).parquet(path(QUARANTINE))
            .groupBy(target[F.col("table_name")].alias("table_name"))
            .agg(F.count(F.lit(1)).alias("rows_quarantined")))
    return (counts.join(held, "table_name", "left")
            .select("table_name", "rows_written",
                    F.coalesce(F.col("rows_quarantined"), F.lit(0)).alias("rows_quarantined")))
