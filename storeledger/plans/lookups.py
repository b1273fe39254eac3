"""Lookups by id, and their batch forms that answer every id in one job.

A lookup filters on a bare key column, so the predicate reaches the Parquet
scan (and, through the join, the scan of the other fact table). An id that
is null or unknown gives an empty result with the usual columns; ids have no
range bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.text import name_key


def _id(value: int | None):
    return F.lit(value).cast("long")


def article_price(articles: DataFrame, articleid: int | None) -> DataFrame:
    """``name, price`` of the article with that id (0 or 1 row)."""
    return articles.filter(F.col("articleid") == _id(articleid)).select("name", "price")


def order_customer(orders: DataFrame, customers: DataFrame, orderid: int | None) -> DataFrame:
    """``customerid, firstname, lastname`` of the order's accepted buyer."""
    return (orders.filter(F.col("orderid") == _id(orderid))
            .join(customers, F.col("customer") == F.col("customerid"))
            .select("customerid", "firstname", "lastname"))


def _cart_order():
    return [name_key(F.col("name")), F.col("ordersarticlesid")]


def shopping_cart(details: DataFrame, orderid: int | None) -> DataFrame:
    """``name, price, amount`` of each line of one order, by upper-cased
    article name without trailing blanks, then line id."""
    return (details.filter(F.col("orderid") == _id(orderid))
            .orderBy(*_cart_order())
            .select("name", "price", "amount"))


def all_shopping_carts(details: DataFrame) -> DataFrame:
    """Every order's cart: ``orderid, ordersarticlesid, name, price, amount,
    position``, the line's 1-based place in its cart's order.

    The window reuses the order-id partitioning of the details, so it adds no
    exchange; a partition's sort can spill.
    """
    in_cart = Window.partitionBy("orderid").orderBy(*_cart_order())
    return details.select("orderid", "ordersarticlesid", "name", "price", "amount",
                          F.row_number().over(in_cart).alias("position"))


def article_prices_batch(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """``articleid, name, price`` for each distinct article id lines request."""
    requested = (lines.filter(F.col("article").isNotNull())
                 .select(F.col("article").alias("articleid")).distinct())
    return (articles.join(requested, "articleid", "left_semi")
            .select("articleid", "name", "price"))


def order_customers_batch(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orderid, customerid, firstname, lastname`` for every order whose
    buyer is an accepted customer."""
    return (orders.join(customers, F.col("customer") == F.col("customerid"))
            .select("orderid", "customerid", "firstname", "lastname"))


def orders_of_customer(orders: DataFrame, stores: DataFrame, customerid: int | None) -> DataFrame:
    """``orderid, store, store_name`` of one buyer's orders; the name is null
    when the store is not an accepted store."""
    mine = orders.filter(F.col("customer") == _id(customerid))
    return (mine.join(stores.select("storeid", F.col("name").alias("store_name")),
                      F.col("store") == F.col("storeid"), "left")
            .select("orderid", "store", "store_name"))
