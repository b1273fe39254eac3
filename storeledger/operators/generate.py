"""Seeded, repeatable generation of orders and order lines.

Every drawn value hashes (seed, column tag, row identity), so the output is
the same for any partitioning and any number of executors, and a different
seed gives different draws. Draws pick positions 1..N in the dense numbering
of the loaded dimension ids, which makes them uniform over ids that need not
be dense.

Order lines need ids 1..total without gaps in (order, position) order. The
first id of each order is the number of lines of all earlier orders plus one.
Orders are cut into fixed-size chunks of consecutive ids: a chunk's offset
comes from the running total of chunk sizes (one row per chunk), and an
order's offset inside its chunk from a window over that chunk alone, so no
task ever holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.draws import uniform_index
from storeledger.operators.keys import dense_keys

DEFAULT_SEED = 20210301
ORDERS_PER_CHUNK = 1 << 20


def _numbered(ids: DataFrame, column: str) -> tuple[DataFrame, int]:
    numbered = dense_keys(ids.select(column), [column], "_pick")
    return numbered, numbered.count()


def generate_orders(spark: SparkSession, stores: DataFrame, customers: DataFrame,
                    n: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """``orderid, store, customer`` for orders 1..n; store and customer are
    drawn uniformly and independently from the given stores and customers."""
    store_ids, n_stores = _numbered(stores, "storeid")
    customer_ids, n_customers = _numbered(customers, "customerid")
    if n_stores == 0 or n_customers == 0:
        raise ValueError("orders need at least one store and one customer")
    orderid = F.col("id")
    orders = spark.range(1, n + 1).select(
        orderid.alias("orderid"),
        uniform_index(seed, "store", n_stores, orderid).alias("_store_pick"),
        uniform_index(seed, "customer", n_customers, orderid).alias("_customer_pick"))
    return (orders
            .join(store_ids.withColumnRenamed("_pick", "_store_pick"), "_store_pick")
            .join(customer_ids.withColumnRenamed("_pick", "_customer_pick"), "_customer_pick")
            .select("orderid", F.col("storeid").alias("store"),
                    F.col("customerid").alias("customer")))


def amount_from_draw(draw) -> F.Column:
    """1 with probability 0.6, else 2, 3, 4 or 5 with 0.1 each, from a draw in 1..10."""
    return F.when(draw > 5, F.lit(1)).otherwise(draw).cast("int")


def generate_order_lines(orders: DataFrame, articles: DataFrame, max_lines: int = 10,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """``ordersarticlesid, order, article, amount`` for orders numbered 1..n.

    Each order gets a uniform 1..max_lines lines; each line a uniform article
    (with replacement) and a mostly-one amount.
    """
    article_ids, n_articles = _numbered(articles, "articleid")
    if n_articles == 0:
        raise ValueError("order lines need at least one article")
    orderid = F.col("orderid")
    sized = orders.select(
        orderid,
        uniform_index(seed, "lines", max_lines, orderid).alias("_lines"),
        F.floor((orderid - 1) / ORDERS_PER_CHUNK).alias("_chunk"))
    chunk_sizes = sized.groupBy("_chunk").agg(F.sum("_lines").alias("_chunk_lines"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_offsets = chunk_sizes.select(
        "_chunk", F.coalesce(F.sum("_chunk_lines").over(earlier_chunks), F.lit(0))
        .alias("_chunk_offset"))
    earlier_orders = (Window.partitionBy("_chunk").orderBy("orderid")
                      .rowsBetween(Window.unboundedPreceding, -1))
    first_ids = (sized
                 .withColumn("_in_chunk",
                             F.coalesce(F.sum("_lines").over(earlier_orders), F.lit(0)))
                 .join(chunk_offsets, "_chunk"))
    position = F.col("_position")
    lines = first_ids.select(
        "orderid", "_chunk_offset", "_in_chunk",
        F.explode(F.sequence(F.lit(1), F.col("_lines").cast("int"))).alias("_position"))
    drawn = lines.select(
        (F.col("_chunk_offset") + F.col("_in_chunk") + position).cast("long")
        .alias("ordersarticlesid"),
        orderid.alias("order"),
        uniform_index(seed, "article", n_articles, orderid, position).alias("_pick"),
        amount_from_draw(uniform_index(seed, "amount", 10, orderid, position)).alias("amount"))
    return (drawn.join(article_ids, "_pick")
            .select("ordersarticlesid", "order", F.col("articleid").alias("article"), "amount"))
