"""Store, customer and article reports.

Every function takes the model's DataFrames (see ``plans.model``) and returns
a lazy plan. Aggregations are written so that the shuffle carries partial
aggregates: orders are reduced per (store, buyer) before they meet the
customer table, so a buyer with a large share of all orders (the house card)
becomes a handful of rows rather than a skewed join partition; per-article
totals are summed map-side before the shuffle, so the most bought article
does not overload one task. Names of stores and articles are joined after
aggregation, from the small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.numbers import rounded_mean
from storeledger.functions.text import name_key


def _units(amount: str = "amount"):
    """Sum of the non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("long")


# ---------------------------------------------------------------- stores ---

def store_directory(stores: DataFrame) -> DataFrame:
    """Every store's ``name, address``, by upper-cased name without trailing
    blanks, then by storeid."""
    return (stores.orderBy(name_key(F.col("name")), F.col("storeid"))
            .select("name", "address"))


def buyer_age_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per store id: ``age_total`` and ``order_count`` over orders whose buyer
    is an accepted customer; each order counts its buyer's age once."""
    per_buyer = (orders.filter(F.col("store").isNotNull() & F.col("customer").isNotNull())
                 .groupBy("store", "customer").agg(F.count(F.lit(1)).alias("orders")))
    return (per_buyer
            .join(customers.select("customerid", "age"),
                  F.col("customer") == F.col("customerid"))
            .groupBy("store")
            .agg(F.sum(F.col("age").cast("long") * F.col("orders")).alias("age_total"),
                 F.sum("orders").alias("order_count")))


def avg_age_by_store(orders: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """``avg_age, name``: mean buyer age per store weighted by orders, as
    DECIMAL(7,4) rounded half up, ordered by the mean, then storeid."""
    totals = buyer_age_totals(orders, customers)
    return (totals.join(stores, F.col("store") == F.col("storeid"))
            .select(rounded_mean(F.col("age_total"), F.col("order_count")).alias("avg_age"),
                    "name", "storeid")
            .orderBy("avg_age", "storeid")
            .select("avg_age", "name"))


def order_counts_by_store(orders: DataFrame) -> DataFrame:
    """Per store id: ``customer_count``, its orders with a non-null buyer."""
    return orders.groupBy("store").agg(F.count("customer").alias("customer_count"))


def customer_count_by_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """``customer_count, name``: orders with a buyer per store (not distinct
    buyers), ordered by that count, then storeid."""
    return (order_counts_by_store(orders)
            .join(stores, F.col("store") == F.col("storeid"))
            .orderBy("customer_count", "storeid")
            .select("customer_count", "name"))


def distinct_buyers_by_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, name, buyer_count``: distinct non-null buyer ids per store."""
    buyers = orders.groupBy("store").agg(F.countDistinct("customer").alias("buyer_count"))
    return (buyers.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "buyer_count"))


def avg_age_of_distinct_buyers_by_store(orders: DataFrame, stores: DataFrame,
                                        customers: DataFrame) -> DataFrame:
    """``storeid, name, buyer_count, avg_age``: each accepted buyer counted
    once per store however often they bought there."""
    pairs = (orders.filter(F.col("store").isNotNull() & F.col("customer").isNotNull())
             .select("store", "customer").distinct())
    totals = (pairs.join(customers.select("customerid", "age"),
                         F.col("customer") == F.col("customerid"))
              .groupBy("store")
              .agg(F.count(F.lit(1)).alias("buyer_count"),
                   F.sum(F.col("age").cast("long")).alias("age_total")))
    return (totals.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "buyer_count",
                    rounded_mean(F.col("age_total"), F.col("buyer_count")).alias("avg_age")))


def stores_without_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, name, address`` of stores that no order names."""
    named = orders.select(F.col("store").alias("storeid")).distinct()
    return stores.join(named, "storeid", "left_anti").select("storeid", "name", "address")


def same_name_stores(stores: DataFrame) -> DataFrame:
    """``name_key, store_count, storeids`` for names held by two or more stores,
    ignoring case and trailing blanks."""
    return (stores.groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(F.count(F.lit(1)).alias("store_count"),
                 F.array_sort(F.collect_list("storeid")).alias("storeids"))
            .filter(F.col("store_count") >= 2))


def store_summary(orders: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per store: ``storeid, name, address, order_count, avg_age``,
    stores without orders included (count 0, mean null)."""
    counts = order_counts_by_store(orders).withColumnRenamed("store", "_counted_store")
    ages = (buyer_age_totals(orders, customers)
            .select(F.col("store").alias("_aged_store"), "age_total",
                    F.col("order_count").alias("aged_orders")))
    return (stores
            .join(counts, F.col("storeid") == F.col("_counted_store"), "left")
            .join(ages, F.col("storeid") == F.col("_aged_store"), "left")
            .select("storeid", "name", "address",
                    F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("order_count"),
                    rounded_mean(F.col("age_total"), F.col("aged_orders")).alias("avg_age")))


def value_by_store(details: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, name, order_count, units, cart_value`` summed over the carts
    of each store, at current unit prices in whole SEK."""
    carts = cart_totals(details, ["orderid", "store"])
    per_store = carts.groupBy("store").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("cart_value").alias("cart_value"))
    return (per_store.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "order_count",
                    F.col("units").cast("long").alias("units"),
                    F.col("cart_value").cast("long").alias("cart_value")))


# ------------------------------------------------------------- customers ---

def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customerid, firstname, lastname, order_count`` for accepted customers
    with at least one order."""
    counts = (orders.filter(F.col("customer").isNotNull())
              .groupBy("customer").agg(F.count(F.lit(1)).alias("order_count")))
    return (counts.join(customers, F.col("customer") == F.col("customerid"))
            .select("customerid", "firstname", "lastname", "order_count"))


# -------------------------------------------------------------- articles ---

def units_by_article(details: DataFrame, articles: DataFrame) -> DataFrame:
    """``articleid, name, line_count, units`` over the order detail rows."""
    totals = details.groupBy("articleid").agg(
        F.count(F.lit(1)).alias("line_count"), _units().alias("units"))
    return (totals.join(articles.select("articleid", "name"), "articleid")
            .select("articleid", "name", "line_count", "units"))


def top_articles_by_units(details: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """``rank, articleid, name, units``: the k articles with most units, ties
    by articleid. Each task keeps its own top k before they are merged."""
    top = (units_by_article(details, articles)
           .orderBy(F.col("units").desc(), F.col("articleid")).limit(k))
    ranked = Window.orderBy(F.col("units").desc(), F.col("articleid"))
    return top.select(F.row_number().over(ranked).alias("rank"),
                      "articleid", "name", "units")


def unsold_articles(details: DataFrame, articles: DataFrame) -> DataFrame:
    """``articleid, name, price`` of articles on no order detail row."""
    sold = details.select("articleid").distinct()
    return articles.join(sold, "articleid", "left_anti").select("articleid", "name", "price")


def same_name_articles(articles: DataFrame) -> DataFrame:
    """``name_key, article_count, articleids, prices`` for names held by two
    or more articles; prices follow the ascending articleids."""
    grouped = (articles.groupBy(name_key(F.col("name")).alias("name_key"))
               .agg(F.count(F.lit(1)).alias("article_count"),
                    F.array_sort(F.collect_list(F.struct("articleid", "price"))).alias("_items"))
               .filter(F.col("article_count") >= 2))
    return grouped.select(
        "name_key", "article_count",
        F.transform("_items", lambda item: item["articleid"]).alias("articleids"),
        F.transform("_items", lambda item: item["price"]).alias("prices"))


# ---------------------------------------------------------------- orders ---

def cart_totals(details: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``line_count``, ``units`` and ``cart_value`` (price times
    amount over lines with an amount)."""
    value = F.col("price").cast("long") * F.col("amount").cast("long")
    return details.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        _units().alias("units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("cart_value"))


def cart_value_by_order(details: DataFrame) -> DataFrame:
    """``orderid, line_count, units, cart_value`` per order with detail rows."""
    return cart_totals(details, ["orderid"])


def repeated_cart_articles(details: DataFrame) -> DataFrame:
    """``orderid, article, line_count, units`` where one article is on two or
    more lines of an order."""
    return (details.groupBy("orderid", "article")
            .agg(F.count(F.lit(1)).alias("line_count"), _units().alias("units"))
            .filter(F.col("line_count") >= 2))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``orderid, store, customer`` of orders no line refers to."""
    return orders.join(lines.select("orderid"), "orderid", "left_anti").select(
        "orderid", "store", "customer")


def order_size_histogram(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_count, order_count``: how many orders have each number of lines,
    orders without lines included as 0."""
    sizes = lines.groupBy("orderid").agg(F.count(F.lit(1)).alias("line_count"))
    per_order = (orders.select("orderid").join(sizes, "orderid", "left")
                 .select(F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count")))
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("order_count"))


def amount_histogram(lines: DataFrame) -> DataFrame:
    """``amount, line_count, share`` over distinct lines, null as its own row."""
    counts = lines.groupBy("amount").agg(F.count(F.lit(1)).alias("line_count"))
    # One row for each amount.
    total = F.sum("line_count").over(Window.partitionBy())
    return counts.select("amount", "line_count", (F.col("line_count").cast("double") / total).alias("share"))


# ------------------------------------------------------- further reports ---

def customer_directory(customers: DataFrame) -> DataFrame:
    """Every accepted customer, ``customerid, firstname, lastname, gender,
    age``, by upper-cased last then first name without trailing blanks, then id."""
    return (customers.orderBy(name_key(F.col("lastname")), name_key(F.col("firstname")),
                              F.col("customerid"))
            .select("customerid", "firstname", "lastname", "gender", "age"))


def store_article_units(details: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, articleid, line_count, units, cart_value`` per store and
    article over the order detail rows of accepted stores."""
    per_pair = cart_totals(details, ["store", "articleid"])
    return (per_pair.join(stores.select("storeid"), F.col("store") == F.col("storeid"))
            .select("storeid", "articleid", "line_count", "units", "cart_value"))


def top_articles_by_store(details: DataFrame, stores: DataFrame, articles: DataFrame,
                          k: int = 3) -> DataFrame:
    """``storeid, rank, articleid, name, units``: each store's k articles with
    the most units, ties by articleid. The window runs over per-store
    totals, at most one row per article in each store."""
    totals = store_article_units(details, stores)
    in_store = Window.partitionBy("storeid").orderBy(F.col("units").desc(), F.col("articleid"))
    ranked = totals.select("storeid", "articleid", "units",
                           F.row_number().over(in_store).alias("rank"))
    return (ranked.filter(F.col("rank") <= k)
            .join(articles.select("articleid", "name"), "articleid")
            .select("storeid", "rank", "articleid", "name", "units"))


def article_price_bands(details: DataFrame, articles: DataFrame) -> DataFrame:
    """``price, article_count, line_count, units`` per whole-SEK price: how
    many accepted articles carry it and how much of them was bought."""
    stock = articles.groupBy("price").agg(F.count(F.lit(1)).alias("article_count"))
    bought = details.groupBy("price").agg(F.count(F.lit(1)).alias("line_count"),
                                          _units().alias("units"))
    return (stock.join(bought, "price", "left")
            .select("price", "article_count",
                    F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
                    F.coalesce(F.col("units"), F.lit(0)).alias("units")))


def repeat_buyer_share_by_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, name, buyer_count, repeat_buyers, repeat_share``: of each
    store's distinct non-null buyers, how many placed two or more orders
    there. Orders are counted per (store, buyer) map-side first, so a buyer
    with very many orders is one row after the first shuffle."""
    per_buyer = (orders.filter(F.col("customer").isNotNull())
                 .groupBy("store", "customer").agg(F.count(F.lit(1)).alias("_orders")))
    per_store = per_buyer.groupBy("store").agg(
        F.count(F.lit(1)).alias("buyer_count"),
        F.count(F.when(F.col("_orders") >= 2, F.lit(1))).alias("repeat_buyers"))
    return (per_store.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "buyer_count", "repeat_buyers",
                    (F.col("repeat_buyers") / F.col("buyer_count")).alias("repeat_share")))


def basket_size_by_store(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, name, order_count, line_count, mean_lines, max_lines`` per
    accepted store with orders: lines per order (any article, orders without
    lines counted as 0), their mean rounded half up to four places and the
    largest basket. Lines are counted per order map-side first; the mean is a
    DECIMAL(22,4), wide enough for any basket size."""
    sizes = lines.groupBy("orderid").agg(F.count(F.lit(1)).alias("_lines"))
    per_order = (orders.select("orderid", "store").join(sizes, "orderid", "left")
                 .select("store", F.coalesce(F.col("_lines"), F.lit(0)).alias("_lines")))
    per_store = per_order.groupBy("store").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_lines").alias("line_count"),
        F.max("_lines").alias("max_lines"))
    return (per_store.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "order_count",
                    F.col("line_count").cast("long").alias("line_count"),
                    rounded_mean(F.col("line_count"), F.col("order_count"), precision=22)
                    .alias("mean_lines"),
                    F.col("max_lines").cast("long").alias("max_lines")))


def buyer_age_bands_by_store(orders: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """``storeid, name, age_from, order_count, share``: each store's orders by
    the ten-year age band of their accepted buyer (``age_from`` 30 is 30 to 39,
    -10 is -10 to -1), and the band's share of them."""
    per_buyer = (orders.filter(F.col("store").isNotNull() & F.col("customer").isNotNull())
                 .groupBy("store", "customer").agg(F.count(F.lit(1)).alias("_orders")))
    age_from = (F.floor(F.col("age") / 10) * 10).cast("int")
    bands = (per_buyer.join(customers.select("customerid", "age"),
                            F.col("customer") == F.col("customerid"))
             .groupBy("store", age_from.alias("age_from")).agg(F.sum("_orders").alias("order_count")))
    # At most 26 bands a store.
    share = F.col("order_count") / F.sum("order_count").over(Window.partitionBy("store"))
    return (bands.withColumn("share", share).join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", "age_from", "order_count", "share"))


def articles_bought_together(details: DataFrame, k: int = 10) -> DataFrame:
    """``articleid, rank, companionid, order_count, share``: for each article the
    k others that share most orders with it, ties by id, and the share of its
    orders that have both.

    Pairs are formed inside each order, smaller id first, and counted map-side;
    both directions are made from the counts. An article's pair with itself counts
    its orders. No other shares more, so it comes first among its companions.
    """
    baskets = details.groupBy("orderid").agg(F.sort_array(F.collect_set("articleid")).alias("_articles"))
    each = baskets.select("_articles", F.posexplode("_articles").alias("_place", "articleid"))
    pairs = (each.select("articleid", F.explode(F.slice("_articles", F.col("_place") + 1, F.size("_articles"))).alias("companionid"))
             .groupBy("articleid", "companionid").agg(F.count(F.lit(1)).alias("order_count")))
    there = F.struct(F.col("articleid").alias("a"), F.col("companionid").alias("b"))
    back = F.struct(F.col("companionid").alias("a"), F.col("articleid").alias("b"))
    itself = F.col("articleid") == F.col("companionid")
    both = (pairs.select("order_count", F.explode(F.when(itself, F.array(there)).otherwise(F.array(there, back))).alias("_pair"))
            .select(F.col("_pair.a").alias("articleid"), F.col("_pair.b").alias("companionid"), "order_count"))
    closest = Window.partitionBy("articleid").orderBy(
        F.col("order_count").desc(), F.col("articleid") != F.col("companionid"), F.col("companionid"))
    kept = both.withColumn("_place", F.row_number().over(closest)).filter(F.col("_place") <= k + 1)
    orders = F.max("order_count").over(Window.partitionBy("articleid"))
    return (kept.withColumn("share", F.col("order_count") / orders).filter(F.col("_place") > 1)
            .select("articleid", (F.col("_place") - 1).alias("rank"), "companionid", "order_count", "share"))
