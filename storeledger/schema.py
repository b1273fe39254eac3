"""Schemas of the raw source tables and the typed retail tables."""

from pyspark.sql import types as T

# Raw feeds: every field is text, exactly as a loader receives it.
SHOP_RECORDS = T.StructType([
    T.StructField("rec_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("street_address", T.StringType()),
])
ARTICLE_RECORDS = T.StructType([
    T.StructField("rec_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
])
SHOPPER_RECORDS = T.StructType([
    T.StructField("rec_no", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
])
# Raw facts.
PURCHASES = T.StructType([
    T.StructField("orderid", T.LongType()),
    T.StructField("store", T.LongType()),
    T.StructField("customer", T.LongType()),
])
PURCHASE_LINES = T.StructType([
    T.StructField("lineid", T.LongType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("article", T.LongType()),
    T.StructField("amount", T.IntegerType()),
])

SOURCE_SCHEMAS = {
    "shop_records": SHOP_RECORDS,
    "article_records": ARTICLE_RECORDS,
    "shopper_records": SHOPPER_RECORDS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
}
# Each source table's key column.
SOURCE_KEYS = {
    "shop_records": "rec_no",
    "article_records": "rec_no",
    "shopper_records": "rec_no",
    "purchases": "orderid",
    "purchase_lines": "lineid",
}
FEEDS = ("shop_records", "shopper_records", "article_records")

# Typed tables of the database.
STORES = T.StructType([
    T.StructField("storeid", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])
CUSTOMERS = T.StructType([
    T.StructField("customerid", T.LongType(), False),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.ByteType()),
])
ARTICLES = T.StructType([
    T.StructField("articleid", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.ByteType()),
])
ORDERS = T.StructType([
    T.StructField("orderid", T.LongType(), False),
    T.StructField("store", T.LongType(), False),
    T.StructField("customer", T.LongType(), False),
])
ORDER_LINES = T.StructType([
    T.StructField("ordersarticlesid", T.LongType(), False),
    T.StructField("order", T.LongType(), False),
    T.StructField("article", T.LongType(), False),
    T.StructField("amount", T.IntegerType(), False),
])

TABLE_SCHEMAS = {
    "stores": STORES,
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "orders": ORDERS,
    "order_lines": ORDER_LINES,
}
TABLE_KEYS = {
    "stores": "storeid",
    "customers": "customerid",
    "articles": "articleid",
    "orders": "orderid",
    "order_lines": "ordersarticlesid",
}
# Parents are written before the tables that refer to them.
TABLE_ORDER = ("stores", "customers", "articles", "orders", "order_lines")

# Column width limits of the text columns (characters, trailing blanks ignored).
MAX_STORE_NAME = 250
MAX_STORE_ADDRESS = 250
MAX_CUSTOMER_NAME = 50
MAX_GENDER = 1
MAX_ARTICLE_NAME = 100
# Range of the one-byte integer columns (age, price).
TINYINT_MIN = -128
TINYINT_MAX = 127

VIEW_NAME = "order_details"
