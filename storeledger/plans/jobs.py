"""Jobs: each query as a function of a session and a folder of source tables.

A job reads the raw tables ``<source_dir>/<table>.parquet`` and returns the
query's DataFrame; jobs that must store data write under the session's
shared checkpoint folder. Lookups take their id as a keyword argument.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.text import accent_insensitive_key, legacy_collation_key
from storeledger.operators import generate, integrity
from storeledger.operators.dedupe import distinct_rows
from storeledger.operators.generate import DEFAULT_SEED
from storeledger.operators.keys import dense_keys
from storeledger.operators.loaders import rejected_records
from storeledger.plans import approx, ingest, lookups, maintenance, persons, reports, segments
from storeledger.plans.model import Retail
from storeledger.schema import FEEDS, SOURCE_SCHEMAS
from storeledger.session import new_run_dir
from storeledger.sources.tables import RetailSources


def _retail(spark: SparkSession, source_dir: str) -> Retail:
    return Retail.read(spark, source_dir)


# ------------------------------------------------------------ dimensions ---

def _load(spark: SparkSession, source_dir: str, feed: str, table: str) -> DataFrame:
    """Write a loaded dimension and its rejected records, return the table."""
    retail = _retail(spark, source_dir)
    records = retail.table(feed)
    loaded = {"shop_records": lambda: retail.stores,
              "shopper_records": lambda: retail.customers,
              "article_records": lambda: retail.articles}[feed]()
    run = new_run_dir(spark, f"load-{table}")
    loaded.write.mode("overwrite").parquet(f"{run}/{table}")
    rejected_records(records, feed).write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/{table}")


def load_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stores table from the store feed; rejected records quarantined."""
    return _load(spark, source_dir, "shop_records", "stores")


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customers table from the customer feed; rejected records quarantined."""
    return _load(spark, source_dir, "shopper_records", "customers")


def load_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed articles table from the article feed; rejected records quarantined."""
    return _load(spark, source_dir, "article_records", "articles")


def assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n in feed order for the distinct records of each feed."""
    retail = _retail(spark, source_dir)
    frames = [dense_keys(retail.table(feed).select("rec_no"), ["rec_no"], "row_key")
              .select(F.lit(feed).alias("table_name"), "rec_no", "row_key")
              for feed in ("shop_records", "shopper_records", "article_records")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def dedupe_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a copy of every source table without exact copies; report
    ``table_name, rows_in, rows_out``."""
    sources = RetailSources.read(spark, source_dir)
    run = new_run_dir(spark, "dedupe")
    frames = []
    for name in SOURCE_SCHEMAS:
        raw = sources.table(name)
        distinct_rows(raw).write.mode("overwrite").parquet(f"{run}/{name}")
        kept = spark.read.parquet(f"{run}/{name}")
        frames.append(kept.select(F.lit(name).alias("table_name"),
                                  raw.select(F.count(F.lit(1))).scalar().alias("rows_in"),
                                  F.count(F.lit(1)).alias("rows_out")))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# ------------------------------------------------------------ integrity ---

def _raw_tables(sources: RetailSources) -> dict[str, DataFrame]:
    return {name: sources.table(name) for name in SOURCE_SCHEMAS}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    retail = _retail(spark, source_dir)
    return integrity.check_not_null({"purchases": retail.orders, "purchase_lines": retail.lines})


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_primary_key(_raw_tables(RetailSources.read(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_raw_tables(RetailSources.read(spark, source_dir)))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    retail = _retail(spark, source_dir)
    return integrity.check_domains({f: retail.table(f) for f in FEEDS})


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    retail = _retail(spark, source_dir)
    tables = _raw_tables(retail.sources)
    return integrity.integrity_report(
        integrity.check_not_null({"purchases": retail.orders, "purchase_lines": retail.lines}),
        integrity.check_primary_key(tables),
        integrity.check_foreign_keys(tables),
        integrity.check_domains({f: retail.table(f) for f in FEEDS}))


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return every distinct row the ingest refuses, with reasons."""
    run = new_run_dir(spark, "quarantine")
    ingest.quarantine_bad_records(_retail(spark, source_dir), f"{run}/steps").write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def ingest_retail_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_retail_dataset(spark, _retail(spark, source_dir),
                                        new_run_dir(spark, "ingest"))


# ----------------------------------------------------------------- view ---

def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _retail(spark, source_dir).details


# -------------------------------------------------------------- reports ---

def store_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_directory(_retail(spark, source_dir).stores)


def store_directory_accent_insensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store directory ordered ignoring case, accents and trailing blanks."""
    stores = _retail(spark, source_dir).stores
    return (stores.orderBy(accent_insensitive_key(F.col("name")), F.col("storeid"))
            .select("name", "address"))


def store_directory_legacy_collation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store directory in the order of the original database's text collation."""
    stores = _retail(spark, source_dir).stores
    return (stores.orderBy(legacy_collation_key(F.col("name")), F.col("storeid"))
            .select("name", "address"))


def avg_age_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.avg_age_by_store(r.orders, r.stores, r.customers)


def customer_count_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.customer_count_by_store(r.orders, r.stores)


def distinct_buyers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.distinct_buyers_by_store(r.orders, r.stores)


def avg_age_of_distinct_buyers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.avg_age_of_distinct_buyers_by_store(r.orders, r.stores, r.customers)


def stores_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.stores_without_orders(r.orders, r.stores)


def same_name_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.same_name_stores(_retail(spark, source_dir).stores)


def store_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.store_summary(r.orders, r.stores, r.customers)


def value_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.value_by_store(r.details, r.stores)


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.orders_per_customer(r.orders, r.customers)


def units_by_article(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.units_by_article(r.details, r.articles)


def top_articles_by_units(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.top_articles_by_units(r.details, r.articles, k)


def unsold_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.unsold_articles(r.details, r.articles)


def same_name_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.same_name_articles(_retail(spark, source_dir).articles)


def cart_value_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cart_value_by_order(_retail(spark, source_dir).details)


def repeated_cart_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeated_cart_articles(_retail(spark, source_dir).details)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.orders_without_lines(r.orders, r.sources.purchase_lines)


def order_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.order_size_histogram(r.orders, r.lines)


def amount_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.amount_histogram(_retail(spark, source_dir).lines)


# -------------------------------------------------------------- lookups ---

def article_price(spark: SparkSession, source_dir: str, articleid: int | None = 1) -> DataFrame:
    return lookups.article_price(_retail(spark, source_dir).articles, articleid)


def order_customer(spark: SparkSession, source_dir: str, orderid: int | None = 1) -> DataFrame:
    r = _retail(spark, source_dir)
    return lookups.order_customer(r.orders, r.customers, orderid)


def shopping_cart(spark: SparkSession, source_dir: str, orderid: int | None = 1) -> DataFrame:
    return lookups.shopping_cart(_retail(spark, source_dir).details, orderid)


def all_shopping_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookups.all_shopping_carts(_retail(spark, source_dir).details)


def article_prices_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return lookups.article_prices_batch(r.lines, r.articles)


def order_customers_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return lookups.order_customers_batch(r.orders, r.customers)


def orders_of_customer(spark: SparkSession, source_dir: str,
                       customerid: int | None = 1) -> DataFrame:
    r = _retail(spark, source_dir)
    return lookups.orders_of_customer(r.orders, r.stores, customerid)


# ---------------------------------------------------------- approximate ---

def approx_distinct_buyers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return approx.approx_distinct_buyers_by_store(r.sources.purchases, r.stores)


def approx_age_quantiles_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return approx.approx_age_quantiles_by_store(r.orders, r.stores, r.customers)


def approx_top_articles(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    r = _retail(spark, source_dir)
    return approx.approx_top_articles(r.details, r.articles, k)


# ----------------------------------------------------------- generation ---

def generate_orders(spark: SparkSession, source_dir: str, n: int = 200,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """n seeded orders over the loaded stores and customers."""
    r = _retail(spark, source_dir)
    return generate.generate_orders(spark, r.stores, r.customers, n, seed)


def generate_order_lines(spark: SparkSession, source_dir: str, n: int = 200,
                         max_lines: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded lines for the n generated orders, over the loaded articles."""
    r = _retail(spark, source_dir)
    orders = generate.generate_orders(spark, r.stores, r.customers, n, seed)
    return generate.generate_order_lines(orders, r.articles, max_lines, seed)


# ------------------------------------------------------- further reports ---

def customer_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_directory(_retail(spark, source_dir).customers)


def store_article_units(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.store_article_units(r.details_dealt_by("store", "articleid"), r.stores)


def top_articles_by_store(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.top_articles_by_store(r.details_dealt_by("store", "articleid"), r.stores, r.articles, k)


def article_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.article_price_bands(r.details, r.articles)


def repeat_buyer_share_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.repeat_buyer_share_by_store(r.orders, r.stores)


def basket_size_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.basket_size_by_store(r.orders, r.lines, r.stores)


def buyer_age_bands_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _retail(spark, source_dir)
    return reports.buyer_age_bands_by_store(r.orders, r.stores, r.customers)


def articles_bought_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.articles_bought_together(_retail(spark, source_dir).details, k)


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Customers in k segments by number of carts and mean cart value."""
    r = _retail(spark, source_dir)
    path = f"{new_run_dir(spark, 'segments')}/measures"
    segments.customer_measures(reports.cart_value_by_order(r.details), r.orders, r.customers).write.parquet(path)
    return segments.segment_customers(spark.read.parquet(path), k)


# ---------------------------------------------------------- maintenance ---

def remove_records(spark: SparkSession, source_dir: str, stores: Iterable[int] = (1,),
                   customers: Iterable[int] = (1,), articles: Iterable[int] = (1,),
                   orders: Iterable[int] = (2,)) -> DataFrame:
    """Delete records by id, with what depends on them, from a copy of the tables."""
    return maintenance.remove_records(spark, _retail(spark, source_dir), new_run_dir(spark, "removal"),
                                      stores, customers, articles, orders)


def anonymise_orders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Orders to share: no buyer can be told from k - 1 others."""
    r = _retail(spark, source_dir)
    return persons.anonymise_orders(spark, r.orders, r.customers, f"{new_run_dir(spark, 'shared')}/orders", k)
