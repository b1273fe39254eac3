"""Stored tables: create, append, idempotent batch appends, and the
database bootstrap with its resume and reopen paths.

Tables are Parquet folders, registered in the session catalog as external
tables of a database, with ``order_details`` as a view over them. Parquet has
no multi-table transaction, so the bootstrap writes each table as one Spark
job (whose output appears only on commit), records a small marker after
each table, and writes a completion marker with the summary last. A rerun
skips finished tables and redoes the others; since loading and generation
are deterministic, a redone table equals the one an uninterrupted run
writes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators.dedupe import distinct_rows
from storeledger.operators.generate import DEFAULT_SEED, generate_order_lines, generate_orders
from storeledger.operators.loaders import load_articles, load_customers, load_stores, rejected_records
from storeledger.operators.task_sizes import dealt_by
from storeledger.schema import PURCHASES, TABLE_KEYS, TABLE_ORDER, TABLE_SCHEMAS, VIEW_NAME
from storeledger.session import new_run_dir, path_exists
from storeledger.sources.tables import RetailSources, read_source

DEFAULT_DATABASE = "retail"
# Order id column of the stored fact tables.
ORDER_KEYS = {"orders": "orderid", "order_lines": "order"}


# ------------------------------------------------------------ tables ---

def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty stored table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_write_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all purchases rows to an empty stored orders table in two
    writes and read the table back."""
    path = f"{new_run_dir(spark, 'orders-table')}/orders"
    create_table(spark, path, PURCHASES)
    purchases = read_source(spark, source_dir, "purchases")
    for part in purchases.randomSplit([0.5, 0.5], seed=17):
        append_rows(part, path)
    return read_table(spark, path, PURCHASES)


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the batch's distinct rows that the table at ``path`` does not
    already hold (all columns equal, nulls equal), so a replayed batch adds
    nothing."""
    stored = read_table(spark, path, batch.schema)
    both = batch.withColumn("_held", F.lit(False)).unionByName(stored.withColumn("_held", F.lit(True)))
    new = (dealt_by(both, *batch.columns).groupBy(*batch.columns)
           .agg(F.bool_or("_held").alias("_held")).where("not _held"))
    append_rows(new.select(*batch.columns), path)


def append_batches(spark: SparkSession, batches: Iterable[DataFrame], path: str,
                   schema: T.StructType) -> DataFrame:
    """Append each batch without storing any row twice; return the table."""
    if not path_exists(spark, path):
        create_table(spark, path, schema)
    for batch in batches:
        append_new_rows(spark, batch, path)
    return read_table(spark, path, schema)


# ---------------------------------------------------------- bootstrap ---

def _marker_matches(spark: SparkSession, path: str, args: dict) -> bool:
    if not path_exists(spark, path):
        return False
    # A marker whose write was cut short reads as empty and does not match.
    schema = ", ".join(f"{k} BIGINT" for k in args)
    found = spark.read.schema(schema).json(path).collect()
    return bool(found) and all(found[0][k] == v for k, v in args.items())


def _write_marker(spark: SparkSession, path: str, args: dict) -> None:
    spark.createDataFrame([args]).coalesce(1).write.mode("overwrite").json(path)


def _withdraw_marker(spark: SparkSession, path: str, args: dict) -> None:
    """Let a marker match no arguments, before what it stands for is changed."""
    if path_exists(spark, path):
        _write_marker(spark, path, dict.fromkeys(args, -1))


def create_tables(spark: SparkSession, root: str, database: str) -> None:
    """Create the database and its five typed tables, stored under ``root``.

    Tables already registered are kept; a table whose folder already holds
    data reads that data with the declared schema.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in TABLE_ORDER:
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=f"{root}/{table}", source="parquet",
                                      schema=TABLE_SCHEMAS[table])


def table_columns(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, position, column_name, data_type`` of the five tables,
    read from the catalog."""
    rows = [(table, position, column.name, column.dataType)
            for table in TABLE_ORDER
            for position, column in enumerate(spark.catalog.listColumns(f"{database}.{table}"), 1)]
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING")


def register_database(spark: SparkSession, root: str, database: str) -> None:
    """Register the stored tables of ``root`` and define the view; writes nothing."""
    create_tables(spark, root, database)
    for table in TABLE_ORDER:
        spark.catalog.refreshTable(f"{database}.{table}")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.{VIEW_NAME} AS
        SELECT o.orderid, o.store, o.customer, l.ordersarticlesid, l.`order`, l.article,
               l.amount, a.articleid, a.name, a.price
        FROM {database}.orders o
        JOIN {database}.order_lines l ON o.orderid = l.`order`
        JOIN {database}.articles a ON l.article = a.articleid""")


def _summary(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for table in TABLE_ORDER:
        key = F.col(TABLE_KEYS[table])
        frames.append(spark.read.parquet(f"{root}/{table}").select(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min(key).alias("key_min"), F.max(key).alias("key_max")))
    return reduce(DataFrame.unionByName, frames)


def bootstrap(spark: SparkSession, feeds: RetailSources, root: str, n: int = 200,
              max_lines: int = 10, seed: int = DEFAULT_SEED,
              database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the database under ``root`` once, or finish an interrupted build.

    Writes stores, customers and articles as the loaders accept them (rejected
    feed records to ``quarantine``), then ``n`` generated orders and their
    lines, registers the tables and the ``order_details`` view, and returns
    ``table_name, row_count, key_min, key_max`` per table. With a complete
    database from the same arguments present, only registers it again.
    """
    args = {"n": n, "max_lines": max_lines, "seed": seed}
    complete = f"{root}/_complete"
    if _marker_matches(spark, f"{complete}/args", args):
        register_database(spark, root, database)
        return spark.read.parquet(f"{complete}/summary")

    _withdraw_marker(spark, f"{complete}/args", args)
    create_tables(spark, root, database)

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{table}")

    shop = distinct_rows(feeds.shop_records)
    shopper = distinct_rows(feeds.shopper_records)
    art = distinct_rows(feeds.article_records)
    builders = {
        "stores": lambda: load_stores(shop),
        "customers": lambda: load_customers(shopper),
        "articles": lambda: load_articles(art),
        "quarantine": lambda: reduce(DataFrame.unionByName, [
            rejected_records(shop, "shop_records"),
            rejected_records(shopper, "shopper_records"),
            rejected_records(art, "article_records")]),
        "orders": lambda: generate_orders(spark, stored("stores"), stored("customers"), n, seed),
        "order_lines": lambda: generate_order_lines(stored("orders"), stored("articles"),
                                                    max_lines, seed),
    }
    for table, build in builders.items():
        done = f"{root}/_done/{table}"
        if _marker_matches(spark, done, args):
            continue
        _withdraw_marker(spark, done, args)
        rows = build()
        if table in ORDER_KEYS:
            # Sorted by order id within each file, so row-group statistics
            # let lookups by order skip most of a file.
            rows = rows.sortWithinPartitions(ORDER_KEYS[table])
        rows.write.mode("overwrite").parquet(f"{root}/{table}")
        _write_marker(spark, done, args)

    register_database(spark, root, database)
    _summary(spark, root).coalesce(1).write.mode("overwrite").parquet(f"{complete}/summary")
    _write_marker(spark, f"{complete}/args", args)
    return spark.read.parquet(f"{complete}/summary")


def reopen_database(spark: SparkSession, root: str,
                    database: str = DEFAULT_DATABASE) -> DataFrame:
    """Register a built database again (for a new session) and return
    ``name, kind, row_count`` of its tables and view, without writing."""
    complete = f"{root}/_complete/args"
    valid = path_exists(spark, complete) and spark.read.schema("n BIGINT").json(complete).where("n >= 0").count()
    if not valid:
        raise FileNotFoundError(f"no complete database under {root}")
    register_database(spark, root, database)
    frames = [spark.table(f"{database}.{t}").select(
        F.lit(t).alias("name"), F.lit("table").alias("kind"),
        F.count(F.lit(1)).alias("row_count")) for t in TABLE_ORDER]
    frames.append(spark.table(f"{database}.{VIEW_NAME}").select(
        F.lit(VIEW_NAME).alias("name"), F.lit("view").alias("kind"),
        F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, frames)


def bootstrap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap a new database from the feeds in ``source_dir`` with the
    default arguments (200 orders of up to 10 lines)."""
    root = new_run_dir(spark, "retail-db")
    return bootstrap(spark, RetailSources.read(spark, source_dir), root,
                     database=f"retail_{root.rsplit('-', 1)[-1]}")
