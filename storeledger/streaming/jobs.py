"""Streaming jobs over orders, lines and customer feed records.

Each micro-batch is stored under its number, without rows that an earlier one
stored, so exact repeats count once across batches, and a micro-batch that is
repeated after a stop replaces its own output. The tables have no event time that
would let old rows be forgotten; stored as Parquet, they take disk instead of
executor memory, and the scan skips those whose ids are far from the new ones.

Reports add up sums per micro-batch when they are read. Spark's checkpoint
keeps which files have been taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.numbers import rounded_mean
from storeledger.operators.loaders import load_customers, rejected_records
from storeledger.plans.ingest import reason_list
from storeledger.plans.model import order_details
from storeledger.schema import PURCHASE_LINES, PURCHASES, SHOPPER_RECORDS
from storeledger.session import new_run_dir


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``; a micro-batch takes
    all that have arrived, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def reference(df: DataFrame) -> DataFrame:
    """A fixed table the stream joins in every micro-batch, computed once.

    It is written to the shared folder before the stream starts, so
    micro-batches read the finished rows instead of re-running its
    deduplication and loading, and Spark knows its size when it plans a join.
    """
    path = f"{new_run_dir(df.sparkSession, 'reference')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _run(spark: SparkSession, writer, work_dir: str, name: str) -> None:
    query = (writer.option("checkpointLocation", f"{work_dir}/_progress/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """A micro-batch's rows, written under its number and read back. A repeated
    micro-batch replaces its own."""
    folder = f"{path}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _earlier(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What micro-batches before this one stored under ``path``, with the columns of ``rows``."""
    schema = T.StructType([*rows.schema, T.StructField("batch_id", T.LongType())])
    return rows.sparkSession.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def _near(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``stored`` without keys outside the range of those in ``rows``. Ids mostly rise
    as rows arrive, so Parquet's statistics let the scan skip most of what is old."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return stored.where(F.col(key).isNull() | F.col(key).between(low, high))


def _unseen(batch: DataFrame, key: str, path: str, batch_id: int) -> DataFrame:
    """The distinct rows of a micro-batch that no earlier one stored under ``path``."""
    if not batch_id:
        return batch.dropDuplicates()
    return batch.subtract(_near(_earlier(batch, path, batch_id), batch, key))


# ------------------------------------------------------------ reports ---

def stream_order_count_by_store(spark: SparkSession, orders_folder: str, stores: DataFrame,
                                work_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Per-store order count (orders with a buyer), kept up to date as
    orders arrive; returns ``storeid, name, customer_count``."""
    orders = read_stream(spark, orders_folder, PURCHASES, files_per_batch)
    seen_path, counts_path = f"{work_dir}/orders", f"{work_dir}/order_counts_by_store"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = _store(_unseen(batch, "orderid", seen_path, batch_id), seen_path, batch_id)
        _store(new.groupBy("store").agg(F.count("customer").alias("orders")), counts_path, batch_id)

    _run(spark, orders.writeStream.foreachBatch(add), work_dir, "order_count_by_store")
    totals = spark.read.parquet(counts_path).groupBy("store").agg(F.sum("orders").alias("customer_count"))
    return totals.join(stores, F.col("store") == F.col("storeid")).select("storeid", "name", "customer_count")


def stream_avg_age_by_store(spark: SparkSession, orders_folder: str, stores: DataFrame,
                            customers: DataFrame, work_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Order-weighted mean buyer age per store, kept up to date as orders
    arrive; returns ``storeid, name, avg_age``.

    Each micro-batch counts its new orders per store and buyer before it looks up
    ages, so a buyer with very many orders is one row per store.
    """
    orders = read_stream(spark, orders_folder, PURCHASES, files_per_batch)
    ages = reference(customers.select("customerid", "age"))
    seen_path, sums_path = f"{work_dir}/orders", f"{work_dir}/age_sums_by_store"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = _store(_unseen(batch, "orderid", seen_path, batch_id), seen_path, batch_id)
        per_buyer = (new.filter(F.col("store").isNotNull() & F.col("customer").isNotNull())
                     .groupBy("store", "customer").agg(F.count(F.lit(1)).alias("_orders")))
        _store(per_buyer.join(ages, F.col("customer") == F.col("customerid"))
               .groupBy("store").agg(F.sum(F.col("age") * F.col("_orders")).alias("age_total"), F.sum("_orders").alias("order_count")),
               sums_path, batch_id)

    _run(spark, orders.writeStream.foreachBatch(add), work_dir, "avg_age_by_store")
    totals = spark.read.parquet(sums_path).groupBy("store").agg(
        F.sum("age_total").alias("age_total"), F.sum("order_count").alias("order_count"))
    return (totals.join(stores, F.col("store") == F.col("storeid"))
            .select("storeid", "name", rounded_mean(F.col("age_total"), F.col("order_count")).alias("avg_age")))


def stream_units_by_article(spark: SparkSession, lines_folder: str, orders: DataFrame,
                            articles: DataFrame, work_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Lines and units per article over lines of existing orders, kept up to
    date as lines arrive; returns ``articleid, name, line_count, units``."""
    lines = read_stream(spark, lines_folder, PURCHASE_LINES, files_per_batch)
    order_ids = reference(orders.select(F.col("orderid").alias("_order")).distinct())
    seen_path, sums_path = f"{work_dir}/lines", f"{work_dir}/sums_by_article"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = _store(_unseen(batch, "lineid", seen_path, batch_id), seen_path, batch_id)
        _store(new.join(order_ids, F.col("orderid") == F.col("_order"), "left_semi")
               .groupBy("article").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amounts")), sums_path, batch_id)

    _run(spark, lines.writeStream.foreachBatch(add), work_dir, "units_by_article")
    totals = spark.read.parquet(sums_path).groupBy("article").agg(
        F.sum("lines").alias("line_count"), F.coalesce(F.sum("amounts"), F.lit(0)).cast("long").alias("units"))
    return (totals.join(articles, F.col("article") == F.col("articleid"))
            .select("articleid", "name", "line_count", "units"))


# ---------------------------------------------------------- row streams ---

def stream_dedupe_lines(spark: SparkSession, lines_folder: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Each distinct order line passed on once, however often it arrives."""
    lines = read_stream(spark, lines_folder, PURCHASE_LINES, files_per_batch)
    result = f"{work_dir}/lines"
    _run(spark, lines.writeStream.foreachBatch(lambda batch, batch_id: _store(_unseen(batch, "lineid", result, batch_id), result, batch_id)),
         work_dir, "dedupe_lines")
    return spark.read.parquet(result).drop("batch_id")


def stream_order_details(spark: SparkSession, orders_folder: str, lines_folder: str,
                         articles: DataFrame, work_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Order detail rows emitted as orders and lines arrive in any order.

    Both are stored as they arrive and wait there for their partner. A micro-batch
    joins its new orders with all lines so far, and its new lines with earlier orders.
    """
    orders = read_stream(spark, orders_folder, PURCHASES, files_per_batch).select(F.struct("*").alias("an_order"))
    lines = read_stream(spark, lines_folder, PURCHASE_LINES, files_per_batch).select(F.struct("*").alias("a_line"))
    articles = reference(articles)
    orders_path, lines_path, result = (f"{work_dir}/{name}" for name in ("arrived_orders", "arrived_lines", "order_details"))

    def join(batch: DataFrame, batch_id: int) -> None:
        new_orders = _store(_unseen(batch.where("an_order is not null").select("an_order.*"), "orderid", orders_path, batch_id), orders_path, batch_id)
        new_lines = _store(_unseen(batch.where("a_line is not null").select("a_line.*"), "lineid", lines_path, batch_id), lines_path, batch_id)
        details = order_details(new_orders, new_lines, articles)
        if batch_id:
            old_orders = _near(_earlier(new_orders, orders_path, batch_id), new_lines, "orderid")
            old_lines = _near(_earlier(new_lines, lines_path, batch_id), new_orders, "orderid")
            details = (details.unionByName(order_details(old_orders, new_lines, articles))
                       .unionByName(order_details(new_orders, old_lines, articles)))
        _store(details, result, batch_id)

    _run(spark, orders.unionByName(lines, allowMissingColumns=True).writeStream.foreachBatch(join), work_dir, "order_details")
    return spark.read.parquet(result).drop("batch_id")


def stream_line_validation(spark: SparkSession, lines_folder: str, orders: DataFrame,
                           articles: DataFrame, work_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Check lines as they arrive: valid lines go to the lines table, others
    with their reasons to the quarantine table. Returns every distinct line
    with ``reasons`` (empty for a valid line)."""
    lines = read_stream(spark, lines_folder, PURCHASE_LINES, files_per_batch)
    order_ids = reference(orders.select(F.col("orderid").alias("_order_found")).distinct())
    article_ids = reference(articles.select(F.col("articleid").alias("_article_found")))
    article = F.col("article")
    checked_path, lines_path, quarantine_path = (f"{work_dir}/{name}" for name in ("checked", "lines", "quarantine"))

    def check(batch: DataFrame, batch_id: int) -> None:
        checked = (_unseen(batch, "lineid", checked_path, batch_id)
                   .join(order_ids, F.col("orderid") == F.col("_order_found"), "left")
                   .join(article_ids, article == F.col("_article_found"), "left")
                   .select("lineid", "orderid", "article", "amount",
                           reason_list((article.isNull(), "null:article"),
                                    (F.col("amount").isNull(), "null:amount"),
                                    (F.col("_order_found").isNull(), "missing:order"),
                                    (article.isNotNull() & F.col("_article_found").isNull(),
                                     "missing:article")).alias("reasons")))
        checked = _store(checked, checked_path, batch_id)
        _store(checked.filter(F.size("reasons") == 0).drop("reasons"), lines_path, batch_id)
        _store(checked.filter(F.size("reasons") > 0), quarantine_path, batch_id)

    _run(spark, lines.writeStream.foreachBatch(check), work_dir, "line_validation")
    valid = (spark.read.parquet(lines_path).drop("batch_id")
             .withColumn("reasons", F.array().cast("array<string>")))
    invalid = spark.read.parquet(quarantine_path).drop("batch_id")
    return valid.unionByName(invalid.select(*valid.columns))


def stream_load_customers(spark: SparkSession, records_folder: str, work_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Load customer feed records as they arrive with the batch load's rules:
    accepted customers are appended to the customers table, rejected records
    to the quarantine table. Returns the customers table."""
    records = read_stream(spark, records_folder, SHOPPER_RECORDS, files_per_batch)
    records_path, customers_path, quarantine_path = (f"{work_dir}/{name}" for name in ("records", "customers", "quarantine"))

    def load(batch: DataFrame, batch_id: int) -> None:
        new = _store(_unseen(batch, "rec_no", records_path, batch_id), records_path, batch_id)
        _store(load_customers(new), customers_path, batch_id)
        _store(rejected_records(new, "shopper_records"), quarantine_path, batch_id)

    _run(spark, records.writeStream.foreachBatch(load), work_dir, "load_customers")
    return spark.read.parquet(customers_path).drop("batch_id")
