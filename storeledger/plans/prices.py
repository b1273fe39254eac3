"""Every price an article has had, and past sales at the price of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def price_versions(deliveries: DataFrame) -> DataFrame:
    """``articleid, from_delivery, to_delivery, price`` for each price in turn.

    ``deliveries`` has ``delivery, articleid, price``, an article at most once in a
    delivery. A version begins with the first delivery of an article, or one that
    changes its price; an article that a delivery leaves out keeps its price. The
    current version has no ``to_delivery``.
    """
    in_turn = Window.partitionBy("articleid").orderBy("delivery")
    changes = deliveries.withColumn("_before", F.lag("price").over(in_turn)).where("_before is null or price != _before")
    return changes.select("articleid", F.col("delivery").alias("from_delivery"), (F.lead("delivery").over(in_turn) - 1).alias("to_delivery"), "price")


def article_price_history(spark: SparkSession, deliveries: DataFrame, sales: DataFrame, target_dir: str) -> DataFrame:
    """Write the price history and each sale with its price; return what was sold at
    each price as ``articleid, from_delivery, to_delivery, price, units, value``.

    ``sales`` are rows of order details with ``delivery``, the last one before the
    order. A sale from before an article's first delivery has no price. Writes
    ``price_history`` and ``priced_lines`` under ``target_dir``.
    """
    price_versions(deliveries).write.parquet(f"{target_dir}/price_history")
    history = spark.read.parquet(f"{target_dir}/price_history")
    versions = history.select(F.col("articleid").alias("_article"), "from_delivery", "to_delivery", F.col("price").alias("price_then"))
    in_force = ((F.col("articleid") == F.col("_article")) & (F.col("delivery") >= F.col("from_delivery"))
                & (F.col("to_delivery").isNull() | (F.col("delivery") <= F.col("to_delivery"))))
    (sales.join(versions, in_force, "left").select("ordersarticlesid", "orderid", "articleid", "amount", "delivery", "from_delivery", "price_then")
     .write.parquet(f"{target_dir}/priced_lines"))
    sold = (spark.read.parquet(f"{target_dir}/priced_lines").where("from_delivery is not null")
            .groupBy("articleid", "from_delivery").agg(F.sum("amount").alias("units")))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return (history.join(sold, ["articleid", "from_delivery"], "left")
            .select("articleid", "from_delivery", "to_delivery", "price", units.alias("units"), (F.col("price") * units).alias("value")))
