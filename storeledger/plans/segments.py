"""Customer segments by how often customers buy and how much they spend.

Customers are points of two standardised measures, grouped by k-means. Equal
points are counted once with their number as weight, so the many customers with
a single small cart cost one row.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# k-means may end in a poor division; the best of several starts is kept.
STARTS = 3


def customer_measures(carts: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customerid, order_count, mean_cart_value`` of accepted customers with a
    cart. ``carts`` has ``orderid, cart_value``; a null value counts as 0."""
    buyers = orders.filter(F.col("customer").isNotNull()).select("orderid", "customer").distinct()
    per_buyer = (carts.join(buyers, "orderid").groupBy("customer")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.avg(F.coalesce(F.col("cart_value"), F.lit(0)).cast("double")).alias("mean_cart_value")))
    return (per_buyer.join(customers.select("customerid"), F.col("customer") == F.col("customerid"))
            .select("customerid", "order_count", "mean_cart_value"))


def segment_customers(measures: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """``measures`` with ``segment``, 1 to k.

    Segments group customers by the logarithm of ``order_count`` and by
    ``mean_cart_value``, each standardised. Customers with equal measures share a
    segment; with fewer than k different ones there are fewer segments. No
    customers give no rows. ``measures`` is read several times, so it should be
    stored.
    """
    raw = {"_often": F.log("order_count"), "_spent": F.col("mean_cart_value")}
    named = measures.select([c.alias(name) for name, c in raw.items()])
    stats = named.agg(*(f(name).alias(f"{name}_{f.__name__}") for name in raw for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    varying = [name for name in raw if stats[f"{name}_min"] != stats[f"{name}_max"]]
    if not varying:
        return measures.withColumn("segment", F.lit(1))
    scaled = {name: (raw[name] - stats[f"{name}_avg"]) / stats[f"{name}_stddev_pop"] for name in varying}
    points = VectorAssembler(inputCols=varying, outputCol="_point").transform(measures.withColumns(scaled))
    counted = points.groupBy("_point").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    fits = [KMeans(k=k, seed=seed, maxIter=20, tol=1e-3, initSteps=4, featuresCol="_point", weightCol="_weight", predictionCol="_segment").fit(counted)
            for seed in range(1, starts + 1)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).select(*measures.columns, (F.col("_segment") + 1).alias("segment"))
