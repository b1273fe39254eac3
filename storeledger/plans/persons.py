"""Customers as persons: records of one person brought together, and orders made
fit to be shared without telling who bought.

Two customer records match when gender and age are equal and at most one inserted,
deleted or replaced character turns one full name into the other. Names that differ
in one character become equal without it, so every name is listed once without each
of its characters, and matches are found by grouping these shortened names. No two
names are ever compared, however many share an age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.text import name_key
from storeledger.operators.components import connected_components
from storeledger.operators.keys import dense_keys
from storeledger.session import new_run_dir

_SAME = ["gender", "age", "full_name"]


def name_links(names: DataFrame) -> DataFrame:
    """``a, b``: links that connect all matching rows of ``customerid, gender, age,
    full_name``, in which no name may repeat within a gender and age."""
    size = F.length("full_name")
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring("full_name", F.lit(1), i - 1), F.substring("full_name", i + 1, size)))
    # Place 0 stands for the whole name.
    short = names.select("customerid", "gender", "age", F.posexplode(F.concat(F.array("full_name"), without)).alias("place", "short"))
    group = ["gender", "age", "short"]
    # A group holds different names that are one character longer: a few hundred at most.
    whole = F.min(F.when(F.col("place") == 0, F.col("customerid"))).over(Window.partitionBy(*group))
    replaced = F.min("customerid").over(Window.partitionBy(*group, "place"))
    firsts = short.select("customerid", F.array(whole, replaced).alias("firsts"))
    found = firsts.select("customerid", F.explode("firsts").alias("b"))
    return found.where("b != customerid").toDF("a", "b")


def persons(customers: DataFrame) -> DataFrame:
    """``customerid, personid``: the lowest id among the records that are linked to
    each customer by matches, directly or through others."""
    full_name = F.upper(F.concat(F.trim("firstname"), F.lit(" "), F.trim("lastname")))
    rows = customers.select("customerid", "gender", "age", full_name.alias("full_name"))
    path = f"{new_run_dir(customers.sparkSession, 'persons')}/names"
    rows.groupBy(*_SAME).agg(F.min("customerid").alias("customerid")).write.parquet(path)
    names = customers.sparkSession.read.parquet(path)
    linked = connected_components(name_links(names)).toDF("customerid", "personid")
    of_name = names.join(linked, "customerid", "left").select(*_SAME, F.coalesce("personid", "customerid").alias("personid"))
    return rows.join(of_name, _SAME).select("customerid", "personid")


def merge_duplicate_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame, target_dir: str) -> DataFrame:
    """Keep one customer record of each person and give it all of the person's orders.

    Writes ``customers`` (each person's record with the lowest id), ``orders`` (an
    order whose customer has no record stays as it is) and ``persons`` under
    ``target_dir``. Returns ``customerid, personid, order_count`` for every customer
    given; the count is that of the whole person.
    """
    persons(customers).write.parquet(f"{target_dir}/persons")
    found = spark.read.parquet(f"{target_dir}/persons")
    customers.join(found.where("customerid = personid").select("customerid"), "customerid", "left_semi").write.parquet(f"{target_dir}/customers")
    (orders.join(found.withColumnRenamed("customerid", "customer"), "customer", "left")
     .select("orderid", "store", F.coalesce("personid", "customer").alias("customer")).write.parquet(f"{target_dir}/orders"))
    placed = spark.read.parquet(f"{target_dir}/orders").groupBy(F.col("customer").alias("personid")).agg(F.count(F.lit(1)).alias("order_count"))
    return found.join(placed, "personid", "left").select("customerid", "personid", F.coalesce("order_count", F.lit(0)).alias("order_count"))


def age_groups(buyers: DataFrame, k: int) -> DataFrame:
    """``gender, age, age_from, age_to``: the group of each age of ``buyers``.

    Ages are taken from the lowest up until a group has ``k`` buyers; what is left
    at the end joins the last group. A gender with fewer than ``k`` has none.
    """
    ages = buyers.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("n"))
    # At most 256 ages for each gender.
    ages = ages.groupBy("gender").agg(F.array_sort(F.collect_list(F.struct("age", "n"))).alias("ages"))

    def take(state, x):
        n = state["n"] + x["n"]
        first = F.coalesce(state["first"], x["age"])
        full = n >= k
        return F.struct(F.when(full, F.concat(state["starts"], F.array(first))).otherwise(state["starts"]).alias("starts"),
                        F.when(~full, first).alias("first"), F.when(full, F.lit(0)).otherwise(n).cast("long").alias("n"))

    none = F.struct(F.array().cast("array<tinyint>").alias("starts"), F.lit(None).cast("tinyint").alias("first"), F.lit(0).cast("long").alias("n"))
    starts = ages.select("gender", "ages", F.aggregate("ages", none, take, lambda s: s["starts"]).alias("starts")).where(F.size("starts") > 0)
    each = starts.select("gender", "starts", F.explode("ages.age").alias("age"))
    start = F.array_max(F.filter("starts", lambda s: s <= F.col("age")))
    return (each.withColumn("age_from", start)
            .withColumn("age_to", F.max("age").over(Window.partitionBy("gender", "age_from"))).drop("starts"))


def anonymise_orders(spark: SparkSession, orders: DataFrame, customers: DataFrame, target_dir: str, k: int = 10) -> DataFrame:
    """Write and return ``orderid, store, person, gender, age_from, age_to``: orders
    whose buyers can't be told from at least ``k - 1`` others by gender and age.

    ``person`` numbers the buyers in an order drawn anew for each run, so it doesn't
    follow from a customer's id. It and the other three are null for an order without
    an accepted customer, or one whose gender has fewer than ``k`` buyers.
    """
    run = new_run_dir(spark, "anonymous")
    named = orders.select(F.col("customer").alias("customerid")).distinct()
    (customers.join(named, "customerid", "left_semi")
     .select("customerid", name_key(F.col("gender")).alias("gender"), "age", F.rand().alias("_draw")).write.parquet(f"{run}/buyers"))
    buyers = spark.read.parquet(f"{run}/buyers")
    grouped = buyers.join(age_groups(buyers, k), ["gender", "age"])
    numbered = dense_keys(grouped, ["_draw"], "person").select(F.col("customerid").alias("customer"), "person", "gender", "age_from", "age_to")
    # Sorted by order, so that rows of one buyer don't stand together.
    (orders.join(numbered, "customer", "left").select("orderid", "store", "person", "gender", F.col("age_from").cast("int"), F.col("age_to").cast("int"))
     .repartitionByRange("orderid").sortWithinPartitions("orderid").write.parquet(target_dir))
    return spark.read.parquet(target_dir)
