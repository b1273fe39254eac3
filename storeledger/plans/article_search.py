"""Articles found by names as people type them.

A typed word stands for the words of article names that differ from it by one
character at most, if one of the two has four characters or more. Names that hold one
of the two rarest words of a typed text are then ranked by the weight of the words
they share with it, rare words weighing more, against the weight of all words of
both. The order of words plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import new_run_dir

SHORTEST_WITH_SLIPS = 4
#: What a word with a slip counts for.
SLIP = 0.8


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""))


def _forms(word: str) -> Column:
    """The word and, unless it is short, the word without each of its characters."""
    size = F.length(word)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size)))
    return F.array_distinct(F.concat(F.array(word), F.when(size >= SHORTEST_WITH_SLIPS, without).otherwise(F.array())))


def _meant(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``typed, word, weight``: the known words that each typed word may stand for."""
    pairs = (typed.select("typed", F.explode(_forms("typed")).alias("form"))
             .join(known.select("word", "weight", F.explode(_forms("word")).alias("form")), "form").drop("form").distinct())
    long = F.greatest(F.length("typed"), F.length("word")) >= SHORTEST_WITH_SLIPS
    return (pairs.where((F.col("typed") == F.col("word")) | (long & (F.levenshtein("typed", "word") <= 1)))
            .withColumn("weight", F.col("weight") * F.when(F.col("typed") == F.col("word"), 1.0).otherwise(SLIP)))


def find_articles_by_name(articles: DataFrame, typed: DataFrame, k: int = 5) -> DataFrame:
    """``typed_id, rank, articleid, name, price``: up to ``k`` articles for each row
    of ``typed`` (``typed_id, text``), the best first, equally good ones by id.

    Equal texts find the same articles. A text without a word of any article's name
    finds none.
    """
    spark = articles.sparkSession
    run = new_run_dir(spark, "article-search")
    names = articles.groupBy(_words(F.col("name")).alias("words")).agg(F.min("articleid").alias("nameid")).where(F.size("words") > 0)
    holders = names.select("nameid", F.explode("words").alias("word"))
    total = names.count()
    holders.groupBy("word").agg(F.log1p(F.lit(total) / F.count(F.lit(1))).alias("weight")).write.parquet(f"{run}/words")
    known = spark.read.parquet(f"{run}/words")
    weighed = holders.join(known, "word").groupBy("nameid").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("word", "weight")))).alias("held"))
    weighed.write.parquet(f"{run}/names")
    weighed = spark.read.parquet(f"{run}/names")

    texts = typed.select("text", F.explode(_words(F.col("text"))).alias("typed")).distinct()
    meant = texts.join(_meant(texts.select("typed").distinct(), known), "typed")
    # One entry for each word of a text, with all that it may stand for.
    entry = meant.groupBy("text", "typed").agg(F.max("weight").alias("best"), F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("means"))
    entries = entry.groupBy("text").agg(F.reverse(F.array_sort(F.collect_list(F.struct("best", "typed", "means")))).alias("entries"))
    entries.write.parquet(f"{run}/texts")
    entries = spark.read.parquet(f"{run}/texts")

    rarest = entries.select("text", F.explode(F.flatten(F.slice("entries", 1, 2)["means"])["word"]).alias("word"))
    candidates = rarest.join(holders, "word").select("text", "nameid").distinct().join(weighed, "nameid").join(entries, "text")
    add = lambda total, x: total + x
    zero = F.lit(0.0)
    shared = F.aggregate(F.transform("entries", lambda e: F.coalesce(F.array_max(F.transform(
        F.filter(e["means"], lambda m: F.map_contains_key("held", m["word"])), lambda m: m["weight"])), zero)), zero, add)
    whole = F.aggregate("entries.best", zero, add) + F.aggregate(F.map_values("held"), zero, add)
    best = Window.partitionBy("text").orderBy(F.desc("score"), "nameid")
    ranked = (candidates.select("text", "nameid", F.round(shared / whole, 9).alias("score"))
              .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k))

    # A text needs no more than k of the articles that share a name.
    of_name = (articles.withColumn("words", _words(F.col("name"))).join(names, "words")
               .withColumn("_place", F.row_number().over(Window.partitionBy("nameid").orderBy("articleid"))).where(F.col("_place") <= k)
               .select("nameid", "articleid", "name", "price"))
    order = Window.partitionBy("text").orderBy(F.desc("score"), "articleid")
    found = ranked.drop("_place").join(of_name, "nameid").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return typed.join(found, "text").select("typed_id", "rank", "articleid", "name", "price")
