"""The operators applied to whole tables: one function of a session and the
folder of source tables for each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import embedding_duplicates, maxent_lm, mixing, packing, ranked_search, toxicity, url_filter, whitening
from storeledger.llm import near_duplicates as near
from storeledger.llm import quality_rules as quality
from storeledger.session import new_run_dir

#: In the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near.near_duplicates(docs, size=3, percent=85)


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The failure bits of every document and whether the standard policy keeps it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return quality.ledger(docs).withColumns({"base_failed": ~quality.passes(quality.BASE), "kept": quality.passes(quality.STANDARD)})


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
    return url_filter.url_verdicts(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; one in five labels is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document gives to a mixture of all sources."""
    mixed = mixing.mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_duplicates.near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of their ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = packing.pack_documents(docs, Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document; one in seven is not learnt from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model, counts = maxent_lm.train(docs.where(~held_out))
    return maxent_lm.score_texts(docs, model, counts).withColumn("held_out", held_out)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to eight whitened components of every embedding, a row for each.

    Entries are first rounded to whole numbers, so that sums over any number of
    vectors are exact. ``deviation`` is the squared distance from the mean, times
    the squared number of vectors; null if that is beyond a long.
    """
    vectors = whitening.usable(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    path = f"{new_run_dir(spark, 'whitening')}/vectors"
    vectors.select("vec_id", whole.alias("x")).write.parquet(path)
    vectors = spark.read.parquet(path)
    model = whitening.fit(vectors, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = F.lit(model.count).cast("long")
    exact = lambda x: x.cast("decimal(19,0)")
    squares = F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in model.sums)), lambda x, s: (exact(n * x - s) * exact(n * x - s)).cast("decimal(38,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x).cast("decimal(38,0)")).try_cast("long")
    parts = F.array(*(F.lit(float(v / model.variance)) for v in model.values)) if len(model.values) else F.array().cast("array<double>")
    return (whitening.whiten(vectors, "x", model).withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(parts, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error")))
