"""From raw documents to training sequences, in five stages.

Every stage is a function of a session, the documents that the stage before it
kept, and the folder of source tables. All but the last return documents.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from storeledger.llm import mixing, near_duplicates, packing, quality_rules, toxicity
from storeledger.llm.queries import VOCABULARY
from storeledger.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that are likelier toxic than not, as the labelled ones are."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity(spark, model) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that break a rule of the standard policy."""
    return quality_rules.keep_passing(docs, quality_rules.STANDARD)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, size=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop or repeat documents so that every source gets its share of words."""
    return mixing.take_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Fill training sequences with related documents."""
    return packing.pack_documents(docs, Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY)


STAGES = [("toxicity", drop_toxic), ("quality rules", keep_good), ("near duplicates", drop_copies), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the table of documents, each to what the last one wrote."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
