"""Readers of the five raw source tables stored as Parquet.

Every reader gives Spark the table's schema up front, so nothing is inferred
and column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storeledger.schema import SOURCE_SCHEMAS
from storeledger.sources.feed_csv import read_feed_records


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


@dataclass(frozen=True)
class RetailSources:
    """The raw tables: three text feeds and two integer fact tables."""

    shop_records: DataFrame
    shopper_records: DataFrame
    article_records: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RetailSources":
        return cls(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})

    @classmethod
    def from_feed_files(cls, spark: SparkSession, shops: str, shoppers: str, articles: str,
                        facts_dir: str) -> "RetailSources":
        """Feeds from delimited feed files (records keyed by their position)
        and the two fact tables from ``facts_dir``."""
        return cls(
            shop_records=read_feed_records(spark, shops, "shop_records"),
            shopper_records=read_feed_records(spark, shoppers, "shopper_records"),
            article_records=read_feed_records(spark, articles, "article_records"),
            purchases=read_source(spark, facts_dir, "purchases"),
            purchase_lines=read_source(spark, facts_dir, "purchase_lines"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
