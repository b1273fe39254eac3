"""Sources: the raw retail tables in Parquet and delimited feed files."""

from storeledger.sources.feed_csv import read_feed_csv, read_feed_records
from storeledger.sources.tables import RetailSources, read_source

__all__ = ["RetailSources", "read_feed_csv", "read_feed_records", "read_source"]
