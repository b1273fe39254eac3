"""Removal of re-delivered exact copies of rows.

Two rows are copies when every column is equal, nulls counting as equal,
which is what ``dropDuplicates()`` without columns does. Spark plans it as a
partial aggregate over all columns before the shuffle and a final one after
it, so copies collapse inside each map task: even a row delivered so often
that its copies make up a large share of the table reaches the shuffle at
most once per task, and rows are spread by the hash of all their columns,
so many distinct rows sharing one key do not meet in one task either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` once."""
    return df.dropDuplicates()
