"""Tasks sized by rows.

Ids compress so well that partitions sized in bytes, as Spark does by itself, hold
many millions of rows, and a task that groups or sorts them needs memory for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task groups at most, about.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, most: int | None = None) -> int:
    """How many tasks give each about ``most`` of the rows at most. Counting a
    Parquet table only reads its footers."""
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallel, -(-rows.count() // (most or ROWS_PER_TASK)))


def dealt_by(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` shuffled by ``columns`` into as many tasks as they need."""
    return rows.repartition(tasks_for(rows), *columns)
