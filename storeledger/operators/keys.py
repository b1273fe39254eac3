"""Dense keys 1..n in a given order, computed in parallel.

A global ``row_number()`` would move every row into one task. Instead the
rows are range-partitioned on the order columns and sorted within each
partition; a row's key is the number of rows in earlier partitions plus its
position in its own partition. The per-partition counts form a table with
one row per partition, which is the only thing ordered as a whole.

Range bounds come from sampling, so the partitioned rows are checkpointed
before they are counted: the counts and the positions then describe the same
partitioning even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import shared_dir

# monotonically_increasing_id() keeps the partition index above these bits.
_ROW_BITS = 33


def dense_keys(df: DataFrame, order_by: Sequence[str], key: str,
               partitions: int | None = None) -> DataFrame:
    """``df`` with a column ``key`` numbering its rows 1..n in ``order_by`` order.

    Rows equal in ``order_by`` get distinct keys in an unspecified order.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order_by) if partitions
              else df.repartitionByRange(*order_by))
    ranged = (ranged.sortWithinPartitions(*order_by)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    keyed = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_pos") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return keyed.withColumn(key, (F.col("_offset") + position + F.lit(1)).cast("long")).drop(
        "_pos", "_part", "_offset")
