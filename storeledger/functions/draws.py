"""Repeatable uniform draws for generated data.

A draw hashes the seed, a tag naming the drawn column and the row's identity,
so its value does not depend on partitioning or on execution order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_index(seed: int, tag: str, n: Column | int, *identity: Column) -> Column:
    """A value uniform in 1..n, fixed by (seed, tag, identity)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    hashed = F.xxhash64(F.lit(seed), F.lit(tag), *identity)
    return F.pmod(hashed, n_col.cast("long")) + F.lit(1)
