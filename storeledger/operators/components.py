"""Connected components of a table of links.

Links are rewritten round by round until every node points straight at the
smallest node it can reach: first each node hands its larger neighbours to
its smallest one, then each node hands its smaller neighbours there too. A
round needs only minima per node and plain joins, so a node with very many
links spreads over many tasks, and the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of two
    columns of ids; the component is the smallest node reachable.

    Repeated links and links of a node with itself don't matter; a link with
    a null end is ignored. No links give no rows.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.alias("a"), b.alias("b"))
             .where("a != b").select("u", "v").distinct().checkpoint())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        edges = (up.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(lowest).distinct().checkpoint())
    return edges.union(edges.select("v", "v").distinct()).toDF("node", "component")


def _fingerprint(edges: DataFrame) -> tuple:
    value = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(value), F.sum(F.shiftright(value, 32))).first())
