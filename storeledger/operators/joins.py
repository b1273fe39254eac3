"""The search for unknown references among distinct ids, and joins in which some
ids are on a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values whose frequency is followed to find the most frequent ones.
TRACKED_VALUES = 10_000


def unknown_ids(refs: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``refs[column]`` that are not ``known[key]``,
    as a one-column table ``_unknown``.

    Distinct ids are compared first, so a value on a large share of the rows
    (a house card, a popular article) is one row here, and the result is
    usually small enough to be broadcast to the row-level check.
    """
    referenced = (refs.filter(F.col(column).isNotNull())
                  .select(F.col(column).alias("_unknown")).distinct())
    return referenced.join(known.select(F.col(key).alias("_known")),
                           F.col("_unknown") == F.col("_known"), "left_anti")


def frequent_values(rows: DataFrame, column: str, least: int) -> list:
    """Non-null values of ``rows[column]`` on about ``least`` rows or more, by
    Spark's estimate in bounded memory."""
    top = F.expr(f"approx_top_k({column}, {TRACKED_VALUES}, {TRACKED_VALUES})")
    counted = rows.filter(F.col(column).isNotNull()).agg(top.alias("_top")).first()["_top"]
    return [value["item"] for value in counted or [] if value["count"] >= least]


def join_distinct_spread(rows: DataFrame, column: str, known: DataFrame, key: str,
                         tasks: int, spread_by: str, most: int) -> DataFrame:
    """Distinct ``rows`` joined with ``known`` where ``column`` equals ``key``,
    for a ``known`` too large to broadcast.

    Rows meet the known ones in ``tasks`` tasks dealt by value. Values on about
    ``most`` rows or more would overload theirs: these rows are dealt by
    ``spread_by`` and get a broadcast of the few known rows they name.
    """
    frequent = frequent_values(rows, column, most)
    matches = F.col(column) == F.col(key)
    others = (rows.filter(~F.col(column).isin(frequent)).repartition(tasks, column).dropDuplicates()
              .join(known.repartition(tasks, key), matches))
    if not frequent:
        return others
    return others.unionByName(
        rows.filter(F.col(column).isin(frequent)).repartition(tasks, spread_by).dropDuplicates()
        .join(F.broadcast(known.filter(F.col(key).isin(frequent))), matches))
