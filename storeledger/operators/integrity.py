"""Integrity checks over the raw tables, each returning its violations.

Parquet tables accept no key or reference constraints, so each rule of the
database schema is a job that lists the rows breaking it. Clean data gives
empty results. Key and reference checks take the tables as they are: a key admits
each value once, and copies are removed from the few broken references only. The
others take tables without exact copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.loaders import domain_violations
from storeledger.operators.task_sizes import dealt_by, tasks_for
from storeledger.schema import FEEDS, SOURCE_KEYS

# Columns a fact row must have, by table.
REQUIRED_COLUMNS = {
    "purchases": ("orderid", "store", "customer"),
    "purchase_lines": ("lineid", "orderid", "article", "amount"),
}
# (child table, reference column, parent table); parents are keyed by rec_no
# or orderid.
REFERENCES = (
    ("purchases", "store", "shop_records"),
    ("purchases", "customer", "shopper_records"),
    ("purchase_lines", "orderid", "purchases"),
    ("purchase_lines", "article", "article_records"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, row_id`` for each required fact column that
    is null; ``tables`` maps fact table names to distinct rows."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        checks = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing"))
            for c in columns
        ])
        some = reduce(Column.__or__, [F.col(c).isNull() for c in columns])
        frames.append(
            tables[table].filter(some)
            .select(F.col(SOURCE_KEYS[table]).alias("row_id"), F.inline(checks))
            .filter("missing")
            .select(F.lit(table).alias("table_name"), "column_name", "row_id"))
    return _union(frames)


def check_primary_key(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_value, row_count`` for key values on two or more rows,
    copies included; null keys are not reported."""
    # Nearly all keys are unique, so counting them before the shuffle saves nothing.
    frames = [
        dealt_by(df.select(F.col(SOURCE_KEYS[name]).alias("key_value")), "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, df in raw_tables.items()
    ]
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``child_table, fk_column, row_id, missing_id`` for each non-null
    reference no parent row has; ``tables`` holds all five source tables. Copies
    of a row count once. Any parent row counts, accepted or not.

    Stores and articles are few, so Spark broadcasts them and their frequent ids
    don't meet in one task. Lines and orders are both shuffled by order.
    """
    frames = []
    for child, column, parent in REFERENCES:
        refs, known = tables[child], tables[parent].select(F.col(SOURCE_KEYS[parent]).alias("_known"))
        if parent == "purchases":
            tasks = tasks_for(refs)
            refs, known = refs.repartition(tasks, column), known.repartition(tasks, "_known")
        frames.append(
            refs.filter(F.col(column).isNotNull())
            .join(known, F.col(column) == F.col("_known"), "left_anti").dropDuplicates()
            .select(F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"),
                    F.col(SOURCE_KEYS[child]).alias("row_id"),
                    F.col(column).alias("missing_id")))
    return _union(frames)


def check_domains(feeds: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rec_no, column_name, raw_value`` for each feed field that
    is missing, too long or not a valid number; ``feeds`` holds distinct
    records."""
    return _union([domain_violations(feeds[name], name) for name in FEEDS])


def integrity_report(not_null: DataFrame, primary_key: DataFrame,
                     foreign_keys: DataFrame, domains: DataFrame) -> DataFrame:
    """``table_name, rule, column_name, violations`` counted from the four
    checks, one row per kind of violation that occurs."""
    key_column = F.create_map(*[x for name, key in SOURCE_KEYS.items()
                                for x in (F.lit(name), F.lit(key))])
    labelled = _union([
        not_null.select("table_name", F.lit("not_null").alias("rule"), "column_name"),
        primary_key.select("table_name", F.lit("primary_key").alias("rule"),
                           key_column[F.col("table_name")].alias("column_name")),
        foreign_keys.select(F.col("child_table").alias("table_name"),
                            F.lit("foreign_key").alias("rule"),
                            F.col("fk_column").alias("column_name")),
        domains.select("table_name", F.lit("domain").alias("rule"), "column_name"),
    ])
    return labelled.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"))
