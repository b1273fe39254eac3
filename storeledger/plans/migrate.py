"""Moving an installation of the original database into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans.catalog import register_database
from storeledger.schema import TABLE_ORDER, TABLE_SCHEMAS
from storeledger.sources.sql_dump import read_dump


def migrate_from_dump(spark: SparkSession, dump_path: str, root: str, database: str) -> DataFrame:
    """Write the rows of a SQL dump as the five typed tables under ``root`` and
    register them, with the ``order_details`` view, as ``database``.

    Returns ``table_name, row_id, fields`` for each row: its key and its other columns
    in the schema's order as text. What can't be read goes to ``unreadable`` under
    ``root`` as ``table_name, source``.
    """
    # Rows are kept once, as fields or as source, and unsorted: those of a table stand together in a dump.
    read_dump(spark, dump_path).select(
        "table_name", "readable", F.when(F.col("readable"), F.col("fields")).alias("fields"),
        F.when(~F.col("readable"), F.col("source")).alias("source")).write.option("compression", "zstd").parquet(f"{root}/dump")
    rows = spark.read.parquet(f"{root}/dump")
    rows.where("not readable").select("table_name", "source").write.parquet(f"{root}/unreadable")
    rows = rows.where("readable").drop("source", "readable")
    for table in TABLE_ORDER:
        columns = [F.get("fields", F.lit(i)).cast(c.dataType).alias(c.name) for i, c in enumerate(TABLE_SCHEMAS[table])]
        rows.where(F.col("table_name") == table).select(columns).write.parquet(f"{root}/{table}")
    register_database(spark, root, database)
    return rows.select("table_name", F.get("fields", F.lit(0)).cast("long").alias("row_id"), F.slice("fields", F.lit(2), F.size("fields") - 1).alias("fields"))
