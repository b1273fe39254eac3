"""The rows of a SQL text dump of the original database.

A dump holds rows in lines like ``INSERT INTO `Stores` VALUES (1,'a','b'),(2,'c',NULL);``.
A line feed within a text is written as a backslash and ``n``, so Spark can split the
file at any line and each line is read by itself. All other statements are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.schema import TABLE_SCHEMAS

#: Tables of a dump, and the stored tables that take their rows.
DUMPED_TABLES = {"Stores": "stores", "Customers": "customers", "Articles": "articles", "Orders": "orders", "OrdersArticles": "order_lines"}

_TEXT = r"'(?:[^'\\]++|\\.)*+'"
_ROW = rf"\((?:[^'()]++|{_TEXT})*+\)"
_ROWS_IN_TURN = rf"(?s)\G({_ROW})(?:,(?=\()|;?\s*$)"  # stops at the first place that isn't a row
_FIELD = rf"(?s){_TEXT}|[^',]++"


def _unquoted(field: Column) -> Column:
    """A field's value as text: null for NULL, a quoted text without its marks."""
    text = F.substring(field, F.lit(2), F.length(field) - 2)
    parts = F.regexp_extract_all(text, F.lit(r"(?s)[^\\]++|\\."), F.lit(0))
    plain = F.array_join(F.transform(parts, lambda p: F.when(p == r"\n", "\n").when(p == r"\r", "\r")
                                     .when(p.startswith("\\"), F.substring(p, 2, 1)).otherwise(p)), "")
    return (F.when(field.startswith("'"), F.when(F.contains(text, F.lit("\\")), plain).otherwise(text))
            .when(F.upper(field) != "NULL", field))


def _readable(table: str) -> Column:
    """Whether ``fields`` are as many as the columns of a table and fit their types."""
    schema = TABLE_SCHEMAS[table]
    ok = (F.size("fields") == len(schema)) & F.get("fields", F.lit(0)).isNotNull()
    for place, column in enumerate(schema):
        value = F.get("fields", F.lit(place))
        ok &= value.isNull() | value.try_cast(column.dataType).isNotNull()
    return ok


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """``table_name, fields, source, readable`` for each dumped row.

    ``fields`` are its columns in the schema's order as text, ``source`` its text in
    the dump. What can't be read has ``readable`` false: a row of an unknown table or
    with wrong fields, or the rest of a line from the first place that isn't a row.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value").startswith("INSERT INTO "))
    head = r"(?s)^INSERT INTO `([^`]*)` VALUES\s*"
    named = F.create_map(*(F.lit(x) for pair in DUMPED_TABLES.items() for x in pair))
    dumped = F.regexp_extract("value", head, 1)
    values = lines.select(F.coalesce(named[dumped], dumped).alias("table_name"), F.regexp_replace("value", head, "").alias("rows"))
    found = F.regexp_extract_all("rows", F.lit(_ROWS_IN_TURN), F.lit(1))
    rest = F.regexp_replace("rows", _ROWS_IN_TURN, "")
    each = values.select("table_name", F.explode(F.concat(found, F.when(rest != "", F.array(rest)).otherwise(F.array()))).alias("source"))
    inside = F.substring("source", F.lit(2), F.length("source") - 2)
    marks = F.regexp_extract_all(inside, F.lit(_FIELD), F.lit(0))
    split = each.withColumn("_marks", marks).withColumn("fields", F.transform("_marks", _unquoted))
    fits = F.lit(False)
    for table in TABLE_SCHEMAS:
        fits |= (F.col("table_name") == table) & _readable(table)
    whole = F.concat(F.lit("("), F.array_join("_marks", ","), F.lit(")")) == F.col("source")
    return split.select("table_name", "fields", "source", F.coalesce(whole & fits, F.lit(False)).alias("readable"))
