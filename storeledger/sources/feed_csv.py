"""Scan of delimited feed files into all-text rows numbered in feed order.

A feed file is UTF-8, comma separated, with one header line and fields in
double quotes, inner quotes doubled. Fields bind by position; the header's
names are ignored. A quoted empty field is an empty string, and a record that
stops early (a short record) has nulls in the fields it leaves out.

Each row gets ``line_no``, its 1-based position after the header. A feed can
be one file or a folder of part files taken in name order, each with its own
header. Numbering works per input split: each split's rows are counted, the
counts are summed in (file, offset) order, and every row adds its position
within the split. Only the small table of per-split counts is ordered as a
whole, so the scan stays splittable and parallel. The scanned rows are stored
in the session's shared folder first: Spark may split a file differently the
next time it reads it, so counts and rows must come from one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.schema import SOURCE_SCHEMAS
from storeledger.session import new_run_dir

# A null marker that cannot occur in a feed, so that empty fields stay "".
_NO_NULL_TEXT = "\u0000"
# Column in which the reader keeps the text of a malformed record.
_MALFORMED = "_malformed"


def read_feed_csv(spark: SparkSession, path: str, fields: Sequence[str],
                  flag_long_records: bool = False) -> DataFrame:
    """Rows ``line_no, *fields`` of the feed at ``path``, all fields as text.

    With ``flag_long_records``, a boolean ``fields_ok`` column is added; it is
    false for a record with more fields than ``fields`` (or otherwise
    malformed while its last field is present). Short records stay ok here:
    their missing fields are nulls.
    """
    columns = list(fields) + ([_MALFORMED] if flag_long_records else [])
    schema = T.StructType([T.StructField(f, T.StringType()) for f in columns])
    scanned = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _MALFORMED)
        .csv(path)
    )
    # The sequence id must be taken directly on the scan: it numbers rows in
    # read order within each task, and each split is read contiguously.
    rows = scanned.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    stored = f"{new_run_dir(spark, 'feed')}/rows"
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    splits = rows.groupBy("_file", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    in_feed_order = Window.orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_rows").over(in_feed_order), F.lit(0)).alias("_before"))
    numbered = rows.join(offsets, ["_file", "_block"])
    line_no = F.col("_before") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    if not flag_long_records:
        return numbered.select(line_no.cast("long").alias("line_no"), *fields)
    fields_ok = F.col(_MALFORMED).isNull() | F.col(fields[-1]).isNull()
    return numbered.select(line_no.cast("long").alias("line_no"), *fields,
                           fields_ok.alias("fields_ok"))


def read_feed_records(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Records of a feed file in the raw table's form: ``rec_no`` is the
    record's position in the feed, the fields bind by position to the feed's
    columns (for example ``name, street_address`` for stores), and
    ``fields_ok`` is false for a record with too many fields, which the
    loaders refuse."""
    fields = [f.name for f in SOURCE_SCHEMAS[feed].fields if f.name != "rec_no"]
    lines = read_feed_csv(spark, path, fields, flag_long_records=True)
    return lines.select(F.col("line_no").alias("rec_no"), *fields, "fields_ok")
