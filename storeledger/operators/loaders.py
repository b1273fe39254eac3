"""Feed loaders: raw text records to typed, keyed dimension tables.

Each feed has one rule per field. A field breaks its rule when it is missing
(null), longer than its column allows (characters counted after removing
trailing blanks), or, for number columns, not a valid number in range. A
record is accepted when no field breaks a rule; its ``rec_no`` becomes the
table key and text fields are kept exactly as given. Rejected records are
set aside with the names of the rules they broke.

All functions expect feed records with exact copies already removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.numbers import parse_age, parse_price
from storeledger.functions.text import char_length
from storeledger.schema import (
    MAX_ARTICLE_NAME,
    MAX_CUSTOMER_NAME,
    MAX_GENDER,
    MAX_STORE_ADDRESS,
    MAX_STORE_NAME,
)


@dataclass(frozen=True)
class FieldRule:
    """What one feed field must satisfy."""

    column: str
    max_length: int | None = None
    parse: Callable[[Column], Column] | None = None

    def holds(self) -> Column:
        field = F.col(self.column)
        ok = field.isNotNull()
        if self.max_length is not None:
            ok = ok & (char_length(field) <= F.lit(self.max_length))
        if self.parse is not None:
            ok = ok & self.parse(field).isNotNull()
        return ok


FEED_RULES: dict[str, tuple[FieldRule, ...]] = {
    "shop_records": (
        FieldRule("name", MAX_STORE_NAME),
        FieldRule("street_address", MAX_STORE_ADDRESS),
    ),
    "shopper_records": (
        FieldRule("first_name", MAX_CUSTOMER_NAME),
        FieldRule("last_name", MAX_CUSTOMER_NAME),
        FieldRule("gender", MAX_GENDER),
        FieldRule("age", parse=parse_age),
    ),
    "article_records": (
        FieldRule("name", MAX_ARTICLE_NAME),
        FieldRule("price", parse=parse_price),
    ),
}


# Column that feed records read from files carry: false for a record with
# more fields than its feed has.
FIELDS_OK = "fields_ok"


def record_accepted(feed: str, records: DataFrame | None = None) -> Column:
    """True when every field of a ``feed`` record keeps its rule (and, for
    records read from a feed file, the record has no extra fields)."""
    ok = F.lit(True)
    if records is not None and FIELDS_OK in records.columns:
        ok = F.col(FIELDS_OK)
    for rule in FEED_RULES[feed]:
        ok = ok & rule.holds()
    return ok


def domain_violations(records: DataFrame, feed: str) -> DataFrame:
    """One row per record and broken field:
    ``table_name, rec_no, column_name, raw_value``."""
    checks = F.array(*[
        F.struct(F.lit(rule.column).alias("column_name"),
                 F.col(rule.column).alias("raw_value"),
                 rule.holds().alias("ok"))
        for rule in FEED_RULES[feed]
    ])
    # Stated first, so that few records are expanded into their fields.
    broken = ~reduce(Column.__and__, [F.coalesce(rule.holds(), F.lit(True)) for rule in FEED_RULES[feed]])
    return (records.filter(broken).select("rec_no", F.inline(checks))
            .filter(~F.col("ok"))
            .select(F.lit(feed).alias("table_name"), "rec_no", "column_name", "raw_value"))


def rejected_records(records: DataFrame, feed: str) -> DataFrame:
    """Records a loader refuses: ``table_name, row_id, reasons, record``.

    ``reasons`` lists ``domain:<column>`` for each broken field, sorted;
    ``record`` is the raw record as JSON.
    """
    checks = [F.when(~rule.holds(), F.lit(f"domain:{rule.column}"))
              for rule in FEED_RULES[feed]]
    if FIELDS_OK in records.columns:
        checks.append(F.when(~F.col(FIELDS_OK), F.lit("record:too_many_fields")))
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return (records.filter(~record_accepted(feed, records))
            .select(F.lit(feed).alias("table_name"),
                    F.col("rec_no").alias("row_id"),
                    reasons.alias("reasons"),
                    F.to_json(F.struct(*records.columns)).alias("record")))


def load_stores(shop_records: DataFrame) -> DataFrame:
    """Accepted store records as ``storeid, name, address``."""
    return (shop_records.filter(record_accepted("shop_records", shop_records))
            .select(F.col("rec_no").alias("storeid"), "name",
                    F.col("street_address").alias("address")))


def load_customers(shopper_records: DataFrame) -> DataFrame:
    """Accepted customer records as ``customerid, firstname, lastname, gender, age``."""
    return (shopper_records.filter(record_accepted("shopper_records", shopper_records))
            .select(F.col("rec_no").alias("customerid"),
                    F.col("first_name").alias("firstname"),
                    F.col("last_name").alias("lastname"),
                    "gender",
                    parse_age(F.col("age")).alias("age")))


def load_articles(article_records: DataFrame) -> DataFrame:
    """Accepted article records as ``articleid, name, price`` (whole SEK)."""
    return (article_records.filter(record_accepted("article_records", article_records))
            .select(F.col("rec_no").alias("articleid"), "name",
                    parse_price(F.col("price")).alias("price")))
