"""The number parsers agree with a plain Python reading of the same rules on
many generated texts, checked in one Spark job."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeledger.functions.numbers import parse_age, parse_price

texts = st.lists(st.text(alphabet="0123456789-. ,a\n", max_size=12), min_size=200, max_size=200)


def python_price(text: str | None) -> int | None:
    if text is None:
        return None
    stripped = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", stripped):
        return None
    value = int(Decimal(stripped).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -128 <= value <= 127 else None


def python_age(text: str | None) -> int | None:
    if text is None:
        return None
    stripped = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", stripped):
        return None
    value = int(stripped)
    return value if -128 <= value <= 127 else None


@settings(max_examples=5, deadline=None)
@given(texts)
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", parse_price(F.col("t")).alias("p"), parse_age(F.col("t")).alias("a"))
    for row in got.collect():
        assert row.p == python_price(row.t), row.t
        assert row.a == python_age(row.t), row.t
