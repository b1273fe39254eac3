"""Number parsing and text keys on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeledger.functions.numbers import parse_age, parse_price, rounded_mean
from storeledger.functions.text import char_length, name_key

PRICES = [
    ("65.70", 66), ("44.50", 45), ("-44.50", -45), ("44.499", 44), ("127.49", 127),
    ("12", 12), ("7.5", 8), (" 12 ", 12), ("99.995", 100), ("-128.4", -128),
    ("-0.4", 0), ("-0.5", -1), ("0000000000000000000000000012.5", 13),
    ("44.4999999999999999999999999999", 44), ("127.50", None), ("128.00", None),
    ("-128.5", None), ("-129.00", None), ("12,50", None), ("abc", None), ("", None),
    ("SEK 20", None), ("n/a", None), ("1.", None), (".5", None), ("+3", None), (None, None),
]
AGES = [
    ("034", 34), ("-4", -4), ("127", 127), ("-128", -128), (" 12", 12), ("0100", 100),
    ("0000000000000000000000100", 100), ("0", 0), ("128", None), ("-129", None),
    ("4o", None), ("n/a", None), ("", None), ("thirty", None), ("1.0", None), (None, None),
]


@pytest.mark.parametrize("text, expected", PRICES)
def test_parse_price(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_price(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", AGES)
def test_parse_age(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_age(F.col("t"))).first()[0] == expected


def test_rounded_mean_rounds_half_up_once(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 32), (0, 0), (-1, 32)], "t long, n long")
    got = [str(r[0]) for r in df.select(rounded_mean(F.col("t"), F.col("n"))).collect()]
    # 1/32 = 0.03125 rounds to 0.0313, its negative away from zero.
    assert got == ["0.3333", "0.6667", "0.0313", "None", "-0.0313"]


def test_name_key_and_length(spark):
    # Made-up names: trailing blanks ignored, leading blanks kept, sharp s expands.
    df = spark.createDataFrame([("apple  ",), (" apple",), ("straße",)], "n string")
    assert [r[0] for r in df.select(name_key(F.col("n"))).collect()] == [
        "APPLE", " APPLE", "STRASSE"]
    assert [r[0] for r in df.select(char_length(F.col("n"))).collect()] == [5, 6, 6]
