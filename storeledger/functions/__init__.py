"""Column expressions shared by the jobs: text keys, number parsing, draws."""

from storeledger.functions.draws import uniform_index
from storeledger.functions.numbers import parse_age, parse_price, rounded_mean
from storeledger.functions.text import (
    accent_insensitive_key,
    char_length,
    legacy_collation_key,
    name_key,
)

__all__ = [
    "accent_insensitive_key",
    "char_length",
    "legacy_collation_key",
    "name_key",
    "parse_age",
    "parse_price",
    "rounded_mean",
    "uniform_index",
]
