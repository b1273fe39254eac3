"""Exact parsing of the feeds' number fields and exact rounded means.

Feed numbers are text. They are validated with a pattern and converted digit
by digit, so no floating point or intermediate decimal rounding is involved:
a price such as ``44.4999999999999999999`` still rounds to 44.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.schema import TINYINT_MAX, TINYINT_MIN

_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Integer digits without leading zeros (at least one digit kept).
_INT_DIGITS = r"^-?0*([0-9]+)"
_FIRST_FRACTION_DIGIT = r"\.([0-9])"


def _magnitude(text: Column) -> Column:
    digits = F.regexp_extract(text, _INT_DIGITS, 1)
    # More than three significant digits is out of the one-byte range anyway.
    return F.when(F.length(digits) <= 3, digits.try_cast("int"))


def _in_tinyint(value: Column) -> Column:
    return F.when(value.between(TINYINT_MIN, TINYINT_MAX), value.cast("tinyint"))


def parse_age(raw: Column) -> Column:
    """Whole years: optional '-' and ASCII digits after trimming blanks, in
    -128..127; null when the text is not such a number."""
    text = F.trim(raw)
    magnitude = _magnitude(text)
    value = F.when(text.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(text.rlike(_WHOLE), _in_tinyint(value))


def parse_price(raw: Column) -> Column:
    """Whole-number price from decimal text, rounded half away from zero.

    Accepts an optional '-', digits and an optional fraction after trimming
    blanks; the result must lie in -128..127, otherwise null.
    """
    text = F.trim(raw)
    first_fraction = F.regexp_extract(text, _FIRST_FRACTION_DIGIT, 1)
    round_up = F.when(first_fraction.isin("5", "6", "7", "8", "9"), 1).otherwise(0)
    magnitude = _magnitude(text) + round_up
    value = F.when(text.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(text.rlike(_DECIMAL), _in_tinyint(value))


def rounded_mean(total: Column, count: Column, precision: int = 7) -> Column:
    """total / count as DECIMAL(precision, 4), rounded half up (away from zero).

    The quotient is formed in 18-digit decimal arithmetic from exact integer
    sums, then rounded once to four places; null when count is 0. The default
    precision fits means of one-byte values such as ages.
    """
    quotient = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.when(count > 0, quotient.cast(f"decimal({precision},4)"))
