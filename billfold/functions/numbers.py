"""Numeric parsing for string columns.

A valid number has ASCII digits with an optional sign, decimal point and exponent, and a magnitude
below 10^13. Anything else (``1,200``, ``$5``, ``(5)``, ``12d``, ``NaN``) parses to null. Spark's
casts are more permissive, so each one is guarded by a regex.

Nearly all values use plain decimal notation. Each parser tries that fast path first, which is
several times cheaper than validating and extracting a number in arbitrary notation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import column_function
from billfold.functions.text import PADDING

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"
NUMBER_LIMIT = 10**13

_NUMBER = rf"\A{PADDING}[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?{PADDING}\z"
# Extracts a validated number from its surrounding whitespace.
_NUMERAL = r"[-+.\deE]++"
_PLAIN_NUMBER = r"\A-?\d{1,13}+(?:\.\d+)?\z"
_PLAIN_INTEGER = r"\A\d{1,13}+\z"
# Doubles lose precision, so these patterns check the text instead: whether a number is zero, is
# just below the limit, or has at most 13 significant digits (the maximum for a valid integer).
_ZERO = r"\A[^1-9eE]*+(?:[eE]|\z)"
_STARTS_WITH_NINE = r"\A[^1-9]*+9"
_MAX_13_SIGNIFICANT_DIGITS = r"\A[^1-9eE]*+(?:\d\.?){0,13}+[0.]*+(?!\d)"
_MIN_AMOUNT = 1e-5


def _extract_numeric_text(text: Column) -> Column:
    return F.regexp_extract(text, _NUMERAL, 0)


def _is_number(text: Column) -> Column:
    magnitude = F.abs(_extract_numeric_text(text).try_cast("double"))
    rounds_up_to_limit = (magnitude == NUMBER_LIMIT) & text.rlike(_STARTS_WITH_NINE)
    return text.rlike(_NUMBER) & ((magnitude < NUMBER_LIMIT) | rounds_up_to_limit)


@column_function
def parse_number(text: Column) -> Column:
    """Parse a string as a double."""
    fast_path = F.when(text.rlike(_PLAIN_NUMBER), text.cast("double"))
    return fast_path.when(
        _is_number(text), _extract_numeric_text(text).try_cast("double")
    )


@column_function
def parse_whole(text: Column) -> Column:
    """Parse a string as a bigint. ``12.0``, ``012`` and ``1.2e1`` give 12; fractions give null."""
    value = _extract_numeric_text(text).try_cast("double")
    is_integer = (
        text.rlike(_NUMBER) & text.rlike(_MAX_13_SIGNIFICANT_DIGITS) & (value % 1 == 0)
    )
    in_range = text.rlike(_ZERO) | F.abs(value).between(1, NUMBER_LIMIT - 1)
    fast_path = F.when(text.rlike(_PLAIN_INTEGER), text.cast("bigint"))
    return fast_path.when(is_integer & in_range, value.try_cast("bigint"))


@column_function
def parse_money(text: Column) -> Column:
    """Parse a string as a decimal amount, rounded half away from zero to four places."""
    # Treat tiny values as zero: decimal rounding time grows with the exponent, which is unbounded.
    is_negligible = F.abs(_extract_numeric_text(text).try_cast("double")) < _MIN_AMOUNT
    fast_path = F.when(text.rlike(_PLAIN_NUMBER), text.cast(MONEY))
    return fast_path.when(
        _is_number(text),
        F.when(is_negligible, "0").otherwise(_extract_numeric_text(text)).cast(MONEY),
    )
