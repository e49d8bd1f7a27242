"""Numeric parsing for dirty strings. Invalid values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

# ASCII digits with an optional sign, decimal point and exponent. Surrounding spaces are allowed.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"
_NONZERO_DIGIT_PATTERN = r"^[^eE1-9]*+[1-9]"
_OVER_19_DIGITS_PATTERN = r"^[^eE1-9]*+(?:[0-9]\.?){19}[0.]*+[1-9]"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite double: '.75' and '1.5e2' are valid; '12,50', 'nan' and '1d' return null."""
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer without precision loss: '41.0', '0041' and '4.1e1' return 41; '77.5' returns null."""
    decimal_value = _parse_decimal(text)
    return (
        when(text.rlike(_INTEGER_PATTERN), _parse_integer_part(text))
        .when(~text.rlike(_NUMBER_PATTERN) | text.rlike(_OVER_19_DIGITS_PATTERN), None)
        .when(~text.rlike(_NONZERO_DIGIT_PATTERN), 0)
        .when(decimal_value % 1 == 0, decimal_value.try_cast("long"))
    )


def parse_truncated(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null if it overflows a 64-bit integer."""
    return (
        when(text.rlike(_DECIMAL_PATTERN), _parse_integer_part(text))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(F.abs(text.try_cast("double")) < 1, 0)
        .otherwise(_parse_decimal(text).try_cast("long"))
    )


def _parse_integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("long")


def _parse_decimal(text: Column) -> Column:
    # Doubles lose precision for IDs above 2^53. The range check guards the decimal parser against extreme exponents.
    return when(
        F.abs(text.try_cast("double")).between(1.0, 1e19),
        text.try_cast("decimal(38,19)"),
    )
