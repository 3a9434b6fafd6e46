r"""Strict string parsers that return null instead of raising, regardless of ANSI mode.

Spark's casts are too lenient for feed validation: they accept control characters as padding,
non-ASCII digits, a time with no date, and a date with trailing text. Each cast here is guarded
by a regex. In these Java patterns, `\s` and `\d` match ASCII only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A\s*+[+-]?+\d++\s*+\z"
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\s*+\z"
# The cast validates the number's syntax, so this only restricts the allowed characters. The
# exponent is limited to four digits, enough for any amount, because even try_cast raises on
# values like 1e-999999999.
_MONEY = r"\A[\d.+\-\s]*+(?:\z|[eE][+-]?0*\d{1,4}\s*+\z)"

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]?\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]?\d"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_TIME_OF_DAY = (
    rf"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.\d++)?{_ZONE}?)?)?"
)
_DATE = rf"\A\s*+{_YEAR}-\d\d?-\d\d?\s*+\z"
_TIMESTAMP = rf"\A\s*+{_YEAR}(?:-\d\d?(?:-\d\d?(?:[T ]{_TIME_OF_DAY})?)?)?\s*+\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if the value overflows `data_type`."""
    # Fast path: most quantities are a single byte, which cannot be padded, so skip the regex.
    return F.when(
        (F.octet_length(text) == 1) | text.rlike(_INTEGER), text.try_cast(data_type)
    )


def parse_money(text: Column) -> Column:
    """Parse an amount, rounding half up to cents; null if its magnitude is 10^16 or more."""
    return F.when(text.rlike(_MONEY), text.try_cast("decimal(18,2)"))


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-M-d H:m:s` timestamp with optional fractional seconds and zone offset.

    `T` may replace the space, and trailing fields may be omitted.
    """
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse the date part of any text that `parse_timestamp` accepts, ignoring the zone offset."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("date"))


def is_number(text: Column) -> Column:
    """Check whether the text is a number of any size, in decimal or scientific notation."""
    return text.rlike(_NUMBER)


def is_date(text: Column) -> Column:
    """Check whether the text is a valid `yyyy-M-d` date with no time component."""
    return text.rlike(_DATE) & text.try_cast("date").isNotNull()
