"""Helpers for splitting delimited lines into fields and joining fields into lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the quoted or unquoted field after it. Possessive quantifiers keep a long
# field from overflowing the regex stack.
_CSV_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split on every literal separator. Quotes are not special and empty fields are kept."""
    pattern = separator if separator == "," else re.escape(separator)
    return F.split(line, pattern)


def name_fields(fields: Column, names: Sequence[str]) -> dict[str, Column]:
    """Map `names` to the leading elements of an array; missing elements are null."""
    return {name: F.get(fields, index) for index, name in enumerate(names)}


def join_fields(fields: Sequence[Column], separator: str = ",") -> Column:
    """Join fields into one line. Nulls become empty strings to preserve field positions."""
    string_cols = [F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    return replace_newlines(F.concat_ws(separator, *string_cols))


def replace_newlines(text: Column) -> Column:
    """Replace each CR or LF with a space so that a value cannot split its record across lines."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def split_csv(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote the fields."""
    # A line never contains a newline, so it is safe to use one as a temporary delimiter.
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _CSV_FIELD, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        split_fields(line)
    )
