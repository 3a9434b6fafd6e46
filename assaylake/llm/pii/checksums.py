"""Checksum validation for card and bank account numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of a string pass the Luhn check."""

    def weight_digit(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod97(value: Column) -> Column:
    """Return whether the uppercase letters and digits of a string pass the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_letter = remainder * 100 + code - ord("A") + 10
        return (
            F.when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                with_letter
            )
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )
