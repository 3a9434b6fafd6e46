"""Avoid repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns used by downstream filters, evaluating each once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a parsed
    value would be parsed again for every rule. Using a generator blocks that predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
