"""Deterministic defect injection, for verifying that data quality rules catch bad rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DefectSpec:
    """A defect that overwrites `column` with `value` in `percent` percent of the rows."""

    column: str
    value: object
    percent: int


def inject_defects(df: DataFrame, key: str, specs: Sequence[DefectSpec]) -> DataFrame:
    """Apply at most one defect to each row and record the overwritten column in `defect`.

    Rows are bucketed by their integer `key` modulo 100, and the specs are assigned consecutive
    bucket ranges starting at 0. This is deterministic, so reruns and task retries are reproducible.
    """
    if (
        any(spec.percent < 0 for spec in specs)
        or sum(spec.percent for spec in specs) > 100
    ):
        raise ValueError("the bands must cover between 0 and 100 percent of the rows")
    bucket = F.pmod(F.col(key), F.lit(100))
    columns = {"defect": F.lit(None).cast("string")}
    start = 0
    for spec in specs:
        in_range = (bucket >= start) & (bucket < start + spec.percent)
        bad_value = F.lit(spec.value).cast(df.schema[spec.column].dataType)
        current_value = columns.get(spec.column, F.col(spec.column))
        columns[spec.column] = F.when(in_range, bad_value).otherwise(current_value)
        columns["defect"] = F.when(in_range, spec.column).otherwise(columns["defect"])
        start += spec.percent
    return df.withColumns(columns)
