"""Named data quality rules, and helpers to split a DataFrame into valid and rejected rows."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.parsing import parse_timestamp


@dataclass(frozen=True, eq=False)
class Rule:
    """A named, deterministic row-level condition. A null result counts as a failure."""

    name: str
    condition: Column

    @property
    def passed(self) -> Column:
        """The rule's result as a non-null boolean."""
        return self.condition.eqNullSafe(True)


def not_null(name: str, value: Column) -> Rule:
    """Require `value` to be non-null."""
    return Rule(name, value.isNotNull())


def positive(name: str, number: Column) -> Rule:
    """Require `number` to be greater than zero."""
    return Rule(name, number > 0)


def non_empty(name: str, text: Column) -> Rule:
    """Require `text` to be non-empty. Whitespace-only strings pass."""
    return Rule(name, text != "")


def in_set(name: str, value: Column, allowed: Iterable) -> Rule:
    """Require `value` to exactly match one of `allowed`."""
    return Rule(name, value.isin(list(allowed)))


def valid_timestamp(name: str, text: Column) -> Rule:
    """Require `text` to parse as a valid timestamp."""
    return not_null(name, parse_timestamp(text))


def field_count(name: str, fields: Column, expected_count: int) -> Rule:
    """Require a split line to have exactly `expected_count` fields, including empty ones."""
    return Rule(name, F.size(fields) == expected_count)


def all_passed(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row passes every rule."""
    return reduce(operator.and_, (rule.passed for rule in rules), F.lit(True))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order."""
    return F.concat_ws(",", *(F.when(~rule.passed, rule.name) for rule in rules))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows. Each row appears in exactly one output."""
    # Filters already drop null results, and the raw conditions allow predicate pushdown.
    is_valid = reduce(operator.and_, (rule.condition for rule in rules), F.lit(True))
    return df.filter(is_valid), df.filter(~all_passed(rules))


def tag_rejects(
    rejected_df: DataFrame, rules: Sequence[Rule], reason: str
) -> DataFrame:
    """Add `quarantine_reason` and `failed_rules` to rejected rows."""
    return rejected_df.withColumns(
        {"quarantine_reason": F.lit(reason), "failed_rules": failed_rules(rules)}
    )
