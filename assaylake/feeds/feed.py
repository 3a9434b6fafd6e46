"""Base class and helpers shared by the three feeds, for both batch and streaming DataFrames."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.operators.rules import (
    Rule,
    all_passed,
    failed_rules,
    split_valid,
    tag_rejects,
)
from assaylake.sources.tables import read_table

# Ingestion metadata columns. Any that a source does not provide are null.
METADATA_COLUMN_TYPES = {
    "line_id": "bigint",
    "received_at": "timestamp",
    "source_file": "string",
}
ARRIVAL_ORDER = ("received_at", "source_file", "line_id")


def batch_date() -> Column:
    """Return a row's batch date, which is the date it was received."""
    return F.to_date("received_at").alias("batch_date")


def with_metadata_columns(df: DataFrame) -> DataFrame:
    """Add any missing metadata columns as typed nulls."""
    missing = {
        name: dtype
        for name, dtype in METADATA_COLUMN_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


class Feed(ABC):
    """A source of raw rows and the validation rules that route them to silver or quarantine."""

    name: str
    raw_table: str
    reason: str
    value_types: dict[str, str]
    text_columns: tuple[str, ...]
    raw_columns: tuple[str, ...] = ("line",)

    @abstractmethod
    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Add the `text_columns` and any columns referenced by `rules` and `values`."""

    @abstractmethod
    def rules(self) -> list[Rule]:
        """Return the validation rules for a parsed row, in the order failures are reported."""

    @abstractmethod
    def values(self) -> dict[str, Column]:
        """Return the typed columns of a valid parsed row, named as in `value_types`."""

    @abstractmethod
    def export(self, df: DataFrame, output_dir: str) -> None:
        """Overwrite `output_dir` with typed rows written in the source's file format."""

    @property
    def raw_schema(self) -> str:
        """The DDL schema that can store any raw row unmodified."""
        return _to_ddl(
            {**METADATA_COLUMN_TYPES, **dict.fromkeys(self.raw_columns, "string")}
        )

    @property
    def silver_schema(self) -> str:
        """The DDL schema of the rows that `valid` returns."""
        return _to_ddl(
            {"line_id": "bigint", "received_at": "timestamp", **self.value_types}
        )

    @property
    def quarantine_schema(self) -> str:
        """The DDL schema of the rows that `rejected` returns."""
        string_cols = [*self.text_columns, "quarantine_reason", "failed_rules"]
        return _to_ddl(
            {**METADATA_COLUMN_TYPES, **dict.fromkeys(string_cols, "string")}
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's raw table from `data_dir`."""
        return read_table(spark, data_dir, self.raw_table)

    def read_valid(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's raw table from `data_dir` and return its valid rows."""
        return self.valid(self.read(spark, data_dir))

    def valid(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the typed rows that pass every rule, plus the raw columns listed in `keep`."""
        valid_df, _ = split_valid(self._prepare(raw_df), self.rules())
        return valid_df.select(*self._silver_columns(), *keep)

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid rows as raw strings, with the quarantine reason and failed rules."""
        rules = self.rules()
        _, invalid_df = split_valid(self._prepare(raw_df), rules)
        return tag_rejects(invalid_df, rules, self.reason).select(
            *self._quarantine_columns()
        )

    def both_sides(self, raw_df: DataFrame) -> DataFrame:
        """Return each row as either a `valid` or a `rejected` struct, with the other null."""
        rules = self.rules()
        is_valid = all_passed(rules)
        return tag_rejects(self._prepare(raw_df), rules, self.reason).select(
            F.when(is_valid, F.struct(*self._silver_columns())).alias("valid"),
            F.when(~is_valid, F.struct(*self._quarantine_columns())).alias("rejected"),
        )

    def judged(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows with `feed`, `is_valid` and `failed_rules`, for validation reports.

        The typed columns are included, but are only meaningful for valid rows.
        """
        rules = self.rules()
        return self._prepare(raw_df).select(
            F.lit(self.name).alias("feed"),
            *self._silver_columns(),
            all_passed(rules).alias("is_valid"),
            failed_rules(rules).alias("failed_rules"),
        )

    def _prepare(self, raw_df: DataFrame) -> DataFrame:
        return self.parse(with_metadata_columns(raw_df))

    def _quarantine_columns(self) -> list[Column | str]:
        string_cols = (
            F.col(name).cast("string").alias(name) for name in self.text_columns
        )
        return [
            *METADATA_COLUMN_TYPES,
            *string_cols,
            "quarantine_reason",
            "failed_rules",
        ]

    def _silver_columns(self) -> list[Column | str]:
        typed_cols = (value.alias(name) for name, value in self.values().items())
        return ["line_id", "received_at", *typed_cols]


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
