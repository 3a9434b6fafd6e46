"""A Parquet table with a declared schema and append, overwrite and merge operations."""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.session import cached, run_concurrently
from assaylake.sources import filesystem

# Rewrite state markers: partition rewrite staged, full-table rewrite staged, and rewrite applied.
_READY = "_READY"
_READY_WHOLE = "_READY_WHOLE"
_APPLIED = "_APPLIED"


def validate_partition_value(value: object) -> None:
    """Raise ValueError if `value` cannot be used unescaped in a partition folder name."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", str(value)):
        raise ValueError(
            f"{value!r} names a folder, so it must be letters, digits, . _ or -"
        )


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a folder of Parquet files.

    `schema` is a DDL string that includes the `partition_by` column; rows are projected and cast
    to it on write. Without a schema, rows are written as is. Without a `compression` codec, the
    session default is used.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: str | None = None
    compression: str | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.path) or self._is_marked(_READY_WHOLE)

    def read(self) -> DataFrame:
        """Read the table. Raises if it does not exist."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(
            self._pending.path if self._is_marked(_READY_WHOLE) else self.path
        )

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_values = sorted(self.stored_partitions() & set(map(str, values)))
        folders = [
            f"{self.path}/{self._folder_name(value)}" for value in existing_values
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders) if folders else self.no_rows()

    def stored_partitions(self) -> set[str]:
        """Return the values of the existing partition folders, as strings."""
        prefix = f"{self.partition_by}="
        names = filesystem.list_child_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def as_stored(self) -> "ParquetTable":
        """Return this table with any undeclared partition column on storage added as a string."""
        folder = filesystem.first_glob_match(self.spark, f"{self.path}/*=*")
        if self.partition_by or folder is None:
            return self
        column = folder.partition("=")[0]
        return replace(
            self, schema=f"{self.schema}, {column} string", partition_by=column
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        return self.read() if self.exists() else self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self._types.items()
        ]
        return self.spark.range(1).selectExpr(null_exprs).limit(0)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.finish_rewrite()
        self._overwrite(self._writer(df))

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(self.no_rows())

    def rewrite(
        self,
        df: DataFrame,
        build_writer: Callable[[DataFrame], DataFrameWriter] | None = None,
    ) -> None:
        """Like `replace`, for data derived from this table. `build_writer` sets the file layout.

        The data is first staged next to the table, and reads use the staged copy until the
        overwrite completes. Call `finish_rewrite` before computing `df`.
        """
        self._stage(df, _READY_WHOLE)
        self._overwrite((build_writer or self._writer)(self._pending.read()))
        self._retire(_READY_WHOLE)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.finish_rewrite()
        if self.partition_by is None and self.as_stored() != self:
            raise ValueError(
                f"{self.path} is partitioned, so rows at its top would not be read"
            )
        self._writer(df).parquet(self.path, mode="append")

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition with `df`, even if it is empty. Others are left unchanged."""
        self.finish_rewrite()
        partition_df = df.withColumn(self.partition_by, F.lit(value))
        self._write_partition(value, self.conform(partition_df).drop(self.partition_by))

    def replace_partitions(self, df: DataFrame, covering: Collection = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `covering`.

        Dynamic overwrite alone would leave stale rows in a partition that receives no new data.
        """
        self.finish_rewrite()
        self._swap_in(df, covering)

    def rewrite_partitions(self, df: DataFrame, covering: Collection = ()) -> None:
        """Like `replace_partitions`, for data derived from this table.

        Partitions are swapped one at a time, so a crash mid-swap could lose the only copy of one.
        The new data is first staged next to the table, where `finish_rewrite` can recover it.
        """
        self._stage(df, _READY)
        self.finish_rewrite(covering)

    def finish_rewrite(self, covering: Collection = ()) -> None:
        """Commit any pending staged rewrite. Called at the start of every write."""
        marker = filesystem.first_glob_match(
            self.spark, f"{self._pending.path}/{_READY}*"
        )
        if marker == _READY_WHOLE:
            self._overwrite(self._writer(self._pending.read()))
            self._retire(marker)
        elif marker and self.partition_by:
            self._swap_in(self._pending.read(), covering)
            self._retire(marker)

    def empty_partitions(self, values: Collection) -> None:
        """Truncate the given partitions."""
        self.finish_rewrite()
        self._write_nothing(values)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in `changes` with `merge_fn(existing, changes)`.

        Other partitions are neither read nor written. `merge_fn` must return at least one row for
        each partition in its input.
        """
        self.finish_rewrite()
        with cached(self.conform(changes)) as incoming:
            changed_partitions = self.partitions_of(incoming)
            existing = self.read_or_empty().filter(
                F.col(self.partition_by).isin(changed_partitions)
            )
            self.rewrite_partitions(merge_fn(existing, incoming))

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`. The result is small: one per folder."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to the declared schema."""
        if self.schema is None:
            return df
        return df.selectExpr(
            [f"CAST(`{name}` AS {dtype})" for name, dtype in self._types.items()]
        )

    def _folder_name(self, value: object) -> str:
        validate_partition_value(value)
        return f"{self.partition_by}={value}"

    @cached_property
    def _pending(self) -> "ParquetTable":
        return ParquetTable(self.spark, f"{self.path}.pending", self.schema)

    @cached_property
    def _types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema) if self.schema else []
        return {field.name: field.dataType.simpleString() for field in fields}

    def _is_marked(self, marker: str) -> bool:
        return filesystem.exists(self.spark, f"{self._pending.path}/{marker}")

    def _stage(self, df: DataFrame, marker: str) -> None:
        self._pending.replace(df)
        filesystem.make_folder(self.spark, f"{self._pending.path}/{marker}")

    def _retire(self, marker: str) -> None:
        staging_path = self._pending.path
        filesystem.rename(
            self.spark, f"{staging_path}/{marker}", f"{staging_path}/{_APPLIED}"
        )
        self.spark.range(0).write.parquet(staging_path, mode="overwrite")

    def _overwrite(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self.conform(df)
        if self.partition_by is None:
            return self._compressing(df)
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        rebalanced = df.hint("rebalance", self.partition_by)
        return self._compressing(rebalanced).partitionBy(self.partition_by)

    def _compressing(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _swap_in(self, df: DataFrame, covering: Collection) -> None:
        folders = (
            filesystem.list_child_names(self.spark, self.path) if covering else set()
        )
        stale_partitions = {
            str(value) for value in covering if self._folder_name(value) in folders
        }
        if stale_partitions:
            stale_partitions -= {str(value) for value in self.partitions_of(df)}
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")
        self._write_nothing(stale_partitions)

    def _write_nothing(self, values: Collection) -> None:
        if values:
            empty_df = self.no_rows().drop(self.partition_by)
            writes = [
                partial(self._write_partition, value, empty_df) for value in values
            ]
            run_concurrently(self.spark, writes)

    def _write_partition(self, value: object, df: DataFrame) -> None:
        self._compressing(df).parquet(
            f"{self.path}/{self._folder_name(value)}", mode="overwrite"
        )
