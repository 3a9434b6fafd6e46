"""A merge-on-read table whose upsert cost scales with the changes rather than the table size."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize
from assaylake.sources import filesystem
from assaylake.sources.parquet import ParquetTable

# From MIN_RUNS onward, compact once the deltas are larger than the base, which keeps the
# amortized cost per changed row constant. At MAX_RUNS, compact regardless of size.
MIN_RUNS, MAX_RUNS = 8, 1000


@dataclass(frozen=True)
class KeyedTable:
    """Stores `table` as a compacted base plus one Parquet delta partition per subsequent run.

    `resolve` reduces its input to the current rows for each `key`. It must be insensitive to row
    order and duplicates, so that retried, late or interrupted runs are safe.
    """

    table: ParquetTable
    key: str
    resolve: Callable[[DataFrame], DataFrame]

    def merge(self, changes: DataFrame, resolved: bool = False) -> None:
        """Write one run's changes as a delta. Existing rows are only accessed if compaction is due.

        If `resolved` is true, the changes are written without applying `resolve`.
        """
        spark = self.table.spark
        slot = self._slot(self._generation())
        run_id = max(map(int, slot.stored_partitions()), default=0) + 1
        changes = self.table.conform(changes)
        slot.replace_partition(run_id, changes if resolved else self.resolve(changes))
        base_bytes, total_bytes = (
            filesystem.size(spark, slot.path + suffix) for suffix in ("/run=0", "")
        )
        if run_id >= MAX_RUNS or (run_id >= MIN_RUNS and total_bytes > 2 * base_bytes):
            self.compact()

    def read(
        self, keys: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows. Only keys that changed since the last compaction are resolved.

        `keys` is a predicate on the key column only, and `among` is a DataFrame of keys to
        include. Both filters are applied before `resolve`.
        """
        slot = self._slot(self._generation())
        stored = (
            slot.read_or_empty() if keys is None else slot.read_or_empty().filter(keys)
        )
        if among is not None:
            stored = materialize(stored.join(among, self.key, "left_semi"))
        base, deltas = (
            stored.filter(predicate).drop("run") for predicate in ("run = 0", "run > 0")
        )
        if "0" not in slot.stored_partitions():
            return self.resolve(deltas)
        changed_keys = deltas.select(self.key).distinct()
        affected = lookup_join(base, changed_keys, [self.key], "left_semi")
        unaffected = lookup_join(base, changed_keys, [self.key], "left_anti")
        return self.resolve(affected.unionByName(deltas)).unionByName(unaffected)

    def stored_rows(self) -> DataFrame:
        """Return all physically stored rows, including superseded ones."""
        slot0_df, slot1_df = (
            self._slot(generation).read_or_empty() for generation in (0, 1)
        )
        return slot0_df.unionByName(slot1_df).drop("run")

    def compact(self) -> None:
        """Merge all deltas into the base and purge superseded values from storage."""
        self.load(self.read().orderBy(F.col(self.key)))

    def load(self, rows: DataFrame) -> None:
        """Replace the table with resolved `rows`. Readers switch over once the write completes."""
        generation = self._generation()
        old_slot = self._slot(generation)
        new_slot = self._slot(generation + 1)
        new_slot.clear()
        new_slot.replace_partition(0, rows)
        filesystem.make_folder(
            self.table.spark, f"{self._generations}/{generation + 1}"
        )
        old_slot.clear()

    @property
    def _generations(self) -> str:
        return f"{self.table.path}/_generations"

    def _generation(self) -> int:
        return max(
            map(int, filesystem.list_child_names(self.table.spark, self._generations)),
            default=0,
        )

    def _slot(self, generation: int) -> ParquetTable:
        path = f"{self.table.path}/slot{generation % 2}"
        schema = f"{self.table.schema}, run int"
        return replace(self.table, path=path, schema=schema, partition_by="run")
