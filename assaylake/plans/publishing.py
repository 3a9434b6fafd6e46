"""Versioned gold tables, published atomically so that dashboards never read a partial refresh."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.plans.lake import GOLD_SCHEMAS, Lake
from assaylake.session import run_concurrently
from assaylake.sources.parquet import ParquetTable


class GoldSnapshot(NamedTuple):
    """The four gold tables of one published version."""

    version: int
    tables: dict[str, DataFrame]


class VersionedGoldStore:
    """Writes each version to its own directory and publishes it by appending a commit marker."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.published = lake.table("control", "gold_versions", "version int")

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return self.published.read_or_empty().agg(F.max("version")).first()[0] or 0

    def stage(self, tables: Mapping[str, DataFrame]) -> int:
        """Write tables for the next version without publishing it, and return its number."""
        version = self.latest_version() + 1
        writes = [
            partial(self._table(version, name).replace, tables[name]) for name in tables
        ]
        run_concurrently(self.lake.spark, writes)
        return version

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write all four tables and then switch readers to them.

        Tables staged by an interrupted attempt are overwritten, as their input may have changed.
        Logs are optional, so `log_level_counts` defaults to an empty table.
        """
        tables = {
            "log_level_counts": self.lake.gold("log_level_counts").no_rows(),
            **tables,
        }
        if missing := sorted(GOLD_SCHEMAS.keys() - tables.keys()):
            raise ValueError(
                f"a version needs every gold table; missing: {', '.join(missing)}"
            )
        version = self.stage(tables)
        commit_marker = self.lake.spark.range(
            version, version + 1, numPartitions=1
        ).toDF("version")
        self.published.append(commit_marker)
        return version

    def read(self) -> GoldSnapshot:
        """Return the latest published version. It stays readable while later ones are written."""
        version = self.latest_version()
        if not version:
            raise FileNotFoundError(f"no gold version is published in {self.lake.root}")
        tables = {name: self._table(version, name).read() for name in GOLD_SCHEMAS}
        return GoldSnapshot(version, tables)

    def _table(self, version: int, name: str) -> ParquetTable:
        return self.lake.table("published", f"v{version}/{name}", GOLD_SCHEMAS[name])
