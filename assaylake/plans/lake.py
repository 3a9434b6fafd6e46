"""The lake layout: table definitions, storage paths and schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaylake.feeds import Feed
from assaylake.feeds.clients import CLIENT_SCHEMA
from assaylake.functions.figures import REVENUE_TYPE
from assaylake.scratch import create_scratch_folder
from assaylake.session import use_utc
from assaylake.sources.files import LINES_SCHEMA
from assaylake.sources.filesystem import StepJournal
from assaylake.sources.parquet import ParquetTable

GOLD_SCHEMAS = {
    "revenue_by_product": f"product string, revenue {REVENUE_TYPE}",
    "revenue_by_country": f"country string, revenue {REVENUE_TYPE}",
    "daily_sales": f"day timestamp, revenue {REVENUE_TYPE}, n_sales bigint",
    "log_level_counts": "level string, n_logs bigint",
}


@dataclass(frozen=True)
class Lake:
    """Parquet tables under `<root>/<zone>/<name>`. Each table supports one writer at a time."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def table(
        self,
        zone: str,
        name: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ) -> ParquetTable:
        """Return a table by zone and name, for jobs that manage their own tables."""
        return ParquetTable(
            self.spark, f"{self.root}/{zone}/{name}", schema, partition_by
        )

    def journal(self, name: str) -> StepJournal:
        """Return the journal that records a job's completed steps."""
        return StepJournal(self.spark, f"{self.root}/control/{name}_journal")

    def bronze(self, feed: Feed) -> ParquetTable:
        """Return the table of a feed's raw source lines and their arrival timestamps."""
        return self.table("bronze", feed.name, f"{LINES_SCHEMA}, received_at timestamp")

    def bronze_clients(self) -> ParquetTable:
        """Return the client snapshot table, which keeps the source database's schema."""
        return self.table("bronze", "clients")

    def silver(self, feed: Feed) -> ParquetTable:
        """Return the table of a feed's valid, typed rows and their source files."""
        return self.table(
            "silver", feed.name, f"{feed.silver_schema}, source_file string"
        )

    def silver_clients(self) -> ParquetTable:
        """Return the table of all clients, with the lake's column names."""
        return self.table("silver", "clients", CLIENT_SCHEMA)

    def quarantine(self, feed: Feed) -> ParquetTable:
        """Return the table of a feed's rejected rows across all batches."""
        schema = f"{feed.quarantine_schema}, batch_id string"
        return self.table("quarantine", feed.name, schema, partition_by="batch_id")

    def current_batches(self, feed: Feed) -> ParquetTable:
        """Return the table of batch ids that the feed's silver table was last built from."""
        return self.table("control", f"current_{feed.name}_batches", "batch_id string")

    def current_rejects(self, feed: Feed) -> DataFrame:
        """Return the rejected rows of the batches now in silver; empty if silver was never built.

        The quarantine retains batches that are no longer in silver. Counting them all would lower
        the health rate with every refresh.
        """
        batches = self.current_batches(feed).read_or_empty()
        return (
            self.quarantine(feed).read_or_empty().join(batches, "batch_id", "left_semi")
        )

    def gold(self, name: str) -> ParquetTable:
        """Return one of the aggregate tables in `GOLD_SCHEMAS`."""
        return self.table("gold", name, GOLD_SCHEMAS[name])
