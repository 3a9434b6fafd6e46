"""Streaming jobs for the sales feed. Late sales are always accepted, so no job uses a watermark."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assaylake.feeds import SALES
from assaylake.feeds.sales import with_total
from assaylake.operators.joins import lookup_join, union_all
from assaylake.plans.incremental import DailyTotals
from assaylake.plans.lake import Lake
from assaylake.reports.duplicates import SALE_DEDUP_KEYS, keep_first_occurrences
from assaylake.reports.revenue import daily_revenue_by_country
from assaylake.session import cached, run_concurrently
from assaylake.sources.parquet import ParquetTable
from assaylake.streaming.inbox import LandingZone
from assaylake.streaming.job import StreamJob


class SalesCleaning(StreamJob):
    """Validates each incoming sale and routes it to the silver or quarantine table."""

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        self.silver = self.batch_table("silver", "live_sales", SALES.silver_schema)
        self.quarantine = self.batch_table(
            "quarantine", "live_sales", SALES.quarantine_schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "sales_cleaning": self.inbox.raw(SALES).writeStream.foreachBatch(self.store)
        }

    def store(self, raw_df: DataFrame, batch_id: int) -> None:
        """Write the valid and rejected rows of one micro-batch.

        Each write scans the source files separately, since the data is many times larger if cached.
        """
        validated_df = SALES.both_sides(raw_df)

        def write_partition(struct_col: str, table: ParquetTable) -> None:
            table.replace_partition(
                batch_id,
                validated_df.dropna(subset=struct_col).select(f"{struct_col}.*"),
            )

        sinks = {"valid": self.silver, "rejected": self.quarantine}
        run_concurrently(
            raw_df.sparkSession,
            [partial(write_partition, *sink) for sink in sinks.items()],
        )

    def read(self) -> DataFrame:
        """Return each line's zone, with either its sale date and total or its failed rules."""
        valid_df = self.silver.read_or_empty().select(
            "line_id", F.lit("silver").alias("zone"), "sale_date", "total"
        )
        rejected_df = self.quarantine.read_or_empty().select(
            "line_id", F.lit("quarantine").alias("zone"), "failed_rules"
        )
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)


class SalesDeduplication(StreamJob):
    """Deduplicates sales, regardless of how late a duplicate arrives.

    Streaming state would have to retain every sale indefinitely. The output table already does,
    so each micro-batch is checked against it instead. Duplicates share a sale date and the table
    is partitioned by day, so only the batch's partitions are read, and sales with no existing
    partition skip the check. Sales without a transaction id are never treated as duplicates, and
    are stored in a separate table partitioned by micro-batch.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = SALES.silver_schema
        self.table = lake.table(
            "silver", "distinct_sales", f"{schema}, day string", "day"
        )
        self.unidentified = self.batch_table(
            "silver", "distinct_sales_without_id", schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        sales = SALES.valid(self.inbox.raw(SALES))
        return {"sales_deduplication": sales.writeStream.foreachBatch(self.store)}

    def store(self, sales: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's sales that are not already stored, so replays are idempotent."""
        dedup_keys = list(SALE_DEDUP_KEYS)
        has_id = F.col("transaction_id").isNotNull()
        day = F.col("sale_date").cast("string")
        partition_exists = day.isin(sorted(self.table.stored_partitions())).eqNullSafe(
            True
        )
        with cached(sales.drop("total")) as batch_df:
            # Spark pushes the filter below the aggregation, so each branch groups only its own rows.
            deduped_df = keep_first_occurrences(batch_df).drop("n_copies")
            in_new_partition = has_id & ~partition_exists
            with cached(deduped_df.filter(~in_new_partition)) as remaining_df:
                self.unidentified.replace_partition(
                    batch_id, with_total(remaining_df.filter(~has_id))
                )
                candidates = remaining_df.filter(has_id & partition_exists)
                partitions = self.table.partitions_of(candidates.withColumn("day", day))
                existing_df = self.table.read_partitions(partitions)
                # Filter existing rows to the batch's keys first to avoid shuffling the history.
                matched_df = lookup_join(
                    existing_df, candidates.select(*dedup_keys), dedup_keys, "left_semi"
                )
                unmatched_df = candidates.join(matched_df, dedup_keys, "left_anti")
                new_sales = deduped_df.filter(in_new_partition).unionByName(
                    unmatched_df
                )
                self.table.append(with_total(new_sales).withColumn("day", day))

    def read(self) -> DataFrame:
        tables = (self.table, self.unidentified)
        return union_all(
            table.read_or_empty().select(*SALES.value_types) for table in tables
        )


class CountryRevenue(StreamJob):
    """Maintains daily revenue per country by joining sales to the lake's silver clients table.

    The join runs inside the micro-batch, where sales can be pre-aggregated per client. A
    stream-static join would be skewed, sending all of the busiest client's rows to one task.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        self.totals = DailyTotals(lake, "daily_revenue_by_country", ["country"])

    def writers(self) -> dict[str, DataStreamWriter]:
        sales = SALES.valid(self.inbox.raw(SALES)).select(
            "client_id", "sale_date", "total"
        )
        return {"country_revenue": sales.writeStream.foreachBatch(self.store)}

    def store(self, sales: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the totals."""
        clients = self.lake.silver_clients().read()
        self.totals.add(daily_revenue_by_country(sales, clients), run=batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            F.col("day").cast("date"), "country", "revenue", "n_sales"
        )
