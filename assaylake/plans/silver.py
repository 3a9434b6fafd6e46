"""The cleaning stage: route every raw row to either silver or quarantine, never both."""

from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import FEEDS, Feed
from assaylake.feeds.clients import conform_clients
from assaylake.feeds.feed import batch_date
from assaylake.operators.joins import count_rows
from assaylake.plans.bronze import read_raw
from assaylake.plans.lake import Lake
from assaylake.session import run_concurrently


def refresh_silver(
    lake: Lake,
    batch_id: str,
    feeds: Sequence[Feed] = FEEDS,
    sales_files: DataFrame | None = None,
) -> None:
    """Clean the lake's bronze tables as a single batch."""
    raw_by_feed = {feed: read_raw(lake, feed, sales_files) for feed in feeds}
    clean_all(lake, raw_by_feed, lake.bronze_clients().read(), batch_id)


def clean_all(
    lake: Lake,
    raw_by_feed: Mapping[Feed, DataFrame],
    clients: DataFrame,
    batch_id: str | None = None,
) -> None:
    """Clean the raw rows of each feed and promote the clients to silver."""
    tasks = [
        partial(clean_feed, lake, feed, raw_df, batch_id)
        for feed, raw_df in raw_by_feed.items()
    ]
    run_concurrently(lake.spark, [*tasks, partial(promote_clients, lake, clients)])


def clean_feed(
    lake: Lake, feed: Feed, raw_df: DataFrame, batch_id: str | None = None
) -> None:
    """Overwrite a feed's silver table with the valid rows of `raw_df` and quarantine the rest.

    The two writes scan `raw_df` separately; at scale that is cheaper than caching it.
    """

    def store_rejects() -> None:
        batch_ids = quarantine_rejects(lake, feed, raw_df, batch_id)
        lake.current_batches(feed).replace(batch_ids_to_df(lake.spark, batch_ids))

    run_concurrently(
        lake.spark, [partial(store_valid, lake, feed, raw_df), store_rejects]
    )


def store_valid(lake: Lake, feed: Feed, raw_df: DataFrame) -> None:
    """Overwrite a feed's silver table with the valid rows of `raw_df`."""
    lake.silver(feed).replace(feed.valid(raw_df, keep=["source_file"]))


def batch_ids_to_df(spark: SparkSession, batch_ids: Sequence[object]) -> DataFrame:
    """Convert batch ids (directory names, so without slashes) to `Lake.current_batches` rows."""
    id_array = F.array_remove(F.split(F.lit("/".join(map(str, batch_ids))), "/"), "")
    return spark.range(1, numPartitions=1).select(F.explode(id_array).alias("batch_id"))


def quarantine_rejects(
    lake: Lake, feed: Feed, raw_df: DataFrame, batch_id: str | None = None
) -> list[str]:
    """Quarantine the rejected rows of `raw_df` and return the ids of all input batches.

    Without `batch_id`, each `received_at` date is a batch. Input batches are overwritten, or
    cleared if they have no rejects, and all others are left untouched, so a rerun leaves no
    duplicate or stale rows.
    """
    quarantine = lake.quarantine(feed)
    if batch_id is not None:
        quarantine.replace_partition(batch_id, feed.rejected(raw_df))
        return [batch_id]
    # Collect the batch dates as observed metrics during the write to avoid an extra scan.
    days_agg = F.collect_set(batch_date()).cast("array<string>").alias("days")
    observations = Observation(), Observation()
    rejects = feed.rejected(raw_df.observe(observations[0], days_agg)).observe(
        observations[1], days_agg
    )
    existing_partitions = quarantine.stored_partitions()
    quarantine.replace_partitions(rejects.withColumn("batch_id", batch_date()))
    try:
        input_days, written_days = (
            observation.get["days"] for observation in observations
        )
    except Py4JJavaError:
        # Spark loses the observed metrics when a plan produces no rows to write.
        input_days, written_days = (
            df.agg(days_agg).first().days for df in (raw_df, feed.rejected(raw_df))
        )
    quarantine.empty_partitions(
        existing_partitions.intersection(input_days).difference(written_days)
    )
    return sorted(input_days)


def promote_clients(lake: Lake, snapshot: DataFrame) -> None:
    """Overwrite the silver clients table with a snapshot."""
    lake.silver_clients().replace(conform_clients(snapshot))


def silver_counts(lake: Lake) -> DataFrame:
    """Return `name` and `n_rows` for the four silver tables. A missing table counts as empty."""
    tables = {feed.name: lake.silver(feed) for feed in FEEDS} | {
        "clients": lake.silver_clients()
    }
    return count_rows({name: table.read_or_empty() for name, table in tables.items()})


def cleaning_counts(lake: Lake) -> DataFrame:
    """Return the `n_valid` and `n_quarantined` row counts of each feed's current batches."""
    valid_counts = silver_counts(lake).toDF("feed", "n_valid")
    reject_counts = count_rows(
        {feed.name: lake.current_rejects(feed) for feed in FEEDS}
    )
    return valid_counts.join(
        reject_counts.toDF("feed", "n_quarantined"), "feed", "left"
    ).fillna(0)
