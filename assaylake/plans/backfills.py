"""Backfills that run the incremental jobs over a data directory's history, period by period.

Each backfill uses a temporary lake and replays or interrupts one of its runs to simulate a
scheduler retry. This previews what a job will write before it is run against a real lake.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import FEEDS, LOGS, SALES, Feed
from assaylake.feeds.clients import read_clients, read_client_changes
from assaylake.feeds.feed import batch_date
from assaylake.functions.figures import money_sum
from assaylake.operators.joins import union_all
from assaylake.plans import gold
from assaylake.plans.deliveries import FileLanding
from assaylake.plans.gate import QualityGate
from assaylake.plans.incremental import DailyTotals
from assaylake.plans.lake import Lake
from assaylake.plans.publishing import GoldSnapshot, VersionedGoldStore
from assaylake.plans.queries import build_gold_input_lake, with_batch_date
from assaylake.plans.silver import quarantine_rejects
from assaylake.plans.upserts import ClientDimension, SalesLedger
from assaylake.session import run_concurrently
from assaylake.sources.tables import read_table

# Default cutoff dates between runs.
APRIL = date(2026, 4, 1)
JUNE = date(2026, 6, 1)
MID_JUNE = date(2026, 6, 15)


def split_by_time(
    rows: DataFrame, column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split `rows` into consecutive periods, with each cutoff (inclusive) starting a new one."""
    periods = []
    for cutoff in cutoffs:
        periods.append(rows.filter(F.col(column) < cutoff))
        rows = rows.filter(F.col(column) >= cutoff)
    return [*periods, rows]


def land_new_files(spark: SparkSession, data_dir: str, cut: date = APRIL) -> DataFrame:
    """Ingest the branch files received before `cut`, then all files, and return the manifest."""
    files_df = read_table(spark, data_dir, "sales_files")
    landing = FileLanding(Lake.temporary(spark))
    landing.land(files_df.filter(F.col("received_at") < cut))
    landing.land(files_df)
    manifest_df = landing.manifest.read_or_empty()
    return manifest_df.select("file_id", "run", "n_bytes", "status", "duplicate_of")


def upsert_sales(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (APRIL, JUNE)
) -> DataFrame:
    """Upsert the sales period by period, replay the second-to-last run, and return the ledger."""
    runs = list(
        enumerate(
            split_by_time(SALES.read_valid(spark, data_dir), "received_at", cutoffs)
        )
    )
    ledger = SalesLedger(Lake.temporary(spark))
    for run_number, sales in [*runs, runs[-2]]:
        ledger.merge(sales, run_id=str(run_number))
    return ledger.read()


def upsert_clients(spark: SparkSession, data_dir: str, cut: date = APRIL) -> DataFrame:
    """Upsert the changes before `cut`, the rest, then the early ones again; return the clients."""
    early_df, late_df = split_by_time(
        read_client_changes(spark, data_dir), "edited_at", [cut]
    )
    dimension = ClientDimension(Lake.temporary(spark))
    dimension.load(read_clients(spark, data_dir))
    for changes_df in (early_df, late_df, early_df):
        dimension.merge(changes_df)
    return dimension.read()


def gold_incremental(spark: SparkSession, data_dir: str, cut: date = JUNE) -> DataFrame:
    """Load sales received before `cut`, then the rest twice; return daily totals and changes."""
    early_df, late_df = split_by_time(
        SALES.read_valid(spark, data_dir), "received_at", [cut]
    )
    totals = DailyTotals(Lake.temporary(spark), "daily_totals")
    for run_number, sales in ((1, early_df), (2, late_df), (2, late_df)):
        totals.add(gold.daily_sales(sales), run_number)
    change_type = (
        F.when(F.col("last_run") == 1, "kept")
        .when(F.col("first_run") == 2, "added")
        .otherwise("restated")
    )
    return totals.read().select(
        "day", "revenue", "n_sales", change_type.alias("change")
    )


def write_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales quarantine over four runs and return a summary of each batch.

    The runs write all batches except the latest, then the latest twice, then the earliest again
    with no rejects.
    """
    raw_df = SALES.read(spark, data_dir)
    lake = Lake.temporary(spark)
    quarantine = lake.quarantine(SALES)
    earliest_date, latest_date = raw_df.agg(
        F.min(batch_date()), F.max(batch_date())
    ).first()
    if latest_date is not None:
        earlier_df, latest_df = split_by_time(raw_df, "received_at", [latest_date])
        for df in (earlier_df, latest_df, latest_df):
            quarantine_rejects(lake, SALES, df)
        quarantine_rejects(lake, SALES, raw_df.limit(0), batch_id=str(earliest_date))
    return (
        with_batch_date(quarantine.read_or_empty())
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def release_held_batch(
    spark: SparkSession, data_dir: str, cut: date = MID_JUNE
) -> DataFrame:
    """Run each feed through the quality gate and return row counts per batch.

    Each feed is loaded in two parts, split at `cut`, and its earliest held batch is released twice.
    """
    lake = Lake.temporary(spark)

    def gate_and_release(feed: Feed) -> DataFrame:
        gate = QualityGate(lake, feed)
        for period_df in split_by_time(
            feed.read(spark, data_dir), "received_at", [cut]
        ):
            gate.admit(period_df)
        held_batches_df = gate.verdicts.read_or_empty().filter(
            F.col("verdict") == "hold"
        )
        if earliest_date := held_batches_df.agg(F.min("batch_date")).first()[0]:
            gate.release(earliest_date)
            gate.release(earliest_date)
        return gate.report()

    reports = run_concurrently(
        spark, [partial(gate_and_release, feed) for feed in FEEDS]
    )
    sales = QualityGate(lake, SALES).silver.read_or_empty()
    batch_revenue_df = sales.groupBy("batch_date").agg(
        money_sum("total").alias("revenue")
    )
    revenue = F.when(F.col("feed") == SALES.name, F.coalesce("revenue", F.lit(0)))
    return (
        union_all(reports)
        .join(batch_revenue_df, "batch_date", "left")
        .select(
            *("feed", "batch_date", "verdict"),
            F.col("n_published").alias("n_silver"),
            *("n_quarantined", "n_held"),
            revenue.alias("revenue"),
        )
    )


def publish_gold_snapshot(
    spark: SparkSession, data_dir: str, cut: date = MID_JUNE
) -> DataFrame:
    """Summarize what readers see while a second gold version is partly staged, and once published.

    The first version is built from the rows received before `cut`, the second from all rows.
    """
    lake = build_gold_input_lake(spark, data_dir)
    sales = lake.silver(SALES).read()
    logs = lake.silver(LOGS).read()
    clients = lake.silver_clients().read()
    is_early = F.col("received_at") < cut
    store = VersionedGoldStore(lake)
    store.publish(
        gold.build_gold_tables(sales.filter(is_early), clients, logs.filter(is_early))
    )

    tables = gold.build_gold_tables(sales, clients, logs)
    store.stage(dict(islice(tables.items(), 2)))
    interrupted_df = _summarize_snapshot(store.read(), "interrupted")
    store.publish(tables)
    return interrupted_df.unionByName(_summarize_snapshot(store.read(), "finished"))


def _summarize_snapshot(snapshot: GoldSnapshot, stage: str) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("dataset"),
            F.lit(snapshot.version).alias("version"),
            F.count("*").alias("n_rows"),
            money_sum("revenue" if "revenue" in df.columns else "n_logs").alias(
                "amount"
            ),
        )
        for name, df in snapshot.tables.items()
    )
