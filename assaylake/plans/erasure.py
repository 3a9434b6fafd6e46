"""Hard-delete clients and their sales from the lake, as if they had never been ingested."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.clients import is_delete
from assaylake.feeds.sales import CSV_COLUMNS
from assaylake.functions.parsing import parse_integer
from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import last_per_key
from assaylake.plans.daily import DailyLoad
from assaylake.plans.gate import QualityGate
from assaylake.plans.gold import refresh_gold
from assaylake.plans.lake import Lake
from assaylake.plans.upserts import ClientDimension
from assaylake.scratch import materialize
from assaylake.session import run_concurrently
from assaylake.sources import filesystem
from assaylake.sources.csv_records import read_records
from assaylake.sources.keyed import KeyedTable
from assaylake.sources.parquet import ParquetTable

# Takes a DataFrame and a join type; returns the rows to delete (left_semi) or retain (left_anti).
ClientFilter = Callable[[DataFrame, str], DataFrame]


def deleted_clients(edits: DataFrame) -> DataFrame:
    """Return the `client_id`s whose latest edit in the source database is a delete."""
    latest_edits = last_per_key(edits, ["client_id"], ["edited_at", "edit_id"])
    return latest_edits.filter(is_delete()).select("client_id")


def erase_clients(lake: Lake, clients: DataFrame) -> None:
    """Delete each `client_id` from bronze, silver, quarantine and held batches, and rebuild gold.

    Tables and batches with no matching rows are not rewritten, and an interrupted erasure can be
    completed by rerunning it. The daily load, the sales ledger and the client dimension are also
    covered: a transaction is deleted if its latest correction references an erased client, and the
    dimension retains its tombstones. The tables of the streaming jobs are not covered.
    """
    if not filesystem.exists(lake.spark, lake.root):
        raise FileNotFoundError(f"there is no lake at {lake.root}")
    daily_load = DailyLoad(lake)
    has_daily_runs = daily_load.finish_last_run() > 0
    ids_to_erase = materialize(
        clients.select(_client_id_column(clients).alias("_client")).distinct()
    )

    def filter_by_client(df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.withColumn("_client", _client_id_column(df))
        return lookup_join(keyed_df, ids_to_erase, ["_client"], how).drop("_client")

    def filter_bronze_sales(df: DataFrame, how: str) -> DataFrame:
        """Filter by client, parsing the id from the raw CSV line for sales ingested from files."""
        if "line" not in df.columns:
            return filter_by_client(df, how)
        join_keys = ["source_file", "line_id"]
        matches = materialize(
            filter_by_client(read_records(df, CSV_COLUMNS), "left_semi").select(
                *join_keys
            )
        )
        return lookup_join(df, matches, join_keys, how).select(*df.columns)

    def filter_preserving_tombstones(df: DataFrame, how: str) -> DataFrame:
        active_df = filter_by_client(df.filter(~F.col("deleted")), how)
        return (
            active_df.unionByName(df.filter("deleted"))
            if how == "left_anti"
            else active_df
        )

    table_filters = {
        lake.table("bronze", SALES.name): filter_bronze_sales,
        lake.bronze_clients(): filter_by_client,
        lake.silver(SALES).as_stored(): filter_by_client,
        lake.silver_clients(): filter_by_client,
        lake.quarantine(SALES): filter_by_client,
        QualityGate(lake, SALES).held: filter_by_client,
        daily_load.bronze: filter_bronze_sales,
        daily_load.ledger.unidentified: filter_by_client,
    }
    erasure_tasks = [
        *(partial(_erase_from_table, *pair) for pair in table_filters.items()),
        partial(_erase_from_keyed_table, daily_load.ledger.table, filter_by_client),
        partial(
            _erase_from_keyed_table,
            ClientDimension(lake).table,
            filter_preserving_tombstones,
        ),
    ]
    run_concurrently(lake.spark, erasure_tasks)
    if has_daily_runs:
        daily_load.rebuild_gold()
    elif lake.silver(SALES).exists():
        refresh_gold(lake, with_logs=False)


def _client_id_column(df: DataFrame) -> Column:
    """Return `client_id`, or else the source database's `id`, parsing strings as integers."""
    name = "client_id" if "client_id" in df.columns else "id"
    return parse_integer(F.col(name)) if (name, "string") in df.dtypes else F.col(name)


def _erase_from_table(table: ParquetTable, client_filter: ClientFilter) -> None:
    table.finish_rewrite()
    if not table.exists():
        return
    rows_to_delete = client_filter(table.read(), "left_semi")
    if table.partition_by is None:
        if not rows_to_delete.isEmpty():
            table.rewrite(client_filter(table.read(), "left_anti"))
    elif partitions := table.partitions_of(rows_to_delete):
        table.rewrite_partitions(
            client_filter(table.read_partitions(partitions), "left_anti"), partitions
        )


def _erase_from_keyed_table(table: KeyedTable, client_filter: ClientFilter) -> None:
    if not client_filter(table.stored_rows(), "left_semi").isEmpty():
        table.load(client_filter(table.read(), "left_anti").orderBy(table.key))
