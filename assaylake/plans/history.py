"""SCD Type 2 client history, preserving past states that overwriting the snapshot would lose."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds.clients import CLIENT_ATTRIBUTES, is_delete
from assaylake.functions.times import floor_time
from assaylake.operators.ranking import last_per_key
from assaylake.operators.windows import BucketedWindow
from assaylake.plans.lake import Lake
from assaylake.scratch import materialize
from assaylake.sources.parquet import ParquetTable

HISTORY_SCHEMA = (
    "client_id bigint, version int, name string, country string, segment string, "
    "valid_from timestamp, valid_to timestamp"
)


def build_client_history(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a client existed with the same attributes.

    `valid_from` is null for the snapshot version and `valid_to` is null for the current version.
    Edits are sorted in hourly buckets to spread a frequently edited client across tasks.
    """
    attributes = F.struct(*CLIENT_ATTRIBUTES)
    edited_states = last_per_key(edits, ["client_id", "edited_at"], ["edit_id"]).select(
        "client_id",
        F.col("edited_at").alias("valid_from"),
        F.when(~is_delete(), attributes).alias("state"),
    )
    initial_states = clients.select("client_id", attributes.alias("state"))
    states = edited_states.unionByName(initial_states, allowMissingColumns=True)

    state = F.col("state")
    valid_from = F.col("valid_from")
    hour_bucket = floor_time(valid_from, timedelta(hours=1))
    window = BucketedWindow(["client_id"], ["valid_from"], slice_by=hour_bucket)
    changes = window.add(states, lag={"before": state}).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    periods = window.add(
        materialize(changes.drop("before")),
        lead={"valid_to": valid_from},
        running_sum={"version": state.isNotNull().cast("bigint")},
    )
    return periods.filter(state.isNotNull()).select(
        "client_id", F.col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )


def store_client_history(
    lake: Lake, clients: DataFrame, edits: DataFrame
) -> ParquetTable:
    """Overwrite the lake's client history table and return it."""
    table = lake.table("silver", "client_history", HISTORY_SCHEMA)
    table.replace(build_client_history(clients, edits))
    return table
