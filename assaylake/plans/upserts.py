"""Silver tables maintained by incremental upserts instead of full rebuilds.

Each row stores its ordering columns, and the latest row per key is the current one. Runs can
therefore be repeated or applied out of order without restoring stale values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.clients import CLIENT_ATTRIBUTES, CLIENT_SCHEMA, is_delete
from assaylake.feeds.feed import ARRIVAL_ORDER, batch_date, with_metadata_columns
from assaylake.feeds.sales import with_total
from assaylake.operators.grouping import KeyProfile, split_repeated
from assaylake.operators.joins import fits_broadcast
from assaylake.operators.ranking import last_per_key
from assaylake.plans.lake import Lake
from assaylake.scratch import materialize
from assaylake.session import cached, run_concurrently
from assaylake.sources.keyed import KeyedTable

LEDGER_SCHEMA = (
    "transaction_id bigint, sale_date date, client_id bigint, product string, "
    "price decimal(18,2), quantity int, line_id bigint, received_at timestamp, "
    "source_file string, first_batch date"
)
_MISSING_ARRIVAL_ERROR = "every sale needs a received_at and a line_id"


@dataclass(frozen=True)
class LedgerChangeSet:
    """Ledger rows for a run's ids `before` and `after` the merge, plus its sales `without_id`."""

    before: DataFrame
    after: DataFrame
    without_id: DataFrame


class SalesLedger:
    """Stores the latest valid sale per transaction id, by arrival order."""

    def __init__(self, lake: Lake):
        base_table = lake.table("silver", "sales_ledger", LEDGER_SCHEMA)
        self.table = KeyedTable(base_table, "transaction_id", _latest_sales)
        self.unidentified = lake.table(
            "silver",
            "sales_without_id",
            f"{SALES.silver_schema}, run_id string",
            "run_id",
        )

    def merge(
        self, sales: DataFrame, run_id: str, change_set: LedgerChangeSet | None = None
    ) -> None:
        """Upsert one run's valid sales. Sales without an id are stored separately under `run_id`.

        Sales missing `received_at` or `line_id` raise ValueError, because an older version could
        otherwise override a correction. `change_set` is an optional precomputed `revise(sales)`.
        """

        def write_sales(entries: DataFrame, without_id: DataFrame) -> None:
            run_concurrently(
                sales.sparkSession,
                [
                    lambda: self.table.merge(entries, resolved=change_set is not None),
                    lambda: self.unidentified.replace_partition(run_id, without_id),
                ],
            )

        if change_set is not None:
            write_sales(change_set.after, change_set.without_id)
            return
        with cached(sales):
            if not sales.filter(_is_missing_arrival_metadata()).isEmpty():
                raise ValueError(_MISSING_ARRIVAL_ERROR)
            write_sales(
                self._entries(sales).filter(_has_transaction_id()),
                sales.filter(~_has_transaction_id()),
            )

    def revise(self, sales: DataFrame) -> LedgerChangeSet:
        """Compute this run's change set for reuse by both `movements` and `merge`.

        Scans `sales` only once and does not modify the ledger.
        """
        key = F.col("transaction_id")
        observation = Observation()
        id_range = F.min(key).alias("lowest"), F.max(key).alias("highest")
        n_missing_metadata = F.count_if(_is_missing_arrival_metadata()).alias(
            "n_unstamped"
        )
        entries = materialize(
            self._entries(sales).observe(observation, *id_range, n_missing_metadata)
        )
        metrics = observation.get
        if metrics["n_unstamped"]:
            raise ValueError(_MISSING_ARRIVAL_ERROR)
        # Ids increase over time, so a range filter lets the scan skip most of the stored files.
        in_id_range = key.between(metrics["lowest"], metrics["highest"])
        before = materialize(
            self.table.read(in_id_range, among=entries.filter(_has_transaction_id()))
        )
        duplicate_rows, unique_rows, profile = split_repeated(
            before.unionByName(entries), "transaction_id"
        )
        candidates = materialize(duplicate_rows)
        latest = materialize(
            _latest_by_arrival(candidates.filter(_has_transaction_id()), profile)
        )
        return LedgerChangeSet(
            before,
            latest.unionByName(unique_rows),
            with_total(candidates.filter(~_has_transaction_id())),
        )

    def movements(
        self, sales: DataFrame, change_set: LedgerChangeSet | None = None
    ) -> DataFrame:
        """Return the deltas of merging `sales`: `sign` is 1 for additions and -1 for retractions.

        `change_set` is an optional precomputed `revise(sales)`.
        """
        change_set = change_set or self.revise(sales)
        additions = with_total(change_set.after).unionByName(change_set.without_id)
        retractions = with_total(change_set.before).select(
            *SALES.value_types, F.lit(-1).alias("sign")
        )
        return retractions.union(additions.select(*SALES.value_types, F.lit(1)))

    def read(self) -> DataFrame:
        """Return one sale per id, with its `line_id` and the `first_batch` the id appeared in."""
        return with_total(self.table.read()).select(
            *SALES.value_types, "line_id", "first_batch"
        )

    def _entries(self, sales: DataFrame) -> DataFrame:
        return self.table.table.conform(
            with_metadata_columns(sales).withColumn("first_batch", batch_date())
        )


class ClientDimension:
    """The current clients, maintained from the source database's change records (CDC).

    A deleted client is kept as a tombstone, so that an older change cannot restore it.
    """

    def __init__(self, lake: Lake):
        schema = (
            f"{CLIENT_SCHEMA}, edited_at timestamp, edit_id bigint, deleted boolean"
        )
        base_table = lake.table("silver", "client_register", schema)
        self.table = KeyedTable(base_table, "client_id", _latest_clients)

    def load(self, clients: DataFrame) -> None:
        """Reinitialize the table from a snapshot that predates all changes."""
        initial_metadata = {
            "edited_at": F.lit(None),
            "edit_id": F.lit(None),
            "deleted": F.lit(False),
        }
        self.table.load(clients.withColumns(initial_metadata))

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes."""
        attributes = {
            name: F.when(~is_delete(), F.col(name)) for name in CLIENT_ATTRIBUTES
        }
        self.table.merge(changes.withColumns({**attributes, "deleted": is_delete()}))

    def read(self) -> DataFrame:
        """Return the non-deleted clients, each with the id of its latest change, if any."""
        active = self.table.read().filter(~F.col("deleted"))
        return active.select(
            "client_id", *CLIENT_ATTRIBUTES, active.edit_id.alias("last_edit_id")
        )


def _has_transaction_id() -> Column:
    return F.col("transaction_id").isNotNull()


def _is_missing_arrival_metadata() -> Column:
    return F.col("received_at").isNull() | F.col("line_id").isNull()


def _latest_sales(rows: DataFrame) -> DataFrame:
    """Return the latest sale per id. In large tables, ids that occur once skip the shuffle."""
    if fits_broadcast(rows):
        return _latest_by_arrival(rows)
    duplicate_rows, unique_rows, profile = split_repeated(rows, "transaction_id")
    return _latest_by_arrival(duplicate_rows, profile).unionByName(unique_rows)


def _latest_by_arrival(
    candidates: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    first_batch = {"first_batch": F.min("first_batch")}
    return last_per_key(
        candidates, ["transaction_id"], ARRIVAL_ORDER, first_batch, profile
    )


def _latest_clients(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["client_id"], ["edited_at", "edit_id"])
