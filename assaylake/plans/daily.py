"""The daily job: incrementally load newly delivered sales files from bronze to gold."""

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.sales import CSV_COLUMNS
from assaylake.functions.figures import REVENUE_TYPE, money_sum
from assaylake.operators.ranking import last_per_key
from assaylake.plans.lake import Lake
from assaylake.plans.silver import batch_ids_to_df, quarantine_rejects
from assaylake.plans.upserts import SalesLedger
from assaylake.scratch import materialize
from assaylake.session import cached, run_concurrently
from assaylake.sources.csv_records import read_records
from assaylake.sources.files import LINES_SCHEMA, read_lines, read_whole_files
from assaylake.sources.keyed import KeyedTable

# The gold tables derived from sales, and the grouping key of each.
GOLD_KEYS = {
    "revenue_by_product": "product string",
    "revenue_by_country": "country string",
    "daily_sales": "day timestamp",
}
_BY_COUNTRY = "revenue_by_country"
_TOTALS_SCHEMA = f"revenue {REVENUE_TYPE}, n_sales bigint"

# Each run passes an explicit path list to the reader, so a larger backlog is split across runs.
FILES_PER_RUN = 10_000


class DailyLoad:
    """Loads a directory of CSV files whose names contain the delivery date as yyyy-MM-dd.

    Valid sales are deduplicated by transaction id, keeping the latest by date, file name and
    position in the file. Each run stores its deltas to the gold rows, and gold is the sum of those
    deltas, so earlier sales are never re-aggregated. Country totals come from a running total per
    client instead, so all sales of a relocated or late-arriving client are attributed to the
    current country in the silver clients table. Files are identified by path.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.ledger = SalesLedger(lake)
        bronze_schema = f"{LINES_SCHEMA}, received_at timestamp, run int"
        bronze_table = lake.table("bronze", "sales_deliveries", bronze_schema, "run")
        # Raw lines rarely repeat, so dictionary encoding doesn't help; rely on the codec instead.
        self.bronze = replace(bronze_table, compression="zstd")
        manifest_schema = "source_file string, run int"
        self.manifest = lake.table(
            "control", "sales_deliveries", manifest_schema, "run"
        )
        self.gold = {
            name: lake.table("gold", name, f"{key}, {_TOTALS_SCHEMA}")
            for name, key in GOLD_KEYS.items()
        }
        self._movements = {
            name: lake.table(
                "state", f"{name}_movements", f"{key}, {_TOTALS_SCHEMA}, run int", "run"
            )
            for name, key in GOLD_KEYS.items()
            if name != _BY_COUNTRY
        }
        client_totals_schema = f"client_id bigint, {_TOTALS_SCHEMA}, as_of int"
        self._changed_clients = lake.table(
            "state", "changed_client_totals", client_totals_schema
        )
        self._client_totals = KeyedTable(
            lake.table("state", "client_totals", client_totals_schema),
            "client_id",
            partial(last_per_key, keys=["client_id"], order=["as_of"]),
        )
        self._steps = lake.journal("sales_deliveries")

    def run(self, source_dir: str) -> None:
        """Resume any interrupted run, then load the files that are not yet in the manifest."""
        run_id = self.finish_last_run()
        while paths := self._new_files(source_dir):
            run_id += 1
            self._land(paths, run_id)
            self._carry_to_gold(run_id)

    def finish_last_run(self) -> int:
        """Complete the last run if it was interrupted and return its id, or 0 if there is none."""
        run_id = self.manifest.read_or_empty().agg(F.max("run")).first()[0] or 0
        if run_id and f"{run_id}-done" not in self._steps:
            self._carry_to_gold(run_id)
        return run_id

    def rebuild_gold(self) -> None:
        """Recompute gold from the full ledger, after the ledger was modified outside a run."""
        run_id = self.finish_last_run()
        sales = self.ledger.read().unionByName(
            self.ledger.unidentified.read_or_empty(), allowMissingColumns=True
        )
        deltas = materialize(_signed_deltas(sales.withColumn("sign", F.lit(1))))
        for name, table in self._movements.items():
            table.replace(
                _sum_by(deltas, _gold_key_column(name)).withColumn("run", F.lit(run_id))
            )
        self._client_totals.load(
            _sum_by(deltas, "client_id").withColumn("as_of", F.lit(run_id))
        )
        self._changed_clients.clear()
        run_concurrently(
            self.lake.spark, [partial(self._restate, name) for name in self.gold]
        )

    def _new_files(self, source_dir: str) -> list[str]:
        files = (
            read_whole_files(self.lake.spark, source_dir)
            .select("file_name")
            .toDF("source_file")
        )
        new_files = files.join(
            self.manifest.read_or_empty(), "source_file", "left_anti"
        )
        return [
            row.source_file
            for row in new_files.orderBy("source_file").take(FILES_PER_RUN)
        ]

    def _land(self, paths: list[str], run_id: int) -> None:
        """Ingest files into bronze. The manifest is written last, so a failed load is retried."""
        spark = self.lake.spark
        path_col = F.col("source_file")
        delivery_date = F.regexp_extract(
            path_col, r"(\d{4}-\d\d-\d\d)[^/]*\z", 1
        ).try_cast("timestamp")
        missing_date_error = F.raise_error(
            F.concat(F.lit("no day in the name of "), path_col)
        )
        lines = read_lines(
            spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        )
        bronze_df = lines.withColumn(
            "received_at", F.coalesce(delivery_date, missing_date_error)
        )
        self.bronze.replace_partition(run_id, bronze_df)
        manifest_df = spark.createDataFrame(
            [(path,) for path in paths], "source_file string"
        )
        self.manifest.replace_partition(run_id, manifest_df.coalesce(1))

    def _carry_to_gold(self, run_id: int) -> None:
        spark = self.lake.spark
        batch_id = f"delivery-{run_id}"
        raw_df = read_records(self.bronze.read_partitions([run_id]), CSV_COLUMNS)
        sales = SALES.valid(raw_df, keep=["source_file"])
        revision = self.ledger.revise(sales)
        quarantine_rejects(self.lake, SALES, raw_df, batch_id)
        self.lake.current_batches(SALES).append(batch_ids_to_df(spark, [batch_id]))
        # Deltas are relative to the pre-merge ledger, so they must not be recomputed after the merge.
        if f"{run_id}-moved" not in self._steps:
            self._store_movements(
                _signed_deltas(self.ledger.movements(sales, revision)), run_id
            )
            self._steps.add(f"{run_id}-moved")
        self._client_totals.merge(self._changed_clients.read())
        gold_writes = (partial(self._restate, name) for name in self.gold)
        run_concurrently(
            spark, [partial(self.ledger.merge, sales, batch_id, revision), *gold_writes]
        )
        self._steps.add(f"{run_id}-done")

    def _store_movements(self, deltas: DataFrame, run_id: int) -> None:
        tables = {
            _gold_key_column(name): table for name, table in self._movements.items()
        }
        with cached(
            _sum_by_grouping_sets(deltas, [*tables, "client_id"])
        ) as aggregates:
            for key, table in tables.items():
                table.replace_partition(run_id, _select_grouping_set(aggregates, key))
            client_deltas = _select_grouping_set(aggregates, "client_id")
            old_totals = (
                self._client_totals.read()
                .join(client_deltas, "client_id", "left_semi")
                .drop("as_of")
            )
            new_totals = _sum_by(client_deltas.unionByName(old_totals), "client_id")
            self._changed_clients.replace(new_totals.withColumn("as_of", F.lit(run_id)))

    def _restate(self, name: str) -> None:
        if name == _BY_COUNTRY:
            subtotals = self._client_totals.read().join(
                self.lake.silver_clients().read(), "client_id"
            )
        else:
            subtotals = self._movements[name].read()
        key = _gold_key_column(name)
        self.gold[name].replace(
            _sum_by(subtotals, key).filter(F.col("n_sales") > 0).orderBy(key)
        )


def _gold_key_column(name: str) -> str:
    return GOLD_KEYS[name].split()[0]


def _signed_deltas(sales: DataFrame) -> DataFrame:
    """Return each sale's revenue and count deltas, negated when its `sign` is -1."""
    return sales.select(
        "product",
        "client_id",
        F.date_trunc("day", "sale_date").alias("day"),
        (F.col("total") * F.col("sign").cast("tinyint")).alias("revenue"),
        F.col("sign").alias("n_sales"),
    )


def _sum_exprs() -> list[Column]:
    return [money_sum("revenue").alias("revenue"), F.sum("n_sales").alias("n_sales")]


def _sum_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*_sum_exprs())


def _sum_by_grouping_sets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `_sum_by` for each key in one pass. Use `_select_grouping_set` to extract one."""
    grouping_flags = ((F.grouping(key) == 0).alias(f"by_{key}") for key in keys)
    return df.groupingSets([[key] for key in keys], *keys).agg(
        *_sum_exprs(), *grouping_flags
    )


def _select_grouping_set(aggregates: DataFrame, key: str) -> DataFrame:
    return aggregates.filter(F.col(f"by_{key}")).select(key, "revenue", "n_sales")
