"""Incremental aggregation of daily revenue from new sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.figures import REVENUE_TYPE, money_sum
from assaylake.plans.lake import Lake


class DailyTotals:
    """A gold table of `revenue` and `n_sales` per `day` and optional string `dimensions`.

    Each row records the first and last run that contributed to it. New runs must be applied in
    ascending order. Replaying a run is idempotent, even after a partial failure.
    Only the affected month partitions are rewritten.
    """

    def __init__(self, lake: Lake, name: str, dimensions: Sequence[str] = ()):
        columns = [
            "day timestamp",
            *(f"{dimension} string" for dimension in dimensions),
            f"revenue {REVENUE_TYPE}, n_sales bigint, first_run bigint, last_run bigint",
            "month date",
        ]
        self.table = lake.table("gold", name, ", ".join(columns), partition_by="month")
        self._keys = ["month", "day", *dimensions]
        self._applied = lake.journal(name)

    def add(self, totals: DataFrame, run: int) -> None:
        """Merge a run's totals (one row per day and dimensions), with no cutoff for late data.

        A skipped run is rejected once a later run is applied, as it would be mistaken for a replay.
        """
        if run in self._applied:
            return
        self.table.finish_rewrite()
        if not self.read().filter(F.col("last_run") > run).isEmpty():
            raise ValueError(f"run {run} was never applied, but a later one was")
        metadata = {
            "first_run": F.lit(run),
            "last_run": F.lit(run),
            "month": F.trunc("day", "month"),
        }
        self.table.merge(totals.withColumns(metadata), self._add_once)
        self._applied.add(run)

    def read(self) -> DataFrame:
        """Return the current totals, with each row's `first_run` and `last_run`."""
        return self.table.read_or_empty().drop("month")

    def _add_once(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn(
            "seen_through", F.col("last_run")
        ).unionByName(changes, allowMissingColumns=True)
        high_watermark = F.max("seen_through").over(Window.partitionBy(*self._keys))
        is_replay = F.col("seen_through").isNull() & (
            F.col("last_run") <= high_watermark
        )
        return (
            combined_df.withColumn("is_repeat", F.coalesce(is_replay, F.lit(False)))
            .filter(~F.col("is_repeat"))
            .groupBy(*self._keys)
            .agg(
                money_sum("revenue").alias("revenue"),
                F.sum("n_sales").alias("n_sales"),
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
            )
        )
