"""Ordered window functions for groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.scratch import materialize
from assaylake.session import cached


@dataclass(frozen=True, eq=False)
class BucketedWindow:
    """Equivalent of `Window.partitionBy(*keys).orderBy(*order)` that splits groups into buckets.

    `order` must be ascending and unique within a group, and `slice_by` must be non-decreasing in
    that order (e.g. the date of a timestamp). Each bucket is first aggregated to one summary row.
    A window over the summaries gives each bucket the values that precede and follow it, so a task
    sorts one bucket or one group's summaries, never a whole group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    def add(
        self,
        df: DataFrame,
        *,
        lag: Mapping[str, Column] | None = None,
        lead: Mapping[str, Column] | None = None,
        running_sum: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the previous value, next value or inclusive running sum of each named column.

        `df` is scanned twice, so it should be materialized or cheap to compute.
        """
        lag, lead, running_sum = lag or {}, lead or {}, running_sum or {}
        value_columns = {**lag, **lead, **running_sum}
        bucketed_df = df.withColumns(
            {**value_columns, "_slice": self.slice_by, "_side": F.lit(0)}
        )

        def build_window_columns(
            window: WindowSpec, frame_end: int
        ) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                **{name: F.lag(name).over(window) for name in lag},
                **{name: F.lead(name).over(window) for name in lead},
                **{name: F.sum(name).over(frame) for name in running_sum},
            }

        sort_key = F.struct(*self.order)
        summaries_df = bucketed_df.groupBy(*self.keys, "_slice").agg(
            *(F.max_by(name, sort_key).alias(name) for name in lag),
            *(F.min_by(name, sort_key).alias(name) for name in lead),
            *(F.sum(name).alias(name) for name in running_sum),
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        # Carry values from other buckets in boundary rows that sort before or after the bucket.
        sides = ([-1] if lag or running_sum else []) + ([1] if lead else [])
        boundary_df = (
            summaries_df.withColumns(build_window_columns(summary_window, frame_end=-1))
            .dropna(how="all", subset=list(value_columns))
            .withColumn("_side", F.explode(F.lit(sides)))
        )
        bucket_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_side", *self.order
        )
        return (
            bucketed_df.unionByName(boundary_df, allowMissingColumns=True)
            .withColumns(
                build_window_columns(bucket_window, frame_end=Window.currentRow)
            )
            .filter(F.col("_side") == 0)
            .drop("_slice", "_side")
        )


def with_range_buckets(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bucket id that range-partitions the rows by `order` into roughly equal buckets.

    Use this when no expression over the values gives balanced buckets. The range bounds are
    sampled, so the result is materialized to ensure every consumer sees the same buckets.
    """
    with cached(df):
        return materialize(
            df.repartitionByRange(*order).withColumn(output_col, F.spark_partition_id())
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number by a unique, ascending `order`, without a single-partition sort."""
    window = BucketedWindow([], order, F.col("_range"))
    bucketed_df = with_range_buckets(df, order, "_range")
    return window.add(bucketed_df, running_sum={output_col: F.lit(1)}).drop("_range")
