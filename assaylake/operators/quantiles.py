"""Exact quantiles, computed without collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per natural-log unit: each spans about 0.4% of its values' magnitude.
SLICES_PER_LOG_UNIT = 256


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return, per group and percentile, the smallest value with that share of rows at or below it.

    `histogram` has one row per group and non-null `value_col`, with its `count`, and is scanned
    twice. A coarse log-scale histogram locates the bucket containing each quantile, and only those
    buckets are sorted. The output has the keys, `percent`, the group's `n_rows` and `value_col`.
    """
    numeric_value = F.col(value_col).cast("double")
    bucketed_df = histogram.select(
        # Wrap the keys in a struct to make the join null-safe.
        F.struct(*keys).alias("_group"),
        F.floor(
            F.signum(numeric_value)
            * F.log1p(F.abs(numeric_value))
            * SLICES_PER_LOG_UNIT
        ).alias("_slice"),
        value_col,
        "count",
    )
    bucket_window = Window.partitionBy("_group", "_slice", "percent").orderBy(value_col)
    return (
        bucketed_df.join(
            _find_quantile_slices(bucketed_df, percentiles), ["_group", "_slice"]
        )
        .withColumn("_through", F.col("_before") + F.sum("count").over(bucket_window))
        .filter(_reaches_percentile(F.col("_through")))
        .filter(~_reaches_percentile(F.col("_through") - F.col("count")))
        .select("_group.*", "percent", "n_rows", value_col)
    )


def _find_quantile_slices(
    bucketed_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the bucket for each group and percentile, with the number of rows `_before` it."""
    group_window = Window.partitionBy("_group")
    return (
        bucketed_df.groupBy("_group", "_slice")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_slice"))
                - F.col("_size"),
                "n_rows": F.sum("_size").over(group_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(_reaches_percentile(F.col("_before") + F.col("_size")))
        .filter(~_reaches_percentile(F.col("_before")))
    )


def _reaches_percentile(cumulative_count: Column) -> Column:
    return cumulative_count * 100 >= F.col("n_rows") * F.col("percent")
