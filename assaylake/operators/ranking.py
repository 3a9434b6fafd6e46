"""Top-N and last-row selection, for a whole table or per group, without a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.grouping import KeyProfile, reduce_by_key


def top_n(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, with a leading 1-based `position` column."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `position` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return each key's last row by `order` (nulls first), plus any `aggregates` over all its rows.

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle. The
    aggregation sorts each task's rows, so `reduce_by_key` bounds task size, using `profile` if given.
    """
    aggregates = aggregates or {}
    other_columns = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]

    def aggregate_last_row(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.max(F.struct(*order, *other_columns)).alias("_last"),
            *(column.alias(name) for name, column in aggregates.items()),
        )

    return reduce_by_key(rows, keys, aggregate_last_row, profile).select(
        *keys, "_last.*", *aggregates
    )
