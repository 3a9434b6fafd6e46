"""Sort-merge range join that matches each key to all of its prefixes.

In byte order, the keys sharing a prefix form one interval, and any two such intervals are nested
or disjoint. A sweep over the sorted keys and interval bounds can therefore track the active
prefixes on a stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.scratch import materialize

PUSH, READ, POP = 1, 0, -1

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys
# with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def with_prefixes(df: DataFrame, key: Column, prefixes_df: DataFrame) -> DataFrame:
    """Add a `stack` column listing the prefixes that match each row's key, shortest first.

    Both inputs can be arbitrarily large. The sweep runs in parallel over range partitions. Rows
    with equal keys are salted with a row hash, so a hot key is spread across several partitions.
    """
    lower_bound = F.col("prefix").cast("binary")
    bounds = F.array(
        F.struct(lower_bound.alias("key"), F.lit(PUSH).alias("step")),
        F.struct(
            F.concat(lower_bound, F.lit(_MAX_KEY_SENTINEL)).alias("key"),
            F.lit(POP).alias("step"),
        ),
    )
    bounds_df = (
        prefixes_df.toDF("prefix")
        .dropna()
        .distinct()
        .select(F.inline(bounds), "prefix")
    )
    points_df = df.select(
        key.cast("binary").alias("key"),
        F.lit(READ).alias("step"),
        F.struct("*").alias("row"),
    )
    # Materialize because range bounds are sampled and later steps must see the same partitions.
    events_df = materialize(
        points_df.unionByName(bounds_df, allowMissingColumns=True)
        .repartitionByRange("key", F.desc("step"), F.xxhash64("row"))
        .withColumn("slice", F.spark_partition_id())
    )
    sweep_window = (
        Window.partitionBy("slice")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events_df = events_df.unionByName(
        _carry_over_pushes(events_df), allowMissingColumns=True
    )
    depth = F.sum("step").over(sweep_window).cast("int").alias("depth")
    step = F.col("step")
    (max_depth,) = (
        events_df.filter(step != READ).select(depth).agg(F.max("depth")).first()
    )
    pushed_prefix = F.when(step == PUSH, F.col("prefix"))
    stack_levels = [
        F.last(F.when(F.col("depth") == level, pushed_prefix), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, (max_depth or 1) + 1)
    ]
    return (
        events_df.select("*", depth)
        .withColumn("stack", F.slice(F.array(*stack_levels), 1, F.col("depth")))
        .filter(step == READ)
        .select("row.*", "stack")
    )


def _carry_over_pushes(events_df: DataFrame) -> DataFrame:
    """Return push events that seed each partition with the previous partition's final stack."""
    return (
        events_df.filter(F.col("step") != READ)
        .groupBy("prefix")
        .agg(F.min("slice").alias("opened"), F.max("slice").alias("closed"))
        .filter(F.col("opened") < F.col("closed"))
        .select(
            F.col("prefix").cast("binary").alias("key"),
            F.lit(PUSH).alias("step"),
            "prefix",
            F.explode(F.sequence(F.col("opened") + 1, "closed")).alias("slice"),
        )
    )
