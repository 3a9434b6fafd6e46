"""Estimates from fixed-size sketches, which are merged map-side and so tolerate data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.operators.quantiles import exact_quantiles
from assaylake.scratch import materialize
from assaylake.session import shuffle_partitions

USER_SKETCH_SCHEMA = "day date, n_events bigint, users binary"
# 2^15 registers take 16 KB per day and give a standard error of about 0.6%.
USER_SKETCH_BITS = 15

BASKET_PERCENTILES = (25, 50, 75, 90, 99)

# With this many counters, the error in a count is less than 0.05% of all rows.
HEAVY_HITTER_COUNTERS = 10_000
# Top-k size per group. Any item outside the top k has less than 0.05% of that group's rows.
HEAVY_HITTERS_PER_GROUP = 2_000
HEAVY_HITTER_MIN_SHARE = 0.0075


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per day, for storage."""
    return events.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall from the daily sketches."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"),
        )
        .drop("start")
    )


def basket_quantiles(
    sales: DataFrame,
    clients: DataFrame,
    percentiles: Sequence[int] = BASKET_PERCENTILES,
) -> DataFrame:
    """Compute percentiles of sale totals per country from a histogram of the totals.

    Prices and quantities repeat, so the histogram is small. Unlike a double-precision sketch, it
    is exact to the cent for any amount.
    """
    baskets = lookup_join(sales, clients.select("client_id", "country"), ["client_id"])
    histogram = materialize(baskets.groupBy("country", "total").count())
    quantiles = exact_quantiles(histogram, ["country"], "total", percentiles)
    return quantiles.select(
        "country",
        "percent",
        F.col("n_rows").alias("n_sales"),
        F.col("total").alias("basket"),
    )


def heavy_hitters(
    df: DataFrame,
    columns_by_kind: Mapping[str, str],
    min_share: float = HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Return the values estimated to occur in at least `min_share` of the rows.

    `columns_by_kind` maps output labels to columns, which are all sketched in one pass. The
    sketches of the input splits are merged in many groups, and each group's top-k counts are then
    summed by item, so no single task merges every sketch.
    """
    top_k = F.lit(HEAVY_HITTERS_PER_GROUP)
    num_counters = F.lit(HEAVY_HITTER_COUNTERS)
    sketches = [
        F.call_function("approx_top_k", F.col(column), top_k, num_counters).cast(
            "array<struct<item: string, est_rows: bigint>>"
        )
        for column in columns_by_kind.values()
    ]
    sketches_by_kind = F.map_from_arrays(
        F.lit(list(columns_by_kind)), F.array(*sketches)
    )
    group_sketches = materialize(
        df.withColumn(
            "_group", F.spark_partition_id() % shuffle_partitions(df.sparkSession)
        )
        .groupBy("_group")
        .agg(sketches_by_kind.alias("by_kind"), F.count("*").alias("n_rows"))
    )
    return (
        group_sketches.select(F.explode("by_kind").alias("kind", "hitters"))
        .select("kind", F.inline("hitters"))
        .groupBy("kind", "item")
        .agg(F.sum("est_rows").alias("est_rows"))
        .withColumn("n_total", group_sketches.agg(F.sum("n_rows")).scalar())
        .filter(F.col("est_rows") >= F.col("n_total") * min_share)
    )
