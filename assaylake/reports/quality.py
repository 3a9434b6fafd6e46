"""Feed-level data quality checks for issues that row-level validation cannot detect."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds.feed import batch_date
from assaylake.functions.figures import sum_if
from assaylake.operators.grouping import count_by_key
from assaylake.operators.joins import union_all
from assaylake.operators.quantiles import exact_quantiles
from assaylake.operators.ranking import top_n_per_group
from assaylake.operators.windows import BucketedWindow, with_range_buckets
from assaylake.scratch import materialize

AUDIT_ROWS = 50

# Only check hours with at least this baseline row count, and flag those below this ratio of it.
MIN_BASELINE_ROWS = 5
LOW_VOLUME_RATIO = 0.25


def missing_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the hours with a `missing` or `short` upload, given raw DataFrames by feed name.

    The baseline, `usual_rows`, is the lower median for the same weekday and hour between the feed's
    first and last row. After the initial count, all steps run on one row per feed and hour.
    """
    hour = F.col("hour_start")
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    counts = materialize(
        union_all(
            feeds[name].select(F.lit(name).alias("feed"), "received_at")
            for name in feeds
        )
        .groupBy("feed", F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(F.count("*").alias("n_rows"))
    )
    same_hour = Window.partitionBy("feed", F.weekday(hour), F.hour(hour))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_rows)").over(
        same_hour
    )
    return (
        counts.groupBy("feed")
        .agg(
            F.sequence(F.min(hour), F.max(hour), F.lit(timedelta(hours=1))).alias(
                "hours"
            )
        )
        .select("feed", F.explode("hours").alias("hour_start"))
        .join(counts, ["feed", "hour_start"], "left")
        .fillna(0, "n_rows")
        .withColumn("usual_rows", lower_median.cast("long"))
        .filter(
            (baseline >= MIN_BASELINE_ROWS) & (n_rows < baseline * LOW_VOLUME_RATIO)
        )
        .withColumn("status", F.when(n_rows == 0, "missing").otherwise("short"))
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, lengths and top value."""
    value, count = F.col("value"), F.col("count")
    as_strings = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value")
    histogram = count_by_key(unpivoted, ["column_name", "value"])
    # Add a zero count per column so every column appears in the output even if the input is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        histogram.union(zero_counts)
        .groupBy("column_name")
        .agg(
            sum_if(value.isNull(), "count").alias("n_null"),
            sum_if(value == "", "count").alias("n_empty"),
            F.count(value).alias("n_distinct"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def arrival_lag(sales: DataFrame, events: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarize the seconds from event time to arrival for valid rows, per feed and batch."""

    def count_by_lag(feed: str, df: DataFrame, event_time: Column) -> DataFrame:
        lag = F.unix_seconds("received_at") - F.unix_seconds(
            event_time.cast("timestamp")
        )
        return df.groupBy(
            F.lit(feed).alias("feed"), batch_date(), lag.alias("lag")
        ).agg(
            F.count("*").alias("count"),
            F.count_if(F.to_date(event_time) < F.to_date("received_at")).alias(
                "n_late"
            ),
        )

    sources = [
        ("sales", sales, "sale_date"),
        ("events", events, "ts"),
        ("logs", logs, "ts"),
    ]
    histogram = materialize(
        union_all(
            count_by_lag(feed, df, F.col(time_col)) for feed, df, time_col in sources
        )
    )
    batch_keys = ["feed", "batch_date"]
    counts = histogram.groupBy(*batch_keys).agg(
        F.sum("count").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
        sum_if(F.col("lag") < 0, "count").alias("n_early"),
        F.max("lag").alias("max_lag"),
    )
    quantiles = (
        exact_quantiles(histogram, batch_keys, "lag", [50, 95])
        .groupBy(*batch_keys)
        .agg(F.min("lag").alias("median_lag"), F.max("lag").alias("p95_lag"))
    )
    return counts.join(quantiles, batch_keys).select(
        *batch_keys, "n_rows", "n_late", "n_early", "median_lag", "p95_lag", "max_lag"
    )


def id_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the ranges of missing integers between the minimum and maximum id in `column`.

    Ids are packed into 64-bit masks before the shuffle, which shrinks a dense sequence 64-fold.
    """
    id_col = F.col(column).cast("bigint")
    masks = (
        df.filter(id_col.isNotNull())
        .withColumn("bit", id_col.bitwiseAND(63).cast("int"))
        .groupBy(id_col.bitwiseAND(~63).alias("base"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    )
    mask = F.col("mask")

    def unpack_ids(bits: Column) -> Column:
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(bits, bit) == 1
        )
        return F.transform(set_bits, lambda bit: F.col("base") + bit)

    runs = with_range_buckets(masks, ["base"], "slice").withColumns(
        {
            "starts": unpack_ids(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))),
            "ends": unpack_ids(
                mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
            ),
        }
    )
    low = F.col("ends").cast("decimal(19,0)")
    high = F.col("starts").cast("decimal(19,0)")
    return (
        BucketedWindow([], ["base"], F.col("slice"))
        .add(runs, lag={"end_before": F.array_max("ends")})
        # Shift the ends by one position to pair each with the start of the next run.
        .withColumn("ends", F.array_prepend("ends", F.col("end_before")))
        .select(F.inline(F.arrays_zip("ends", "starts")))
        .filter(high - low > 1)
        .select(
            (low + 1).cast("bigint").alias("gap_start"),
            (high - 1).cast("bigint").alias("gap_end"),
            (high - low - 1).cast("decimal(20,0)").alias("n_missing"),
        )
    )


def audit_sample(validated: DataFrame, n: int = AUDIT_ROWS, seed: int = 0) -> DataFrame:
    """Sample up to `n` rejected rows per feed and set of failed rules, with a sampling `weight`.

    The rows with the lowest `line_id` hashes are selected, so the sample is deterministic.
    """
    stratum_keys = ["feed", "failed_rules"]
    rejected = materialize(
        validated.filter(~F.col("is_valid")).select(*stratum_keys, "line_id")
    )
    stratum_sizes = rejected.groupBy(*stratum_keys).agg(F.count("*").alias("n_stratum"))
    weight = F.col("n_stratum") / F.least("n_stratum", F.lit(n))
    return (
        top_n_per_group(rejected, stratum_keys, [F.xxhash64(F.lit(seed), "line_id")], n)
        .join(stratum_sizes, stratum_keys)
        .select("feed", "line_id", "failed_rules", "n_stratum", weight.alias("weight"))
    )
