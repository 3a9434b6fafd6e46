"""Aggregations over high-cardinality keys, such as transaction ids."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from assaylake.functions.bitmaps import word_and_bit
from assaylake.operators.joins import HOT_KEY_SAMPLE_FRACTION, fits_broadcast
from assaylake.scratch import materialize

ROWS_PER_TASK = 500_000

# A key is frequent if it is sampled at least MIN_SAMPLED times and ranks in the top MAX_FREQUENT.
MIN_SAMPLED, MAX_FREQUENT = 5, 4096

# Size of the broadcast bitmap of duplicate keys. Saturation only raises the false positive rate.
FILTER_BITS = 2**26


@dataclass(frozen=True)
class KeyProfile:
    """Estimated row counts for a table: in total, and per `frequent` key, indexed by key hash."""

    n_rows: float
    frequent: Mapping[int, float]


def profile_keys(df: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Profile `df` from a sample. A broadcastable table gets an empty profile without a scan."""
    if fits_broadcast(df):
        return KeyProfile(0, {})
    hashed_df = df.withColumn("_digest", F.xxhash64(*keys))
    counts_df = (
        hashed_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).rollup("_digest").count()
    )
    top_keys_df = counts_df.filter(F.col("count") >= MIN_SAMPLED).orderBy(
        F.desc("count")
    )
    frequent_keys = {
        key_hash: n / HOT_KEY_SAMPLE_FRACTION
        for key_hash, n in top_keys_df.take(MAX_FREQUENT + 1)
    }
    n_rows = frequent_keys.pop(None, 0)
    return KeyProfile(n_rows, frequent_keys)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Compute `reduce_fn(df)` in tasks whose size does not grow with the table.

    `reduce_fn` must process each key independently. Frequent keys are not repartitioned, so
    partial aggregation shrinks them before the shuffle. Other keys would barely shrink and only
    use up task memory, so they are first repartitioned in proportion to their row count. The
    `profile` affects only which path a key takes, never the result. `df` is scanned up to twice,
    plus once more if no profile is given.
    """
    profile = profile or profile_keys(df, keys)
    frequent_keys = profile.frequent
    n_partitions = math.ceil(
        (profile.n_rows - sum(frequent_keys.values())) / ROWS_PER_TASK
    )
    if n_partitions <= 1:
        return reduce_fn(df)
    n_partitions = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
    if not frequent_keys:
        return reduce_fn(df.repartition(n_partitions, *keys))
    hashed_df = df.withColumn("_digest", F.xxhash64(*keys))
    is_frequent = F.expr(
        f"_digest IN ({', '.join(f'{key_hash}L' for key_hash in frequent_keys)})"
    )
    frequent_df, rare_df = (
        hashed_df.filter(condition).drop("_digest")
        for condition in (is_frequent, ~is_frequent)
    )
    return reduce_fn(frequent_df).unionByName(
        reduce_fn(rare_df.repartition(n_partitions, *keys))
    )


def count_by_key(
    df: DataFrame, keys: Sequence[str], profile: KeyProfile | None = None
) -> DataFrame:
    """Return the row `count` per combination of `keys`, tolerating high cardinality and skew."""
    keys_df = df.select(*keys)
    return reduce_by_key(
        keys_df, keys, lambda subset_df: subset_df.groupBy(*keys).count(), profile
    )


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, KeyProfile]:
    """Split `df` into rows whose `key` is null or possibly duplicated, and rows known to be unique.

    All rows with the same key go to the same output. Only the keys are shuffled, not the full rows.
    The third value profiles the first output's non-null keys, which saves a scan when reducing it.
    """
    word, bit = word_and_bit(F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))
    non_null_keys_df = df.select(key).filter(F.col(key).isNotNull())
    full_profile = profile_keys(non_null_keys_df, [key])
    observation = Observation()
    duplicate_keys_df = count_by_key(non_null_keys_df, [key], full_profile).filter(
        F.col("count") > 1
    )
    bitmap_df = materialize(
        duplicate_keys_df.groupBy(word.alias("_word"))
        .agg(F.bit_or(bit).alias("_bits"), F.sum("count").alias("count"))
        .observe(
            observation,
            F.sum("count").alias("rows"),
            F.sum(F.bit_count("_bits")).alias("bits"),
        )
        .drop("count")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word == F.col("_word"), "left")
    maybe_duplicate = F.col(key).isNull() | (
        F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    )
    splits = (
        joined_df.filter(condition).drop(*bitmap_df.columns)
        for condition in (maybe_duplicate, ~maybe_duplicate)
    )
    n_duplicate_rows, n_set_bits = (
        observation.get[name] or 0 for name in ("rows", "bits")
    )
    # A unique key is a false positive if it hashes to the same bit as a duplicate key.
    n_false_positives = (
        (full_profile.n_rows - n_duplicate_rows) * n_set_bits / FILTER_BITS
    )
    return *splits, KeyProfile(
        n_duplicate_rows + n_false_positives, full_profile.frequent
    )
