"""Multi-table helpers: unions, row counts, and a many-to-one join that salts hot keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assaylake.session import shuffle_partitions

# Sampling only decides which keys are salted. It never affects the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and `n_rows` of each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per join key.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise, each hot key
    is salted in proportion to its share of the rows, and only the lookup rows for hot keys are
    replicated. In that case `df` is scanned twice and must not already be partitioned by the key.
    `how` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    # Collect once, so that both sides of the join are guaranteed to see the same hot keys.
    hot_keys_df = _materialize_hot_keys(find_hot_keys(df, keys), keys)
    if hot_keys_df is None:
        return df.join(lookup_df, keys, how)
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Salting by input partition also spreads identical rows and is stable across task retries.
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined_df = salted_df.drop("_n_salts").join(
        replicated_df.drop("_n_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size for `table` is within `autoBroadcastJoinThreshold`."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(size_in_bytes) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fill multiple shuffle partitions, with that number as `_n_salts`.

    Each exceeds one partition's share of the rows, so there are fewer hot keys than partitions.
    """
    counts_df = (
        df.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    row_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    n_salts = F.ceil(row_fraction * shuffle_partitions(df.sparkSession)).cast("int")
    return counts_df.select(*keys, n_salts.alias("_n_salts")).filter(
        F.col("_n_salts") > 1
    )


def _materialize_hot_keys(
    hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Collect the hot keys into a plan literal with a broadcast hint; return None if empty."""
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    json_rows = [
        row[0]
        for row in hot_keys_df.select(F.to_json(F.struct("*"), json_options)).collect()
    ]
    if not json_rows:
        return None
    hot_keys_array = F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), ArrayType(hot_keys_df.schema), json_options
    )
    literal_df = hot_keys_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(hot_keys_array)
    )
    return F.broadcast(
        literal_df.groupBy(*keys).agg(F.max("_n_salts").alias("_n_salts"))
    )
