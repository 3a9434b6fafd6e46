"""Tests that compare the skew-resistant operators with simple reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assaylake.operators.components import connected_components
from assaylake.operators.cooccurrence import Baskets
from assaylake.operators.joins import lookup_join
from assaylake.operators.quantiles import exact_quantiles
from assaylake.operators.ranking import top_n, last_per_key
from assaylake.operators.windows import (
    BucketedWindow,
    with_global_row_number,
    with_range_buckets,
)
from tests.comparing import in_order, collect_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, half with key 0 and some with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 997)
    return spark.range(60_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, skewed, as_if_large
):
    joined_df = lookup_join(skewed.select("key"), spark.range(997).toDF("key"), ["key"])
    partition_sizes = Counter(
        partition
        for (partition,) in collect_rows(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_bucketed_window_matches_standard_window(skewed, as_if_large, keys):
    value = F.when(F.col("id") % 7 > 1, F.col("id") % 13)
    df = with_range_buckets(skewed.filter("id < 5000"), [*keys, "id"], "slice")
    assert df.select("slice").distinct().count() == 8
    actual_df = BucketedWindow(keys, ["id"], F.col("slice")).add(
        df, lag={"before": value}, lead={"after": value}, running_sum={"so_far": value}
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = df.select(
        "*", *(fn(value).over(window) for fn in (F.lag, F.lead, F.sum))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_exact_quantiles(frame):
    rng = random.Random(1)
    groups = {
        None: [rng.randint(-(10**15), 10**15) for _ in range(301)],
        "dense": [10**6 + rng.randrange(40) for _ in range(1000)],
        "two": [-1, 0],
        "one": [5],
    }
    df = frame(
        "key string, n bigint",
        [(key, n) for key, values in groups.items() for n in values],
    )
    percentiles = [1, 50, 51, 100]
    assert collect_sorted_rows(
        exact_quantiles(df.groupBy("key", "n").count(), ["key"], "n", percentiles)
    ) == in_order(
        (
            key,
            percentile,
            len(values),
            sorted(values)[(len(values) * percentile - 1) // 100],
        )
        for key, values in groups.items()
        for percentile in percentiles
    )


def test_connected_components_on_long_chain_star_and_self_loop(frame):
    chain = list(range(-100, 100))
    star = list(range(1000, 1100))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        (7, 6),
        (500, 500),
    ]
    labels = connected_components(frame("a bigint, b bigint", edges))
    members = labels.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(nodes for _, nodes in collect_rows(members)) == [chain, star]


def make_baskets(frame, baskets: list[list[int]], block_items: int) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return Baskets(frame("basket int, item int", rows), block_items)


@pytest.mark.parametrize("block_items", [1, 3, 256])
def test_cooccurrences_match_brute_force_counts(frame, block_items):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(64), rng.choice([0, 1, 2, 3, 5, 64])) for _ in range(200)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual_df = make_baskets(frame, baskets, block_items).pairs()
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )


def test_frequent_itemsets_match_brute_force_counts(frame, as_if_large):
    rng = random.Random(3)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 7))) for _ in range(150)]
    support = Counter(
        s for basket in baskets for n in range(2, 8) for s in combinations(basket, n)
    )
    actual = collect_sorted_rows(
        make_baskets(frame, baskets, block_items=5).frequent_sets(5)
    )
    assert actual == sorted((list(items), n) for items, n in support.items() if n >= 5)
    assert max(len(items) for items, _ in actual) >= 4


def test_large_basket_is_split_across_tasks(frame, as_if_large):
    segments = make_baskets(frame, [list(range(3000))], block_items=256).segments
    max_segment_size, n_tasks = segments.agg(
        F.max(F.size("items")), F.count_distinct("_metadata.file_name")
    ).first()
    assert max_segment_size == 256 and n_tasks > 3


def test_global_row_number_is_consecutive_across_buckets(spark, as_if_large):
    df = spark.range(500).select((-F.col("id")).alias("n"))
    assert collect_sorted_rows(with_global_row_number(df, ["n"], "place")) == [
        (n, n + 500) for n in range(-499, 1)
    ]


def test_top_n_ranks_rows_in_sort_order(spark):
    assert collect_rows(top_n(spark.range(100), [F.desc("id")], 2)) == [
        (1, 99),
        (2, 98),
    ]


def test_last_per_key_sorts_nulls_first(frame):
    df = frame(
        "key int, seq int, n int", [(1, None, 9), (1, 2, None), (1, 1, 5), (None, 1, 1)]
    )
    assert collect_sorted_rows(last_per_key(df, ["key"], ["seq"])) == [
        (None, 1, 1),
        (1, 2, None),
    ]
