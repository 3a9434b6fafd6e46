"""Tests for top-k nearest-neighbour search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from assaylake.llm import neighbours
from assaylake.llm.neighbours import quantize, top_k
from tests.comparing import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        costs = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in data
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -cost)
            for rank, (cost, i) in enumerate(sorted(costs)[:k], 1)
        ]
    return results


def test_top_k_handles_ties_duplicates_and_edge_cases_across_blocks(
    frame, cluttered, as_if_large
):
    rng = random.Random(14)
    vectors = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(200)] + [
        [2, 2, 2, 2]
    ] * 100
    rows = list(enumerate([*vectors, [0, 0, 0, 0], [], [5], [1, 1, 1, 1, 9]], start=-7))
    excluded = [
        (None, [9, 9]),
        (900, None),
        (901, [1, None]),
        (902, [2**40]),
        rows[0],
        (1, [99]),
    ]
    df = cluttered(frame(VECTORS_SCHEMA, rows + excluded))
    actual_df = top_k(df, df, k=5, n_pivots=12, block_rows=40)
    assert collect_sorted_rows(actual_df) == brute_force(rows, rows, 5)


def test_top_k_prunes_distant_clusters(frame, monkeypatch):
    rng = random.Random(15)
    rows = [
        (i, [rng.randint(-9, 9) + 1000 * (axis == i % 6) for axis in range(6)])
        for i in range(300)
    ]
    build_plan, plans = neighbours._plan, []
    monkeypatch.setattr(
        neighbours, "_plan", lambda *args: plans.append(build_plan(*args)) or plans[0]
    )
    df = frame(VECTORS_SCHEMA, rows)
    assert collect_sorted_rows(
        top_k(df, df, 3, n_pivots=40, block_rows=50)
    ) == brute_force(rows, rows, 3)
    groups, routes = plans[0]
    assert routes.num_rows < 0.5 * 40 * len(groups["group"].unique())


def test_top_k_handles_scores_beyond_double_precision_and_fewer_than_k_rows(frame):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [-(2**31), 0])]
    df = frame(VECTORS_SCHEMA, rows)
    assert collect_sorted_rows(top_k(df, df, k=5)) == brute_force(rows, rows, 5)


@pytest.mark.parametrize("n_queries, n_data", [(0, 1), (1, 0)])
def test_top_k_returns_no_rows_when_either_input_is_empty(frame, n_queries, n_data):
    queries = frame(VECTORS_SCHEMA, [(1, [1])] * n_queries)
    data = frame(VECTORS_SCHEMA, [(2, [1])] * n_data)
    assert top_k(queries, data, k=5).isEmpty()


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(frame):
    df = frame("v array<float>", [([0.5, -0.001, math.nan, -math.inf, None, 1e30],)])
    assert df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
