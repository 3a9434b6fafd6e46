"""Tests that each query with a reference SQL statement exactly matches that statement's result."""

import pytest

from assaylake.catalog import QUERIES
from tests.comparing import assert_matches, expected_result, collect_rows


@pytest.fixture(scope="module")
def run_case(spark):
    def assert_query_matches(name: str, data_dir: str) -> int:
        expected = expected_result(name, data_dir)
        assert_matches(QUERIES[name](spark, data_dir), expected)
        return expected.num_rows

    return assert_query_matches


@pytest.mark.parametrize(
    "name", ["daily_sales", "daily_sales_ordered", "reasons_ranked"]
)
def test_ordered_query_returns_sorted_rows(spark, small_dir, as_if_large, name):
    rows = collect_rows(QUERIES[name](spark, small_dir))
    assert rows == sorted(rows) and len(rows) > 1
