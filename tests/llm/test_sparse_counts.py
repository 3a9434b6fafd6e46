"""Tests for sparse count aggregation against brute-force pair counts."""

import random
from collections import Counter

import pytest

from assaylake.llm.sparse_counts import count_cells
from assaylake.session import temporary_settings


@pytest.mark.parametrize("n_pairs", [0, 3000])
def test_aggregates_to_one_row_per_key_across_tasks_and_batches(spark, frame, n_pairs):
    rng = random.Random(18)
    keys = [-(2**63), 2**63 - 1, *range(40), *[7] * 20]
    pairs = [(rng.choice(keys), rng.randrange(9)) for _ in range(n_pairs)]

    def extract_pairs(batches):
        return (
            (batch["key"].to_numpy(), batch["cell"].to_numpy()) for batch in batches
        )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        rows = count_cells(
            frame("key bigint, cell int", pairs), extract_pairs, width=9
        ).collect()
    actual = {
        (key, cell): n
        for key, cells, counts in rows
        for cell, n in zip(cells, counts, strict=True)
    }
    assert actual == Counter(pairs) and len(rows) == len(dict(pairs))
