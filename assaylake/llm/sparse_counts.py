"""Count (key, cell) pairs as one sparse row per key, where a cell is a small column index.

Tasks pre-aggregate and shuffle one list per key instead of one row per pair, which is several times
cheaper. The lists for a key are merged in a streaming pass, so memory use does not grow with key
frequency.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from assaylake.llm.batches import PARTIAL_COUNT_ROWS, to_list_array, flatten_lists

# Yields equal-length arrays of keys and cells.
Extractor = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

_SCHEMA = "key bigint, cells array<int>, counts array<bigint>"
_CELLS_PER_BATCH = 1 << 18


def count_cells(df: DataFrame, extractor: Extractor, width: int) -> DataFrame:
    """Return each `key` extracted from `df` with its `cells` (below `width`) and their `counts`."""
    return (
        df.mapInArrow(
            lambda batches: _partial_counts(extractor(batches), width), _SCHEMA
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _sum_sorted_counts(batches, width), _SCHEMA)
    )


def _partial_counts(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], width: int
) -> Iterator[pa.RecordBatch]:
    def count_pairs(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, cells = map(np.concatenate, zip(*buffer, strict=True))
        row_indices, unique_keys = pd.factorize(keys)
        return _to_sparse_rows(
            unique_keys,
            *np.unique(row_indices * width + cells, return_counts=True),
            width
        )

    buffer, n_pairs = [], 0
    for keys, cells in pairs:
        buffer.append((keys, cells))
        n_pairs += len(keys)
        if n_pairs >= PARTIAL_COUNT_ROWS:
            yield count_pairs(buffer)
            buffer, n_pairs = [], 0
    if n_pairs:
        yield count_pairs(buffer)


def _sum_sorted_counts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows by key, carrying over the last key in case more of its rows follow."""
    carry_over = []
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.list_value_length(batch["cells"]).to_numpy())
            // _CELLS_PER_BATCH
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            table = pa.Table.from_batches([*carry_over, batch[start:stop]])
            row_indices, keys = pd.factorize(table["key"].to_numpy())
            cells, lengths = flatten_lists(table["cells"])
            flat_indices, inverse = np.unique(
                np.repeat(row_indices, lengths) * width + cells, return_inverse=True
            )
            counts = np.bincount(inverse, flatten_lists(table["counts"])[0])
            merged_batch = _to_sparse_rows(keys, flat_indices, counts, width).cast(
                batch.schema
            )
            carry_over = [merged_batch[-1:]]
            yield merged_batch[:-1]
    yield from carry_over


def _to_sparse_rows(
    keys: np.ndarray, flat_indices: np.ndarray, counts: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one sparse row per key from sorted `flat_indices` into a matrix of `width` columns."""
    row_indices, cells = np.divmod(flat_indices, width)
    lengths = np.bincount(row_indices)
    return pa.record_batch(
        {
            "key": keys.astype(np.int64),
            "cells": to_list_array(cells.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int64), lengths),
        }
    )
