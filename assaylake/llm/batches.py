"""Array helpers for the functions that tasks run on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
ROW_BYTES = 64
PARTIAL_COUNT_ROWS = 1 << 20


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into chunks of about `n_bytes` of `text`, to bound memory."""
    for batch in batches:
        # Workers are reused, and Arrow would keep the peak memory of their earlier tasks.
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // n_bytes
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def count_partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts `n` of equal rows, so that a task sends a frequent row only a few times."""

    def counted(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(pending)
        groups = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return groups.rename_columns({"count_all": "n"}).to_batches()

    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= PARTIAL_COUNT_ROWS:
            yield from counted(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield from counted(pending)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column end to end, and each list's length."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of segments starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of the segment that each element lies in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges with these starts and lengths, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed.view(np.int64)
