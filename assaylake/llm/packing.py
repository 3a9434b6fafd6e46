"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. `split_into_pieces` tokenizes and splits them,
`pack_pieces` assigns each piece to a sequence, and `assemble_sequences` concatenates the token ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaylake.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    chunk_text_batches,
)
from assaylake.llm.documents import doc_id, text, unwrap_row, wrap_row
from assaylake.llm.tokenizing import ID_BYTES, Encoder
from assaylake.scratch import materialize

CONTEXT_WINDOW = 2048
PIECES_PER_GROUP = 20_000

_CHUNK_BYTES = 4 << 20


class OpenWindows:
    """Partially filled windows, indexed by free space in a segment tree.

    A leaf holds its own index if some window has exactly that much free space, and 0 otherwise.
    An internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, free_space: int) -> None:
        """Make a window available to later pieces."""
        self._windows.setdefault(free_space, []).append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` tokens with its free space, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._n_leaves
        window = self._windows[free_space].pop()
        self._refresh(free_space)
        return window, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._tree[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return each piece's window and offset in input order, opening a new window if none fits."""
    windows = OpenWindows(capacity)
    n_windows = 0
    placements = []
    for length in lengths:
        window, free_space = windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        placements.append((window, capacity - free_space))
        windows.add(window, free_space - length)
    return placements


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full windows and any remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` as little-endian 32-bit integers.
    A null or empty text yields only `end_id`. Every row is treated as a document, even if its id
    is null or duplicated. The tokenizer file is only needed on the driver.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // window)
            row_indices = lengths_to_segment_ids(n_pieces)
            starts = window * concat_ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[row_indices] - starts, window)
            buffers = [
                None,
                pa.py_buffer(ID_BYTES * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": n_tokens[row_indices],
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(row_indices), buffers
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.select(doc_id(), text()).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` within it to each piece, keeping all columns.

    Pieces are hash-partitioned into groups of about `group_pieces`, each a representative sample
    of the lengths, and each group is packed independently using only the lengths. Ties in length
    are broken by id and start. Sequence ids are unique but not consecutive.
    """
    indexed_pieces = materialize(
        wrap_row(
            pieces,
            "doc_id",
            "start",
            "length",
            F.monotonically_increasing_id().alias("piece"),
        )
    )
    n_pieces, min_length, max_length = indexed_pieces.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if n_pieces and not 0 < min_length <= max_length <= window:
        raise ValueError(f"pieces must have from 1 to {window} ids")
    n_groups = max(1, math.ceil(n_pieces / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "piece")]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        windows, offsets = np.array(
            pack_best_fit(group["length"].to_pylist(), window)
        ).T
        sequence_ids = windows * n_groups + group["group"].to_numpy()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    placements = (
        indexed_pieces.drop("row")
        .withColumn(
            "group",
            F.pmod(F.xxhash64(F.coalesce("doc_id", "piece"), "start"), n_groups),
        )
        .groupBy("group")
        .applyInArrow(pack_group, "piece bigint, sequence_id bigint, offset bigint")
    )
    return unwrap_row(indexed_pieces.join(placements, "piece"), "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return each `sequence_id` with its `n_tokens`, piece `offsets` and padded `ids`.

    A sequence is padded to `window` with `pad_id`, unless its length is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )
