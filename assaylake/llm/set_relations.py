"""Task-local Jaccard similarity join using index probing with set-relation skipping.

Index-level and answer-level skipping both follow Wang, Qin, Lin, Zhang and Chang (VLDB 2017).
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from assaylake.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class BlockIndex:
    """Inverted index over non-empty sets, with tokens numbered by ascending frequency.

    Each posting list is split into blocks by set size, and each block is sorted by the token's
    position within its sets. Once an entry fails the position filter, the rest of its block can
    be skipped.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        set_indices = lengths_to_segment_ids(sizes)
        _, token_ids, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        freq_order = np.argsort(counts, kind="stable")
        self._list_lengths = counts[freq_order]
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._tokens = np.sort(
            set_indices * len(counts) + np.argsort(freq_order)[token_ids]
        ) % len(counts)

        self._radix = int(sizes.max()) + 1
        self._block_keys, block_ids, block_lengths = np.unique(
            self._tokens * self._radix + sizes[set_indices],
            return_inverse=True,
            return_counts=True,
        )
        self._block_starts = lengths_to_offsets(block_lengths)
        entry_keys = block_ids * self._radix + concat_ranges(0, sizes)
        order = np.argsort(entry_keys)
        self._entry_keys = entry_keys[order]
        self._entry_sets = set_indices[order]

    def tokens(self, set_idx: int) -> np.ndarray:
        """Return a set's tokens in ascending order of frequency."""
        return self._tokens[self._offsets[set_idx] : self._offsets[set_idx + 1]]

    def probe(self, set_idx: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets matching `set_idx` at `threshold`, itself included, and the overlaps."""
        candidates = self._candidates(set_idx, threshold)
        candidate_tokens = self._tokens[
            concat_ranges(self._offsets[candidates], self.sizes[candidates])
        ]
        is_shared = np.isin(candidate_tokens, self.tokens(set_idx), kind="table")
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = self.reaches(set_idx, candidates, overlaps, threshold)
        return candidates[is_similar], overlaps[is_similar]

    def reaches(
        self,
        set_idx: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return a mask of the candidates whose similarity to `set_idx` is at least `threshold`."""
        return overlaps >= _min_overlap(
            self.sizes[set_idx] + self.sizes[candidates], threshold
        )

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        entries = concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        return np.bincount(self._entry_sets[entries], minlength=len(self.sizes))

    def _candidates(self, set_idx: int, threshold: Fraction) -> np.ndarray:
        size = int(self.sizes[set_idx])
        min_size = math.ceil(size * threshold)
        max_size = min(size // threshold, self._radix - 1)
        prefix_keys = self.tokens(set_idx)[: size - min_size + 1] * self._radix
        first_blocks = np.searchsorted(self._block_keys, prefix_keys + min_size)
        n_blocks = (
            np.searchsorted(self._block_keys, prefix_keys + max_size, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        probe_positions = lengths_to_segment_ids(n_blocks)

        candidate_sizes = self._block_keys[blocks] % self._radix
        min_overlaps = _min_overlap(size + candidate_sizes, threshold)
        max_entry_keys = blocks * self._radix + candidate_sizes - min_overlaps
        starts = self._block_starts[blocks]
        n_entries = np.searchsorted(self._entry_keys, max_entry_keys, "right") - starts
        entries = concat_ranges(
            starts, n_entries * (size - probe_positions >= min_overlaps)
        )
        return np.flatnonzero(np.bincount(self._entry_sets[entries]))


def find_similar_sets(
    index: BlockIndex, query_mask: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set selected by `query_mask` with all sets similar to it, including itself.

    Only pivot sets probe the index. A set close to a pivot reuses the pivot's results, adjusting
    the overlaps for the few tokens that differ. Jaccard distance satisfies the triangle inequality,
    so lowering the pivot's threshold by `slack` finds every match of its neighbours.
    """
    slack = min(1 - threshold, threshold / 2)
    is_pending = query_mask.copy()
    for pivot in np.flatnonzero(query_mask):
        if not is_pending[pivot]:
            continue
        candidates, overlaps = index.probe(pivot, threshold - slack)
        is_close = index.reaches(pivot, candidates, overlaps, 1 - slack)
        for neighbour in candidates[is_close & is_pending[candidates]]:
            is_pending[neighbour] = False
            neighbour_tokens = index.tokens(neighbour)
            pivot_tokens = index.tokens(pivot)
            n_added = index.holders(
                np.setdiff1d(neighbour_tokens, pivot_tokens, assume_unique=True)
            )
            n_removed = index.holders(
                np.setdiff1d(pivot_tokens, neighbour_tokens, assume_unique=True)
            )
            adjusted_overlaps = overlaps + (n_added - n_removed)[candidates]
            yield neighbour, candidates[
                index.reaches(neighbour, candidates, adjusted_overlaps, threshold)
            ]


def _min_overlap(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of combined size `total_size` to meet `threshold`."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
