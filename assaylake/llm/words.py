"""Vectorized tokenization, word hashing and shingling for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.llm.batches import (
    to_list_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """The ASCII-lowercased words of a batch of texts, flattened into one sequence.

    Text `i` has `counts[i]` words, starting at index `offsets[i]`. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        data, text_starts = flatten_bytes(pc.binary_join_element_wise(lowered, "", " "))
        self._data = data.tobytes() + b" " * 8
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self._data.translate(is_word_byte), bool)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = self._edges[0::2]
        self._lengths = self._edges[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self._read(self._starts, self._lengths))
            + self._lengths * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self._lengths > 8)
        n_extra_blocks = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._read(
            self._starts[word_idx] + byte_offsets,
            self._lengths[word_idx] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(blocks) + byte_offsets), lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(hashes)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self._starts))

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash the last `n_bytes` (at most eight) of each word."""
        suffix_lengths = np.minimum(self._lengths, n_bytes)
        return mix64(
            self._read(self._starts + self._lengths - suffix_lengths, suffix_lengths)
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        sums = self.hashes
        has_next = self.remaining[:-1] > 1
        for _ in range(width - 1):
            tails = sums[1:] * has_next * _HASH_MULTIPLIER
            sums = self.hashes.copy()
            sums[:-1] += tails
        return mix64(sums)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word sliding window and the window count per text.

        A non-empty text with fewer than `width` words counts as one window.
        """
        n_windows = np.maximum(self.counts - width + 1, self.counts > 0)
        return concat_ranges(self.offsets[:-1], n_windows), n_windows

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the word spans given by `starts` and `lengths` as lists of strings."""
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges),
            pa.py_buffer(np.append(self._edges, len(self._data))),
            pa.py_buffer(self._data),
        )
        return to_list_array(
            words_and_gaps.take(2 * concat_ranges(starts, lengths)).cast(pa.string()),
            lengths,
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
