"""Batch tokenization with the `tokenizers` library, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from assaylake.llm.batches import flatten_bytes, lengths_to_offsets

ID_BYTES = 4
CACHE_BYTES = 32 << 20

_BYTES_PER_CALL = 4096


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, treating special tokens as plain text.

    A byte-level BPE pre-tokenizes with a regex and never merges across the resulting boundaries.
    Texts are therefore split into words wherever that regex is guaranteed to split, and the words
    are looked up in a size-bounded cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if self._token_bytes is None:
            return self._encode_each(texts.fill_null("").to_pylist())
        data, offsets = flatten_bytes(texts)
        split_offsets = np.flatnonzero(_find_safe_splits(data, offsets))
        words = _to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_BYTES,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as one binary value, encoding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = merged.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[n_cached:])]
        )
        return self._ids.take(merged.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them where the regex will split them again.

        Each token has a known byte length, which is used to recover the word boundaries in the ids.
        """
        data, offsets = flatten_bytes(words)
        word_strings = words.cast(pa.large_string())
        has_leading_space, has_safe_end = (
            pc.match_substring_regex(word_strings, p) for p in ("^ ", r"[!-~\pL]\z")
        )
        can_concat = np.asarray(has_leading_space)[1:] & np.asarray(has_safe_end)[:-1]
        can_concat &= np.diff(offsets[:-1] // _BYTES_PER_CALL) == 0
        chunk_offsets = [0, *offsets[1:-1][~can_concat], len(data)]
        ids, _ = self._encode_each(
            data[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(ids, ID_BYTES * id_offsets)

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level regex splits regardless of wider context."""
    is_visible = data - 0x21 < 0x5E
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_split, is_text_start = np.zeros((2, len(data) + 1), bool)
    is_text_start[offsets] = True
    is_split[1:-1] = (
        is_visible[:-1] & (is_space | is_newline)[1:]
        | is_letter[:-1] & is_period_or_comma[1:]
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:] & ~is_text_start[1:-1]
    return is_split | is_text_start


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id for a plain byte-level BPE covering all bytes, else None."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and config["normalizer"] is None
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in config["added_tokens"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    vocabulary = model["vocab"]
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )
