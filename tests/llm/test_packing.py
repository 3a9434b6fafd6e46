"""Tests for tokenization, best-fit packing and the text-to-sequence round trip."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaylake.llm import packing
from assaylake.llm.tokenizing import Encoder
from tests.llm.texts import EDGE_CASE_TEXTS, random_text

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "the",
    "é",
    "😀",
    "'s",
    "'",
    "12",
    ".",
    "\x00",
]
TEXTS = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
    "".join
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(Tokenizer.from_file(tokenizer_file(name)).to_str())
    encode = reference_encoder(tokenizer_file(name))

    @settings(deadline=None, max_examples=400)
    @given(st.lists(st.none() | TEXTS, min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(encode, texts))

    assert_token_ids_match()


@settings(deadline=None)
@given(st.integers(1, 17), st.data())
def test_best_fit_assigns_each_piece_to_fullest_window_that_fits(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=40))
    free_space = []
    for length, (window, offset) in zip(
        lengths, packing.pack_best_fit(lengths, capacity), strict=True
    ):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        assert (
            free_space[window]
            == min(free for free in free_space if free >= length)
            == capacity - offset
        )
        free_space[window] -= length


def test_every_token_is_packed_exactly_once(documents, cluttered, as_if_large):
    rng = random.Random(16)
    window = 96
    encode = reference_encoder(tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 95,
        " a" * 96,
        *(random_text(rng, rng.randint(1, 90)) for _ in range(900)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    pieces_df = cluttered(
        packing.split_into_pieces(documents(rows), tokenizer_file(), 1, window)
    )
    packed_df = packing.pack_pieces(pieces_df, window, group_pieces=700)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, window).collect()
    }

    actual, token_counts = Counter(), Counter()
    for piece in packed_df.orderBy("offset").collect():
        assert (
            piece.offset == token_counts[piece.sequence_id] and piece.group == "extra"
        )
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :]
        actual[
            piece.doc_id, piece.start, piece.doc_tokens, tuple(ids[: piece.length])
        ] += 1
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + window]))
        for doc_id, ids in ((doc_id, [*encode(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), window)
    )
    for sequence_id, n_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[n_tokens:].tolist()
        assert padding == [7] * (0 if n_tokens.bit_count() == 1 else window - n_tokens)
    assert max(
        token_counts.values()
    ) <= window and token_counts.total() > 0.97 * window * len(token_counts)


def test_packing_accepts_empty_input_and_rejects_oversized_pieces(documents, frame):
    assert packing.pack_pieces(
        packing.split_into_pieces(documents([]), tokenizer_file(), 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="pieces must have"):
        packing.pack_pieces(
            frame("doc_id bigint, start bigint, length bigint", [(1, 0, 9)]), 8
        )
