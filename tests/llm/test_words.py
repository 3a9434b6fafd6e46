"""Tests for the vectorized word tokenizer and the Bloom filter."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.llm.batches import chunk_text_batches
from assaylake.llm.bloom import build_bloom_filter
from assaylake.llm.words import NON_ALPHANUMERIC, WHITESPACE, Words
from tests.llm.texts import tokenize_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "abcdefgh", "\x00", " ", "\n", "_", "7", "\u00a0"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
SEPARATOR_PATTERNS = [
    (WHITESPACE, r"[^\x20\x09-\x0D]+"),
    (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.sampled_from(SEPARATOR_PATTERNS))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width, separator_spec):
    separators, pattern = separator_spec
    words = Words(pa.array(["cut off", *texts], pa.string())[1:], separators)
    expected = [
        tokens[i : i + width]
        for tokens in (tokenize_words(text, pattern) for text in texts)
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    starts, _ = words.windows(width)
    assert (
        words.spell(starts, np.minimum(words.remaining[starts], width)).to_pylist()
        == expected
    )
    shingles = list(map(tuple, expected))
    hashes = words.shingles(width)[starts].tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * 100, None, "y" * 5000, *["z" * 100] * 50]
    chunks = list(chunk_text_batches([pa.record_batch({"text": texts})], n_bytes=1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 7


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    bloom = build_bloom_filter(keys_df.filter("id < 1000").select("key"))
    matched_indices = bloom.find(keys_df.toArrow()["key"].to_numpy()).tolist()
    assert matched_indices[:1000] == list(range(1000)) and len(matched_indices) < 1020
