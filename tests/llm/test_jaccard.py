"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import set_tiles
from assaylake.llm.jaccard import drop_near_duplicates, find_near_duplicates
from assaylake.llm.set_relations import BlockIndex, find_similar_sets
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    tokenize_words,
)


def is_similar(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    neighbors = {
        a: [
            b
            for b in shingles
            if a != b and is_similar(shingles[a], shingles[b], threshold)
        ]
        for a in shingles
    }
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [(i, len(shingles[i]), component_ids[i], len(neighbors[i])) for i, _ in rows]


def build_block_index(sets: list[set]) -> BlockIndex:
    return BlockIndex(
        np.array([x for s in sets for x in s]), np.array(list(map(len, sets)))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=7), min_size=1, max_size=15),
    st.integers(1, 20),
    st.sampled_from(["0.2", "0.5", "0.8", "0.85", "1"]).map(Fraction),
)
def test_pruning_preserves_all_matches(diffs, size, threshold):
    sets = [diff ^ set(range(size)) or {0} for diff in diffs]
    actual = dict(
        find_similar_sets(build_block_index(sets), np.ones(len(sets), bool), threshold)
    )
    for set_id, query_set in enumerate(sets):
        expected = [
            i for i, other in enumerate(sets) if is_similar(query_set, other, threshold)
        ]
        assert actual[set_id].tolist() == expected


def test_near_duplicates_reuse_single_index_probe(monkeypatch):
    index = build_block_index([set(range(100)) ^ {i, 100 + i} for i in range(50)])
    calls = []
    original_probe = index.probe
    monkeypatch.setattr(
        index, "probe", lambda *args: calls.append(args) or original_probe(*args)
    )
    actual = dict(find_similar_sets(index, np.ones(50, bool), Fraction("0.85")))
    assert (
        len(calls) == 1 and [len(matches) for matches in actual.values()] == [50] * 50
    )


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (2, "0.5")])
def test_clusters_and_link_counts_match_across_small_blocks(
    documents, as_if_large, width, threshold
):
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    prefix = random_text(rng, 60)
    edit_chain = [random_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base_text] * 60,
        *(f"{base_text} serial{i}" for i in range(40)),
        *(
            f"{base_text} {' '.join(f'own{i}-{n}' for n in range(20))}"
            for i in range(10)
        ),
        *(apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(120)),
        *(f"{prefix} {random_text(rng, rng.randint(1, 60))}" for _ in range(60)),
        # These have 20, 17 and 14 four-word shingles, so the first two are exactly 85% similar.
        *(" ".join(unique_words[:n]) for n in (23, 20, 17)),
        *("a a a a a a a", "A a a a", "a a a"),
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    rows += rows[:20]
    docs = documents([*rows, (None, "a a a")])
    result_df = find_near_duplicates(docs, width, float(threshold), block_shingles=5000)
    expected = [*brute_force(rows, width, Fraction(threshold)), (None, 1, None, 0)]
    assert collect_sorted_rows(result_df) == in_order(expected)


def test_large_near_duplicate_clusters_skip_tile_join(documents, monkeypatch):
    rng = random.Random(4)
    original_join_tiles = set_tiles._join_tiles
    member_counts = []

    def count_and_join(sets, members, threshold):
        member_counts.append(members.count())
        return original_join_tiles(sets, members, threshold)

    monkeypatch.setattr(set_tiles, "_join_tiles", count_and_join)
    template = random_text(rng, 20)
    article = random_text(rng, 300)
    texts = [
        *(f"{template} {i}" for i in range(2000)),
        *(apply_random_edits(rng, article, 2) for _ in range(3000)),
    ]
    result_df = find_near_duplicates(documents(enumerate(texts))).select(
        "component_id", "n_links"
    )
    assert collect_sorted_rows(result_df.distinct()) == [
        (0, 1999),
        (2000, 2999),
    ] and member_counts == [0]


def test_keeps_one_document_per_cluster(documents):
    text = random_text(random.Random(4), 20_000)
    expected = [
        (2, text),
        (2, text),
        (3, None),
        (4, None),
        (5, ""),
        (None, text),
        (7, "a"),
        (7, "b"),
    ]
    docs = documents([*expected, (8, text.upper()), (9, f"{text} and more")])
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == in_order(expected)


def test_empty_input_has_no_clusters(documents):
    assert find_near_duplicates(documents([])).isEmpty()
