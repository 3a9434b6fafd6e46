"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
import random

import pytest

from assaylake.llm.decontamination import (
    SHINGLE_WORDS,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id bigint, text string, doc_id string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(text: str | None, items: list[tuple], containment: float) -> tuple:
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        window = min(len(item), 10)
        width = min(window, SHINGLE_WORDS)
        for offset in range(len(item) - window + 1 if window else 0):
            shingles = [
                item[i : i + width] for i in range(offset, offset + window - width + 1)
            ]
            for start in range(len(words) - window + 1):
                n_matches = sum(
                    words[i : i + width] == s for i, s in enumerate(shingles, start)
                )
                if n_matches >= math.ceil(containment * len(shingles)):
                    matched_positions.update(range(start, start + window))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize("containment", [1.0, 0.4])
def test_find_contamination_matches_brute_force(
    documents, frame, as_if_large, containment
):
    rng = random.Random(11)
    long_item = random_text(rng, 25)
    short_item = random_text(rng, 10)
    items = [
        (2, long_item),
        (10, long_item),
        (2, long_item),
        (3, short_item),
        (4, "Été!"),
        (5, "b c"),
        (6, "p q r s t"),
    ]
    items += [(7, None), (8, "?!"), (None, "no id"), (9, "ha " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            long_item,
            long_item.upper().replace(" ", ",\n"),
            f"{random_text(rng, 3000)} {short_item}",
        ),
        *(" ".join(long_item.split()[3 : 3 + n]) for n in (9, 10, 11)),
        *(
            f"{random_text(rng, 5)} {apply_random_edits(rng, long_item, 2)} {short_item} b"
            for _ in range(20)
        ),
        *("c p q r s", "t p q r s t", "ha " * 9, "ha " * 40, "no id"),
        *[f"{short_item} x {short_item}"] * 30,
    ]
    rows = [
        *enumerate(texts),
        (None, short_item),
        (15, long_item),
        (15, "a clean text"),
    ]
    benchmark = frame(ITEMS_SCHEMA, [(*item, "extra") for item in items])
    actual = [
        (
            doc_id,
            n_words,
            n_matched,
            [pos for span in spans for pos in range(*span)],
            item_ids,
        )
        for doc_id, n_words, n_matched, spans, item_ids in find_contamination(
            documents(rows), benchmark, containment=containment
        ).collect()
    ]
    assert in_order(actual) == in_order(
        (i, *brute_force(t, items, containment)) for i, t in rows
    )


def test_drops_only_contaminated_rows(documents, frame):
    clean_rows = [
        (1, None),
        (2, "the question"),
        (None, "the"),
        (3, "answer"),
        (3, "answer"),
    ]
    docs = documents([*clean_rows, (None, "The answer."), (2, "the answer " * 30_000)])
    result_df = drop_contaminated(
        docs, frame("item_id string, text string", [("q1", "the answer")])
    )
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == in_order(
        clean_rows
    )


def test_handles_empty_benchmark_or_corpus(documents, frame):
    result_df = find_contamination(documents([(1, "a b")]), frame(ITEMS_SCHEMA, []))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [])]
    assert find_contamination(
        documents([]), frame(ITEMS_SCHEMA, [(1, "a", None)])
    ).isEmpty()
