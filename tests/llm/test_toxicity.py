"""Tests for the toxicity classifier on synthetic text, using nonsense words as toxic terms."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from assaylake.llm import toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, random_text

LABELS_SCHEMA = "doc_id bigint, toxic int, text string"


def add_toxic_words(rng: random.Random, text: str) -> str:
    return f"{text} zorg{random_text(rng, 1)} {random_text(rng, 3)} blurf{random_text(rng, 1)}"


@pytest.fixture(scope="module")
def model(documents, frame):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 300)) for _ in range(400)]
    texts[::8] = [add_toxic_words(rng, text) for text in texts[::8]]
    labels = [(i, int(i % 8 == 0 or i >= 400), "extra") for i in range(600)]
    # A third of the rows are duplicates of one toxic text; some labels are null or duplicated.
    docs = documents(
        [*enumerate(texts + [texts[0]] * 200), (None, "zorg"), (700, None)]
    )
    edge_case_labels = [(None, 1, None), (700, None, None), labels[0]]
    return toxicity.train(docs, frame(LABELS_SCHEMA, labels + edge_case_labels))


def test_counts_distinct_character_ngrams_per_text():
    texts = ["Ababab cd", "", None, "é😀", "ababab\ncd", "abcdefghijk"]
    row_indices, ngrams, counts = toxicity.count_ngrams(pa.array(texts))
    for row_index, text in enumerate(texts):
        words = [f" {word} " for word in (text or "").lower().split()]
        expected_counts = Counter(
            w[i : i + n]
            for w in words
            for n in range(3, 9)
            for i in range(len(w) - n + 1)
        )
        sublinear_tf = sorted(1 + math.log(n) for n in expected_counts.values())
        assert sorted(counts[row_indices == row_index]) == pytest.approx(sublinear_tf)
    assert ngrams[row_indices == 0].tolist() == ngrams[row_indices == 4].tolist()


def test_features_are_scaled_by_their_log_count_ratio(model):
    stem_ngrams = set(toxicity.count_ngrams(pa.array(["zorg"]))[1]) & set(model.ngrams)
    ratios = dict(zip(model.ngrams, model.ratios, strict=True))
    # The stem occurs in all 50 distinct toxic texts and no clean text, with a prior of 1/401.
    # Exclude n-grams whose hash collides with a non-toxic n-gram, as their ratio differs.
    toxic_ngrams = stem_ngrams - set(
        toxicity.count_ngrams(pa.array([random_text(random.Random(1), 60_000)]))[1]
    )
    assert len(stem_ngrams) == 6 and [
        ratios[ngram] for ngram in toxic_ngrams
    ] == pytest.approx([math.log(402)] * 5)


def test_classifies_unseen_texts_regardless_of_length(model, documents):
    rng = random.Random(2)
    clean_texts = [random_text(rng, n) for n in [*range(3, 300, 10), 30_000]]
    texts = clean_texts + [add_toxic_words(rng, text).upper() for text in clean_texts]
    scored = sorted(
        toxicity.score_documents(documents(enumerate(texts)), model).collect()
    )
    assert [row.predicted for row in scored] == [0] * len(clean_texts) + [1] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(model, documents):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kalo"),
        (50, "mine"),
        (50, "mine"),
    ]
    docs = documents([*clean_rows, (None, "zorgka blurfmi")])
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(
        clean_rows
    )


def test_training_sample_is_capped_and_single_class_yields_constant_score(
    documents, frame
):
    docs = documents((i, f"text {i}") for i in range(200))
    model = toxicity.train(
        docs, frame(LABELS_SCHEMA, [(i, 0, None) for i in range(200)]), max_examples=9
    )
    scores = {row.score for row in toxicity.score_documents(docs, model).collect()}
    assert list(scores) == [pytest.approx(0.5 / (0.5 + 9 + 1))]


def test_model_trained_without_labels_drops_no_documents(documents, frame):
    model = toxicity.train(documents([]), frame(LABELS_SCHEMA, []))
    assert toxicity.drop_toxic(documents([(1, "zorg")]), model).count() == 1
    assert toxicity.score_documents(documents([]), model).isEmpty()
