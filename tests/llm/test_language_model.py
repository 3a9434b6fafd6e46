"""Test the class-based language model: exact counts, normalization and held-out likelihood."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from assaylake.llm import language_model
from assaylake.llm.word_classes import BOUNDARY, Clustering, context_cells
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, tokenize_words

# Synthetic grammar: a sentence consists of one word from each class, in order.
WORD_CLASSES = [
    ("the", "a", "one"),
    ("cat", "dog", "owl", "hen"),
    ("runs", "sleeps", "waits"),
]
END_TOKEN = None


def random_sentences(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n) for words in WORD_CLASSES)


@pytest.fixture(scope="module")
def training_texts() -> list:
    rng = random.Random(5)
    return [
        *(random_sentences(rng, 8) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        random_text(rng, 40),
    ]


@pytest.fixture(scope="module")
def model(documents, training_texts):
    docs = documents(enumerate(training_texts))
    return language_model.train(
        docs, n_classes=5, n_passes=16, n_seed_words=12, lexicon_size=12
    )


def test_clusters_words_by_part_of_speech(model):
    classes = [set(model.classes_of(" ".join(words))) for words in WORD_CLASSES]
    assert list(map(len, classes)) == [1, 1, 1] and len(set.union(*classes)) == 3


@pytest.mark.parametrize("lexicon_size", [0, 25, 1000])
def test_classifies_non_seed_words_by_context(documents, lexicon_size):
    # These words share a suffix, so their suffix pool cannot distinguish their classes.
    rare_words = [[f"{group[0]}{i}ish" for i in range(10)] for group in WORD_CLASSES]
    word_groups = list(zip(WORD_CLASSES, rare_words, strict=True))
    rng = random.Random(17)
    texts = [
        " ".join(rng.choice(group[rng.random() < 0.15]) for group in word_groups * 10)
        for _ in range(300)
    ]
    texts += [None, "the0ish the0ish the0ish seldom"]
    model = language_model.train(
        documents(enumerate(texts)),
        5,
        n_passes=16,
        n_seed_words=10,
        lexicon_size=lexicon_size,
    )
    words = sorted({word for text in texts for word in tokenize_words(text)})
    classes = dict(zip(words, model.classes_of(" ".join(words)), strict=True))
    rare_classes = [{classes[word] for word in group} for group in rare_words]
    assert len(set.union(*rare_classes)) == sum(map(len, rare_classes))

    transition_counts = np.zeros((5, 5))
    for text in texts:
        for transition in pairwise(
            [BOUNDARY, *map(classes.get, tokenize_words(text)), BOUNDARY]
        ):
            transition_counts[transition] += 1
    assert model.transitions == pytest.approx(
        language_model._smooth_transitions(transition_counts)
    )

    word_counts = Counter(
        word for text in texts for word in [*tokenize_words(text), END_TOKEN]
    )
    log_transitions = np.log10(model.transitions / model.class_mass)
    for row in language_model.score_documents(
        documents(enumerate(texts)), model
    ).collect():
        tokens = tokenize_words(texts[row.doc_id])
        transitions = pairwise([BOUNDARY, *map(classes.get, tokens), BOUNDARY])
        log_counts = sum(
            math.log10(word_counts[token] + 1) for token in [*tokens, END_TOKEN]
        )
        assert row.score == pytest.approx(
            log_counts + sum(log_transitions[t] for t in transitions)
        )


def test_class_join_needed_only_for_reassigned_words_outside_lexicon(frame):
    hashes, pools, _ = language_model.tokenize(pa.array(["listed stray pooled unseen"]))
    entries = zip(
        hashes[:3].tolist(), (90, 30, 2), (2, 2, 1), (True, True, False), strict=True
    )
    vocabulary = frame(
        "word bigint, n bigint, word_class int, is_stray boolean", list(entries)
    )
    lexicon = language_model._build_lexicon(
        vocabulary, 1, np.ones(language_model.N_POOLS + 1, int)
    )
    needs_join = lexicon.is_unsure(hashes, lexicon.look_up(hashes, pools)[1])
    assert needs_join.tolist() == [False, True, False, False, False]


def test_repeated_word_bigram_is_counted_once():
    words = np.array([7, 7, 8, 0])
    classes = np.array([1, 1, 2, BOUNDARY])
    keys, cells = context_cells(words, classes, np.array([0, 1]), n_classes=3)
    assert (keys.tolist(), cells.tolist()) == ([7, 7, 7], [6, 2, 3 + BOUNDARY])


def test_next_token_probabilities_sum_to_one(model, training_texts):
    counts = Counter(word for text in training_texts for word in tokenize_words(text))
    mass = (
        np.bincount(
            model.classes_of(" ".join(counts)), [n + 1 for n in counts.values()], 5
        )
        + 1
    )
    mass[BOUNDARY] = len(training_texts) + 1
    assert model.transitions @ (mass / model.class_mass) == pytest.approx(np.ones(5))


def test_scores_match_per_token_sum(model, documents, training_texts, as_if_large):
    counts = Counter(
        word for text in training_texts for word in [*tokenize_words(text), END_TOKEN]
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    rng = random.Random(6)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                training_texts[-1],
                random_text(rng, 20_000),
                random_sentences(rng, 3),
            ]
        )
    ]
    rows += [rows[-1], (None, "the owl")]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[word] for word in [*tokenize_words(text), END_TOKEN]]
        log_counts = sum(math.log10(n + 1) for n in freqs)
        transitions = pairwise([BOUNDARY, *model.classes_of(text or ""), BOUNDARY])
        score = log_counts + sum(
            np.log10(model.transitions[t] / model.class_mass[t[1]]) for t in transitions
        )
        base_score = log_counts - len(freqs) * math.log10(
            counts.total() + len(counts) + 1
        )
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                base_score,
                score,
                0.1 ** (score / len(freqs)),
            )
        )
    actual = collect_sorted_rows(language_model.score_documents(documents(rows), model))
    assert actual == [pytest.approx(row) for row in in_order(expected)]


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(
    model, documents
):
    text = random_sentences(random.Random(7), 30)
    docs = documents([(1, text), (2, " ".join(reversed(text.split())))])
    original_doc, reversed_doc = sorted(
        language_model.score_documents(docs, model).collect()
    )
    assert original_doc.score > original_doc.base_score + 0.3 * original_doc.n_tokens
    assert (
        reversed_doc.score < reversed_doc.base_score
        and reversed_doc.perplexity > 10 * original_doc.perplexity
    )


def test_exchange_selects_maximum_likelihood_class():
    rng = np.random.default_rng(8)
    tokens = rng.integers(0, 9, 300)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())

    def build_clustering(classes: np.ndarray) -> Clustering:
        one_hot = np.eye(4)[classes]
        return Clustering(
            classes,
            off_diagonal @ one_hot,
            off_diagonal.T @ one_hot,
            bigrams.diagonal(),
        )

    initial_classes = np.append(BOUNDARY, rng.integers(1, 4, 8))
    for word in range(1, 9):
        candidates = [
            build_clustering(np.where(np.arange(9) == word, target, initial_classes))
            for target in (1, 2, 3)
        ]
        actual = build_clustering(
            build_clustering(initial_classes).exchange(np.array([word]))
        )
        assert actual.likelihood() == pytest.approx(
            max(c.likelihood() for c in candidates)
        )


def test_model_trained_on_empty_corpus_can_score(documents):
    model = language_model.train(documents([]))
    (row,) = language_model.score_documents(documents([(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert language_model.score_documents(documents([]), model).isEmpty()
