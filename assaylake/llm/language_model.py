"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Both factors are smoothed,
so every text has a finite perplexity. Word counts and classes are stored in a DataFrame that stays
distributed regardless of vocabulary size.

Classes are initialized by clustering the most frequent words individually and all other words in
pools, which are hash buckets of their suffixes. Each pooled word is then reassigned to its best
class. Only out-of-vocabulary words and words too rare to have informative contexts default to
their pool's class.

Words are split on ASCII whitespace, with A-Z lowercased, and identified by 64-bit hashes.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.batches import (
    to_list_array,
    lengths_to_segment_ids,
    count_partial,
    chunk_text_batches,
)
from assaylake.llm.bloom import BloomFilter, build_bloom_filter
from assaylake.llm.documents import doc_id, text
from assaylake.llm.sparse_counts import count_cells
from assaylake.llm.word_classes import (
    BOUNDARY,
    Clustering,
    bigram_cells,
    class_log_likelihood,
    cluster_words,
    context_cells,
    find_best_classes,
)
from assaylake.llm.words import WHITESPACE, Words
from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

SUFFIX_BYTES = 3
N_POOLS = 4096

_END_TOKEN_HASH = 0
_UNRESOLVED_SCHEMA = "unsure array<struct<position: int, word: bigint, pooled: int, previous: int, next: int>>"


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and pool, and each text's token count, including its end token."""
    words = Words(texts, WHITESPACE)
    pools = (1 + words.endings(SUFFIX_BYTES) % N_POOLS).astype(np.int32)
    ends = words.offsets[1:]
    hashes = np.insert(words.hashes, ends, _END_TOKEN_HASH)
    return hashes, np.insert(pools, ends, BOUNDARY), words.counts + 1


@dataclass(frozen=True)
class Lexicon:
    """The `hashes`, `counts` and `labels` of frequent words, held in memory by every task.

    Other words fall back to `pool_labels`, which is correct unless the word was reassigned from its
    pool's class; `strays` is a Bloom filter of those words. A label is a class or, during class
    initialization, a clustering unit: the boundary, a pool, or a seed word (numbered after the
    pools).
    """

    hashes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    pool_labels: np.ndarray
    strays: BloomFilter

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def look_up(
        self, hashes: np.ndarray, pools: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's label and count. The count is 0 for tokens not in the lexicon."""
        indices = self._index.get_indexer(hashes)
        labels = np.where(
            indices < 0, self.pool_labels[pools], np.append(self.labels, 0)[indices]
        )
        return labels.astype(np.int32), np.append(self.counts, 0)[indices]

    def is_unsure(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Flag tokens that may have been reassigned and so need a lookup in the full vocabulary."""
        is_unresolved = np.zeros(len(hashes), bool)
        missing_indices = np.flatnonzero(counts == 0)
        is_unresolved[missing_indices[self.strays.find(hashes[missing_indices])]] = True
        return is_unresolved


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model over `n_types` distinct words.

    `vocabulary` holds each hashed `word`, its count `n`, its `word_class` and `is_stray`, which is
    true if that class differs from its pool's. `transitions` holds P(class | previous class). A
    word seen n times has P(word | class) = (n + 1) / `class_mass`, which reserves one pseudocount
    for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    transitions: np.ndarray
    class_mass: np.ndarray

    def classes_of(self, sentence: str) -> list[int]:
        """Return the class of each word in `sentence`, for inspecting the model."""
        hashes, pools, _ = tokenize(pa.array([sentence]))
        query_words = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": hashes})
        )
        entries = self.vocabulary.join(query_words, "word", "left_semi")
        class_by_word = dict(entries.select("word", "word_class").collect())
        return list(
            map(
                class_by_word.get,
                hashes[:-1].tolist(),
                self.lexicon.pool_labels[pools].tolist(),
            )
        )


def train(
    docs: DataFrame,
    n_classes: int = 32,
    n_passes: int = 10,
    n_seed_words: int = 2048,
    min_own_count: int = 20,
    lexicon_size: int = 1 << 18,
) -> ClassModel:
    """Train a model on all words in `docs`. A null text contributes only its end token.

    Words that occur at least `min_own_count` times are assigned a class from their own contexts:
    the top `n_seed_words` over `n_passes` passes, and the rest in a final pass that is rolled back
    if it lowers the likelihood. `lexicon_size` limits the number of words tasks hold in memory; the
    rest are resolved with a join, with the same results. Duplicate rows are counted each time.
    Empty input produces a model with an empty vocabulary.
    """
    if n_classes < 2:
        raise ValueError(
            "a model needs a class for the end token and at least one for words"
        )
    texts = docs.select(text())
    word_counts = materialize(_count_words(texts))
    is_eligible = (F.col("n") >= min_own_count) & (F.col("pool") != BOUNDARY)
    units, clustering = _cluster_seed_words(
        texts, word_counts.where(is_eligible), n_seed_words, n_classes, n_passes
    )
    pool_classes = clustering.classes[units.pool_labels]
    seed_classes = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "word": units.hashes,
                "seeded": clustering.classes[units.labels].astype(np.int32),
            }
        )
    )
    pool_class = _array_literal(pool_classes, "int")[F.col("pool")]
    initial_vocabulary = word_counts.join(
        F.broadcast(seed_classes), "word", "left"
    ).withColumn("word_class", F.coalesce("seeded", pool_class))
    candidates = initial_vocabulary.where(is_eligible & F.col("seeded").isNull())
    best_classes = find_best_classes(
        candidates,
        _count_contexts(texts, candidates, units, clustering),
        clustering.transitions(),
    )

    def materialize_vocabulary(
        words: DataFrame, word_class: Column
    ) -> tuple[DataFrame, Lexicon]:
        is_reassigned = (word_class != pool_class).alias("is_stray")
        df = materialize(
            words.select("word", "n", word_class.alias("word_class"), is_reassigned)
        )
        return df, _build_lexicon(df, lexicon_size, pool_classes)

    updated_vocabulary = initial_vocabulary.join(best_classes, "word", "left")
    vocabulary, lexicon = materialize_vocabulary(
        updated_vocabulary, F.coalesce("best_class", "word_class")
    )
    transitions = _count_transitions(texts, vocabulary, lexicon, n_classes)
    if class_log_likelihood(transitions) < clustering.likelihood():
        vocabulary, lexicon = materialize_vocabulary(
            initial_vocabulary, F.col("word_class")
        )
        transitions = clustering.transitions()

    n_types, n_tokens = np.zeros((2, n_classes), np.int64)
    for class_id, *sizes in (
        vocabulary.groupBy("word_class").agg(F.count("*"), F.sum("n")).collect()
    ):
        n_types[class_id], n_tokens[class_id] = sizes
    class_mass = n_tokens + n_types + 1
    class_mass[BOUNDARY] = n_tokens[BOUNDARY] + 1
    totals = int(n_tokens.sum()), int(n_types.sum())
    return ClassModel(
        vocabulary, *totals, lexicon, _smooth_transitions(transitions), class_mass
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the model's log10 probability of the full text, including its end token. `base_score`
    is the equivalent under an add-one unigram model. A null or empty text consists of only the end
    token. Each row is scored on its own text, even if its ID is null or duplicated.
    """
    lexicon = model.lexicon
    n_classes = len(model.transitions)
    log_transitions = np.log10(model.transitions / model.class_mass).ravel()

    def score_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            hashes, pools, n_tokens = tokenize(chunk["text"])
            token_classes, counts = lexicon.look_up(hashes, pools)
            row_indices = lengths_to_segment_ids(n_tokens)
            is_rare = counts == 0
            is_unresolved = lexicon.is_unsure(hashes, counts)
            transition_ids, is_resolved, unresolved = _steps(
                hashes, token_classes, is_unresolved, n_classes
            )
            n_unresolved = np.bincount(
                row_indices[is_unresolved], minlength=chunk.num_rows
            )
            n_rare = np.bincount(row_indices[is_rare], minlength=chunk.num_rows)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_tokens,
                    "steps": np.bincount(
                        row_indices, log_transitions[transition_ids] * is_resolved
                    ),
                    "counts": np.bincount(row_indices, np.log10(counts + 1)),
                    "n_frequent": n_tokens - n_rare,
                    "rare": to_list_array(hashes[is_rare], n_rare),
                    "unsure": to_list_array(unresolved, n_unresolved),
                }
            )

    sums_schema = "n_tokens bigint, steps double, counts double, n_frequent bigint"
    partial_scores = materialize(
        docs.select(doc_id(), text())
        .mapInArrow(
            score_in_memory,
            f"doc_id bigint, {sums_schema}, rare array<bigint>, {_UNRESOLVED_SCHEMA}",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    log_lookup = _array_literal(log_transitions, "double")
    transition_score = log_lookup[F.col("step")] + F.coalesce(
        log_lookup[F.col("next_step")], F.lit(0.0)
    )
    unresolved_scores = (
        _resolve_transitions(partial_scores, model.vocabulary, n_classes)
        .groupBy("row")
        .agg(F.sum(transition_score).alias("unsure_steps"))
    )
    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    rare_scores = (
        lookup_join(rare_words, model.vocabulary.select("word", "n"), ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"),
        )
    )
    log_counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    log_total = float(np.log10(model.n_tokens + model.n_types + 1))
    score = log_counts + F.col("steps") + F.coalesce("unsure_steps", F.lit(0.0))
    joined_scores = partial_scores.join(rare_scores, "row", "left").join(
        unresolved_scores, "row", "left"
    )
    return joined_scores.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _cluster_seed_words(
    texts: DataFrame, words: DataFrame, n_seed_words: int, n_classes: int, n_passes: int
) -> tuple[Lexicon, Clustering]:
    """Cluster the pools and the most frequent `words`, returning the unit lexicon and clustering."""
    seed_words = _get_most_frequent_words(words, n_seed_words)
    pool_units, seed_units = np.split(
        np.arange(1 + N_POOLS + seed_words.num_rows), [1 + N_POOLS]
    )
    empty_filter = BloomFilter(np.zeros(1, np.int64))
    units = Lexicon(
        seed_words["word"].to_numpy(),
        seed_words["n"].to_numpy(),
        seed_units,
        pool_units,
        empty_filter,
    )

    def extract_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunk_text_batches(batches):
            yield bigram_cells(units.look_up(*tokenize(chunk["text"])[:2])[0])

    n_units = len(pool_units) + len(seed_units)
    return units, cluster_words(
        count_cells(texts, extract_bigrams, n_units), n_units, n_classes, n_passes
    )


def _count_contexts(
    texts: DataFrame, words: DataFrame, units: Lexicon, clustering: Clustering
) -> DataFrame:
    """Count the initial classes adjacent to each of `words` and to Bloom filter false positives."""
    word_filter = build_bloom_filter(words.select("word"))
    classes = clustering.classes
    n_classes = clustering.before.shape[1]

    def extract_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunk_text_batches(batches):
            hashes, pools, _ = tokenize(chunk["text"])
            token_classes = classes[units.look_up(hashes, pools)[0]]
            indices = word_filter.find(hashes)
            yield context_cells(
                hashes, token_classes, indices[pools[indices] != BOUNDARY], n_classes
            )

    return count_cells(texts, extract_contexts, 2 * n_classes + 1)


def _build_lexicon(
    vocabulary: DataFrame, max_size: int, pool_classes: np.ndarray
) -> Lexicon:
    """Build a lexicon of up to `max_size` frequent words, with a filter of other reassigned words."""
    frequent_words = _get_most_frequent_words(vocabulary.drop("is_stray"), max_size)
    hashes, counts, classes = (column.to_numpy() for column in frequent_words.columns)
    is_rare = F.col("n") < int(counts[-1]) if len(counts) else F.lit(True)
    reassigned_words = vocabulary.where(F.col("is_stray") & is_rare).select("word")
    return Lexicon(
        hashes, counts, classes, pool_classes, build_bloom_filter(reassigned_words)
    )


def _count_transitions(
    texts: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, n_classes: int
) -> np.ndarray:
    """Count class-to-class transitions across all texts, using the classes in `vocabulary`."""

    def count_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            hashes, pools, _ = tokenize(chunk["text"])
            token_classes, counts = lexicon.look_up(hashes, pools)
            is_unresolved = lexicon.is_unsure(hashes, counts)
            transition_ids, is_resolved, unresolved = _steps(
                hashes, token_classes, is_unresolved, n_classes
            )
            resolved_counts = np.bincount(transition_ids[is_resolved])
            columns = [
                to_list_array(values, [len(values)])
                for values in (resolved_counts, unresolved)
            ]
            yield pa.record_batch(columns, names=["settled", "unsure"])

    partial_counts = materialize(
        texts.mapInArrow(
            count_in_memory, f"settled array<bigint>, {_UNRESOLVED_SCHEMA}"
        ).withColumn("row", F.monotonically_increasing_id())
    )
    exploded_ids = F.explode(F.array_compact(F.array("step", "next_step")))
    transition_counts = partial_counts.select(
        F.posexplode("settled").alias("step", "n")
    ).union(
        _resolve_transitions(partial_counts, vocabulary, n_classes).select(
            exploded_ids, F.lit(1)
        )
    )
    transitions = np.zeros((n_classes, n_classes))
    for transition_id, count in transition_counts.groupBy("step").sum("n").collect():
        transitions.flat[transition_id] = count
    return transitions


def _steps(
    hashes: np.ndarray,
    token_classes: np.ndarray,
    is_unresolved: np.ndarray,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Return incoming transition IDs, a mask of those the lexicon resolves, and unresolved tokens.

    A transition ID (`step`) is the flat index of a (previous class, class) pair. Each unresolved
    token records the classes of its neighbors in the text, or null where a neighbor is also
    unresolved.
    """
    previous_classes = np.roll(token_classes, 1)
    is_end = token_classes == BOUNDARY
    follows_unresolved = np.roll(is_unresolved & ~is_end, 1)
    positions = np.flatnonzero(is_unresolved)
    unresolved = {
        "position": positions.astype(np.int32),
        "word": hashes[positions],
        "pooled": token_classes[positions],
        "previous": pa.array(
            previous_classes[positions], mask=follows_unresolved[positions]
        ),
        "next": pa.array(
            np.roll(token_classes, -1)[positions],
            mask=(np.roll(is_unresolved, -1) | is_end)[positions],
        ),
    }
    is_resolved = ~(is_unresolved | follows_unresolved)
    return (
        previous_classes * n_classes + token_classes,
        is_resolved,
        pa.record_batch(unresolved).to_struct_array(),
    )


def _resolve_transitions(
    df: DataFrame, vocabulary: DataFrame, n_classes: int
) -> DataFrame:
    """Return the incoming `step` and outgoing `next_step` of each `unsure` token in each `row`.

    `next_step` is null at the end of a text, or if the next token is also unresolved and so reports
    that transition as its own `step`.
    """
    reassigned_words = vocabulary.where("is_stray").select("word", "word_class")
    word_class = F.coalesce("word_class", "pooled")
    position_window = Window.partitionBy("row").orderBy("position")
    previous_class = F.coalesce("previous", F.lag(word_class).over(position_window))
    return lookup_join(
        df.select("row", F.inline("unsure")), reassigned_words, ["word"], "left"
    ).select(
        "row",
        (previous_class * n_classes + word_class).alias("step"),
        (word_class * n_classes + F.col("next")).alias("next_step"),
    )


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """Embed a small array in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct `word`, including the end token, with its `pool` and count `n`."""

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            hashes, pools, _ = tokenize(chunk["text"])
            yield pa.record_batch({"word": hashes, "pool": pools})

    return (
        texts.mapInArrow(
            lambda batches: count_partial(extract_tokens(batches)),
            "word bigint, pool int, n bigint",
        )
        .groupBy("word", "pool")
        .agg(F.sum("n").alias("n"))
    )


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` words, most frequent first. Ties are kept or dropped together."""
    # A corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram = (
        vocabulary.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    is_frequent = F.col("n") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    return (
        vocabulary.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Return transition probabilities smoothed toward the class marginals with a Dirichlet prior."""
    prior_weight = 4 * len(counts)
    marginals = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    return (counts + prior_weight * marginals) / (
        counts.sum(axis=1, keepdims=True) + prior_weight
    )
