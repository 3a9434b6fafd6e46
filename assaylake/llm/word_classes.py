"""Exchange clustering: find the word classes that maximize a class bigram model's likelihood.

Spark holds the bigram counts and aggregates them, once per pass, into each word's counts of
preceding and following classes. These are sufficient to score every possible move of a word. As in
Uszkoreit and Brants (ACL 2008), each pass moves a subset of the words simultaneously.

`cluster_words` fits the classes in many cheap passes over a small vocabulary. `find_best_classes`
then scores any number of words against those classes on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assaylake.llm.batches import to_list_array, flatten_lists, lengths_to_segment_ids
from assaylake.scratch import materialize

# Word id of the token that marks the start and end of a text. The same class id is reserved for it.
BOUNDARY = 0


@dataclass(frozen=True)
class Clustering:
    """Class assignments and context counts for each word.

    `before` and `after` count how often a word precedes and follows each class. Occurrences where
    it follows itself are counted separately in `repeats`.
    """

    classes: np.ndarray
    before: np.ndarray
    after: np.ndarray
    repeats: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the matrix of class-to-class transition counts."""
        n_classes = self.before.shape[1]
        counts = np.diag(np.bincount(self.classes, self.repeats, n_classes))
        np.add.at(counts, self.classes, self.before)
        return counts

    def likelihood(self) -> float:
        """Return the `class_log_likelihood` of this clustering."""
        return class_log_likelihood(self.transitions())

    def exchange(self, words: np.ndarray) -> np.ndarray:
        """Return the assignments after independently moving each of `words` to its best class."""
        transitions = self.transitions()
        classes = self.classes.copy()
        for word in words:
            context = self.before[word], self.after[word], self.repeats[word]
            classes[word] = _best_class(transitions, classes[word], *context)
        return classes


def class_log_likelihood(transitions: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class transition counts."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def bigram_cells(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode both neighbours of each token as (key, cell) pairs.

    Key 2w holds the successors of word w, and key 2w + 1 holds its predecessors.
    """
    previous = np.roll(words, 1)
    return np.append(2 * previous, 2 * words + 1), np.append(words, previous)


def cluster_words(
    bigrams: DataFrame, n_words: int, n_classes: int, n_passes: int
) -> Clustering:
    """Cluster word ids 0 to `n_words` - 1 using the sparse counts of their `bigram_cells`.

    Simultaneous moves can conflict. A pass that does not improve the likelihood is rolled back,
    and subsequent passes move half as many words.
    """
    neighbours = materialize(bigrams)
    initial_classes = np.append(BOUNDARY, 1 + np.arange(n_words - 1) % (n_classes - 1))
    best = _count_contexts(neighbours, initial_classes, n_classes)
    seen_words = np.flatnonzero(best.before.sum(axis=1) + best.repeats)
    movable_words = seen_words[seen_words != BOUNDARY]
    n_subsets = 2
    for iteration in range(n_passes):
        classes = best.exchange(movable_words[iteration % n_subsets :: n_subsets])
        if np.array_equal(classes, best.classes):
            continue
        candidate = _count_contexts(neighbours, classes, n_classes)
        if candidate.likelihood() > best.likelihood():
            best = candidate
        else:
            n_subsets *= 2
    return best


def context_cells(
    words: np.ndarray, classes: np.ndarray, positions: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both neighbours of the tokens at `positions` as (word, cell) pairs.

    `positions` must not include the last token. The first `n_classes` cells index the following
    class and the next `n_classes` index the preceding class. The final cell marks an immediately
    repeated word, which is recorded only for the first token of the pair.
    """
    is_repeated = words[positions + 1] == words[positions]
    following = np.where(is_repeated, 2 * n_classes, classes[positions + 1])
    run_starts = positions[words[positions - 1] != words[positions]]
    return words[np.append(positions, run_starts)], np.append(
        following, n_classes + classes[run_starts - 1]
    )


def find_best_classes(
    words: DataFrame, contexts: DataFrame, transitions: np.ndarray
) -> DataFrame:
    """Return each `word`'s `best_class`, given its `word_class` and sparse `context_cells` counts."""
    n_classes = len(transitions)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, lengths = flatten_lists(batch["cells"])
            counts = np.zeros((batch.num_rows, 2 * n_classes + 1))
            counts[lengths_to_segment_ids(lengths), cells] = flatten_lists(
                batch["counts"]
            )[0]
            best_classes = [
                _best_class(
                    transitions, word_class, row[:n_classes], row[n_classes:-1], row[-1]
                )
                for word_class, row in zip(
                    batch["word_class"].to_pylist(), counts, strict=True
                )
            ]
            yield batch.select(["word"]).append_column(
                "best_class", pa.array(best_classes, pa.int32())
            )

    return (
        contexts.withColumnRenamed("key", "word")
        .join(words.select("word", "word_class"), "word")
        .mapInArrow(assign_classes, "word bigint, best_class int")
    )


def _best_class(
    transitions: np.ndarray,
    word_class: int,
    before: np.ndarray,
    after: np.ndarray,
    repeats: float,
) -> int:
    """Return the maximum-likelihood class for a word in `word_class`, holding other words fixed."""
    without_word = transitions.copy()
    without_word[word_class] -= before
    without_word[:, word_class] -= after
    without_word[word_class, word_class] -= repeats
    word_count = before.sum() + repeats
    class_counts = transitions.sum(axis=1)
    class_counts[word_class] -= word_count
    baseline = _x_log_x(without_word)
    within_class = without_word.diagonal()
    deltas = (
        _x_log_x(without_word + before)
        - baseline
        + _x_log_x(without_word.T + after)
        - baseline.T
    )
    gains = deltas.sum(axis=1) - deltas.diagonal()
    gains += _x_log_x(within_class + before + after + repeats) - baseline.diagonal()
    gains -= 2 * (_x_log_x(class_counts + word_count) - _x_log_x(class_counts))
    gains[BOUNDARY] = -np.inf
    return int(gains.argmax())


def _count_contexts(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    """Aggregate each word's neighbour counts by class, with an extra column for self-bigrams."""
    width = n_classes + 1

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbour_ids, lengths = flatten_lists(batch["cells"])
            counts, _ = flatten_lists(batch["counts"])
            rows = lengths_to_segment_ids(lengths)
            words = batch["key"].to_numpy() // 2
            columns = np.where(
                neighbour_ids == words[rows], n_classes, classes[neighbour_ids]
            )
            sums = np.bincount(rows * width + columns, counts, batch.num_rows * width)
            row_sums = to_list_array(sums, np.full(batch.num_rows, width))
            yield batch.select(["key"]).append_column("sums", row_sums)

    class_sums = neighbours.mapInArrow(
        sum_by_class, "key bigint, sums array<double>"
    ).toArrow()
    contexts = np.zeros((2, len(classes), width))
    sums, _ = flatten_lists(class_sums["sums"])
    words, sides = np.divmod(class_sums["key"].to_numpy(), 2)
    contexts[sides, words] = sums.reshape(-1, width)
    return Clustering(
        classes, contexts[0, :, :-1], contexts[1, :, :-1], contexts[0, :, -1]
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
