"""Toxicity scoring with a linear classifier on naive Bayes-weighted character n-grams.

Each feature is the sublinear term frequency, 1 + ln n, of a hashed within-word n-gram, multiplied
by its log-count ratio between toxic and clean examples (Wang and Manning, ACL 2012). Only n-grams
associated with toxicity are used, and features are not normalized by text length, so padding an
insult with harmless text does not dilute its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.llm.batches import (
    to_list_array,
    lengths_to_segment_ids,
    chunk_text_batches,
)
from assaylake.llm.documents import doc_id, doc_key, text
from assaylake.scratch import materialize

NGRAM_LENGTHS = range(3, 9)
HASH_BITS = 22
THRESHOLD = 0.5

# Feature selection: an n-gram must occur in several toxic texts, have a high log-count ratio and
# pass a G-test at the 2.5% significance level.
MIN_TOXIC_TEXTS = 2
MIN_LOG_RATIO = 1.0
MIN_EVIDENCE = 5.02

# Limits a chunk to 1,024 texts, so a row index and an n-gram hash can be packed into 32 bits.
_CHUNK_BYTES = 1 << 16
_FIT_TASKS = 8


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-gram hashes and sublinear term frequencies, sorted by row and hash.

    Counting is case-insensitive. Whitespace may start or end an n-gram but never occurs inside one.
    """
    lowered = pc.utf8_lower(texts).fill_null("").to_pylist()
    padded = "".join(f" {value} " for value in lowered)
    codes = np.maximum(np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" "))
    row_bits = (
        lengths_to_segment_ids([len(value) + 2 for value in lowered]).astype(np.uint32)
        << HASH_BITS
    )
    hashes = np.ones(len(codes) + 1, np.uint32)
    in_word = np.ones(len(codes) + 1, bool)
    packed_keys = [np.empty(0, np.uint32)]
    for length in range(1, min(max(NGRAM_LENGTHS), len(codes)) + 1):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length - 1 :]) * 0x9E3779B1
        in_word = in_word[:-1] & (length < 3 or codes[length - 2 : -1] != ord(" "))
        if length in NGRAM_LENGTHS:
            packed_keys.append(
                (row_bits[: len(hashes)] | hashes >> 32 - HASH_BITS).compress(in_word)
            )
    pairs, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        pairs >> HASH_BITS,
        pairs & (1 << HASH_BITS) - 1,
        1 + np.log(counts, dtype=np.float32),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: selected `ngrams` hashes, their log-count `ratios` and classifier `weights`."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: Column) -> Column:
        """Return each full text's toxicity probability. Null and empty texts use the intercept only."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coefficients = np.zeros(1 << HASH_BITS, np.float32)
            coefficients[self.ngrams] = self.ratios * self.weights
            for batch in batches:
                margins = [np.empty(0)]
                for chunk in chunk_text_batches(
                    [pa.record_batch({"text": batch})], _CHUNK_BYTES
                ):
                    rows, ngrams, counts = count_ngrams(chunk["text"])
                    margins.append(
                        np.bincount(rows, coefficients[ngrams] * counts, chunk.num_rows)
                    )
                yield pa.array(
                    0.5 + 0.5 * np.tanh((np.concatenate(margins) + self.intercept) / 2)
                )

        return toxicity(texts)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_features: int = 1 << 15,
    regularization: float = 3e-4,
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Texts are deduplicated so that a large group of copies cannot dominate training, then sampled
    by hash down to `max_examples` if needed. Rows with a null id or label are ignored. If either
    class has no examples, the model predicts the smoothed toxic rate for every text, which is
    below the threshold when the training set is empty.
    """
    selected = _select_examples(docs, labels, max_examples)
    class_counts = dict(selected.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    examples = (
        docs.select(doc_key(), text()).join(F.broadcast(selected), "doc").drop("doc")
    )
    ngrams, ratios = _log_count_ratios(examples, n_clean, n_toxic, max_features)
    if not (n_clean and n_toxic and len(ngrams)):
        return ToxicityModel(
            ngrams, ratios, 0 * ratios, np.log((n_toxic + 0.5) / (n_clean + 1))
        )
    # Standardization would undo the log-count ratio scaling.
    classifier = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=60
    )
    fitted = classifier.fit(
        materialize(_vectorize_examples(examples, ngrams, ratios)).coalesce(_FIT_TASKS)
    )
    return ToxicityModel(
        ngrams, ratios, fitted.coefficients.toArray(), fitted.intercept
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including rows with a null id.

    `predicted` is 1 when the score is at or above the threshold.
    """
    scored = docs.select(doc_id(), model.score(text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(text()) < THRESHOLD)


def _select_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `doc` and `label` of up to `max_examples` deduplicated labelled texts."""
    doc_labels = labels.select(doc_id(), F.col("toxic").cast("int").alias("label"))
    deduplicated = materialize(
        docs.select(doc_id(), doc_key(), F.xxhash64(text()).alias("draw"))
        .join(doc_labels.filter(F.col("label").isin(0, 1)).distinct(), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("doc").alias("doc"))
    )
    # Downsample first to bound the number of rows sent to the task that applies the limit.
    fraction = 2 * max_examples / max(deduplicated.count(), 1)
    sampled = deduplicated.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    return materialize(
        sampled.orderBy("draw", "label").limit(max_examples).drop("draw")
    )


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic n-grams by G-statistic, sorted by hash, and their smoothed log ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << HASH_BITS, np.int32)
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            rows, ngrams, _ = count_ngrams(chunk["text"])
            np.add.at(
                counts,
                (chunk["label"].to_numpy() << HASH_BITS)[rows] + ngrams,
                np.int32(1),
            )
        clean, toxic = counts.reshape(2, -1)
        seen = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"ngram": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    def g_test_term(observed: Column, n_examples: int) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * n_examples / (n_clean + n_toxic)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    # Smooth with one pseudo-count per n-gram, split between the classes in proportion to size.
    prior = 1 / (n_clean + n_toxic + 1)
    toxic_rate = F.col("toxic") / max(n_toxic, 1) + prior
    clean_rate = F.col("clean") / max(n_clean, 1) + prior
    g_statistic = 2 * (
        g_test_term(F.col("toxic"), n_toxic) + g_test_term(F.col("clean"), n_clean)
    )
    top_ngrams = (
        examples.mapInArrow(count_doc_frequencies, "ngram bigint, clean int, toxic int")
        .groupBy("ngram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= MIN_TOXIC_TEXTS)
        .select(
            "ngram",
            F.log(toxic_rate / clean_rate).alias("ratio"),
            g_statistic.alias("evidence"),
        )
        .filter((F.col("ratio") >= MIN_LOG_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "ngram")
        .limit(max_features)
        .toArrow()
        .sort_by("ngram")
    )
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _vectorize_examples(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's `label` and its scaled `features` as a sparse vector."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_to_index = np.full(1 << HASH_BITS, -1, np.int32)
        hash_to_index[ngrams] = np.arange(len(ngrams))
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            rows, hashes, counts = count_ngrams(chunk["text"])
            in_vocab = np.flatnonzero(hash_to_index[hashes] >= 0)
            indices = hash_to_index[hashes[in_vocab]]
            lengths = np.bincount(rows[in_vocab], minlength=chunk.num_rows)
            fields = {
                "type": np.zeros(chunk.num_rows, np.int8),
                "size": np.full(chunk.num_rows, len(ngrams), np.int32),
                "indices": to_list_array(indices, lengths),
                "values": to_list_array(ratios[indices] * counts[in_vocab], lengths),
            }
            vectors = pa.record_batch(fields).to_struct_array()
            yield pa.record_batch({"label": chunk["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
