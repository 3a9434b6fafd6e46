"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles at fixed offsets. A document span that
contains enough of them must include one of the window's rarest shingles (its prefix). Only prefix
shingles are therefore joined with the corpus, and each candidate is verified against the actual
words. Full document texts are never shuffled, and the benchmark can be of any size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.batches import (
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    count_partial,
    chunk_text_batches,
)
from assaylake.llm.bloom import BloomFilter, build_bloom_filter
from assaylake.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    run_boundaries,
    text,
    exclude_docs,
)
from assaylake.llm.words import NON_ALPHANUMERIC, Words
from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

SHINGLE_WORDS = 4

_CANDIDATES_PER_BATCH = 20_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit`, matched word `spans` and matched `items`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    sequence of `window` consecutive words in an item (`item_id`, `text`) is searched for. Shorter
    items are searched for whole, and items without words are skipped. A document span of the same
    length matches if at least a `containment` fraction of the window's shingles (by default, all)
    appear at the same offsets.

    Spans are zero-based, end-exclusive word ranges. A null text has no words. Rows with a null or
    duplicate ID are evaluated on their own text. An item with a null ID can match but is not
    listed in `items`.
    """
    word_counts, matches, windows = _find_matches(docs, benchmark, window, containment)
    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    boundaries = F.col("edges")
    spans = F.transform(
        F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(2)),
        lambda i: F.struct(
            boundaries[i].alias("start"), boundaries[i + 1].alias("end")
        ),
    )
    hits = (
        matches.select("doc", F.explode(matched_positions).alias("word"))
        .groupBy("doc")
        .agg(F.collect_set("word").alias("words"))
        .select(
            "doc",
            F.size("words").alias("n_hit"),
            run_boundaries(F.col("words")).alias("edges"),
        )
        .select("doc", "n_hit", spans.alias("spans"))
    )
    window_items = windows.select("window_id", "item_id")
    matched_items = (
        lookup_join(
            matches.select("doc", "window_id").distinct(), window_items, ["window_id"]
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return word_counts.join(hits.join(matched_items, "doc"), "doc", "left").select(
        "doc.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches, _ = _find_matches(docs, benchmark, window, containment)
    return exclude_docs(docs, matches)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row word counts, the verified window matches and the benchmark windows."""
    if not 0 < containment <= 1 or window < 1:
        raise ValueError("containment must lie in (0, 1] and window must be positive")
    texts = docs.select(doc_key(), text())
    windows = materialize(_windows(benchmark, window))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefixes = materialize(_select_prefix_shingles(windows, texts, widths, containment))
    prefix_filter = build_bloom_filter(prefixes.select("shingle"))
    scanned = materialize(
        _scan_candidates(texts, prefix_filter, widths, reach=window - 1)
    )
    candidates = scanned.filter(F.col("sighting").isNotNull()).select(
        "doc", "n_words", "sighting.*"
    )

    start = F.col("start")
    length = F.col("length")
    width = F.col("width")
    span_words = F.slice("context", start - F.col("context_start") + 1, length)
    matching_offsets = F.filter(
        F.sequence(F.lit(1), length - width + 1),
        lambda i: F.slice(span_words, i, width) == F.slice("words", i, width),
    )
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_contained = (span_words == F.col("words")) | (
        F.size(matching_offsets) >= F.col("n_needed")
    )
    matches = materialize(
        lookup_join(candidates, prefixes, ["shingle"])
        .withColumns(
            {"start": F.col("position") - F.col("offset"), "length": F.size("words")}
        )
        .filter(F.when(is_in_bounds, is_contained))
        .select("doc", "window_id", "start", "length")
    )
    return scanned.filter(F.col("sighting").isNull()).drop("sighting"), matches, windows


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into sliding windows with `window_id`, `words` and hashed `width`-word `shingles`."""
    width = min(window, SHINGLE_WORDS)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = Words(chunk["text"], NON_ALPHANUMERIC)
            starts, counts = words.windows(window)
            lengths = np.minimum(words.remaining[starts], window)
            n_shingles = np.maximum(lengths - width + 1, 1)
            shingles = words.shingles(width)[concat_ranges(starts, n_shingles)]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(lengths_to_segment_ids(counts)),
                    "words": words.spell(starts, lengths),
                    "shingles": to_list_array(shingles, n_shingles),
                }
            )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", text())
        .mapInArrow(
            extract_windows,
            f"item_id {id_type}, words array<string>, shingles array<bigint>",
        )
        .withColumn("window_id", F.unhex(F.md5(F.array_join("words", " "))))
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Select each distinct window's prefix: its rarest shingles across the corpus and benchmark."""
    window_shingles = windows.dropDuplicates(["window_id"]).select(
        "window_id",
        "words",
        "width",
        F.size("shingles").alias("n_shingles"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    benchmark_shingles = windows.select(F.explode("shingles").alias("shingle"))
    bloom_filter = build_bloom_filter(benchmark_shingles)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            _, shingles = _find_candidate_shingles(
                Words(chunk["text"], NON_ALPHANUMERIC), bloom_filter, widths
            )
            yield pa.record_batch({"shingle": shingles})

    shingle_counts = materialize(
        texts.select("text")
        .mapInArrow(
            lambda batches: count_partial(extract_shingles(batches)),
            "shingle bigint, n bigint",
        )
        .union(benchmark_shingles.withColumn("n", F.lit(1)))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("window_id").orderBy("n", "offset"))
    min_overlap = F.greatest(
        F.ceil(F.round(F.col("n_shingles") * containment, 9)), F.lit(1)
    )
    return (
        lookup_join(window_shingles, shingle_counts, ["shingle"])
        .withColumns({"rank": rank, "n_needed": min_overlap})
        .filter(F.col("rank") <= F.col("n_shingles") - F.col("n_needed") + 1)
        .select("shingle", "offset", "window_id", "words", "width", "n_needed")
    )


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each shingle that passes the Bloom filter."""
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        shingles = words.shingles(width)
        starts = bloom_filter.find(shingles)
        starts = starts[words.remaining[starts] >= width]
        candidates.append(np.stack([starts, shingles[starts]]))
    return tuple(np.concatenate(candidates, axis=1))


def _scan_candidates(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int], reach: int
) -> DataFrame:
    """Emit one row per candidate shingle, plus one row per text with a null `sighting`.

    The `sighting` struct holds the candidate and up to `reach` context words on either side of its
    first word.
    """

    def build_candidates(
        words: Words, row_indices: np.ndarray, starts: np.ndarray, shingles: np.ndarray
    ) -> pa.Array:
        position = starts - words.offsets[row_indices]
        n_before = np.minimum(position, reach)
        n_from_start = np.minimum(words.remaining[starts], reach + 1)
        fields = {
            "shingle": shingles,
            "position": position.astype(np.int32),
            "context_start": (position - n_before).astype(np.int32),
            "context": words.spell(starts - n_before, n_before + n_from_start),
        }
        return pa.record_batch(fields).to_struct_array()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = Words(chunk["text"], NON_ALPHANUMERIC)
            word_counts = pa.record_batch(
                {"doc": chunk["doc"], "n_words": words.counts}
            )
            starts, shingles = _find_candidate_shingles(words, bloom_filter, widths)
            for batch_start in range(0, len(starts) + 1, _CANDIDATES_PER_BATCH):
                batch_slice = slice(batch_start, batch_start + _CANDIDATES_PER_BATCH)
                row_indices = (
                    np.searchsorted(words.offsets, starts[batch_slice], "right") - 1
                )
                candidates = build_candidates(
                    words, row_indices, starts[batch_slice], shingles[batch_slice]
                )
                yield word_counts.take(row_indices).append_column(
                    "sighting", candidates
                )
            yield word_counts.append_column(
                "sighting", pa.nulls(chunk.num_rows, candidates.type)
            )

    candidate_schema = (
        "shingle: bigint, position: int, context_start: int, context: array<string>"
    )
    return texts.mapInArrow(
        scan_batches,
        f"{DOC_KEY_SCHEMA}, n_words bigint, sighting struct<{candidate_schema}>",
    )
