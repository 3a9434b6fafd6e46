"""Near-duplicate detection with an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unique shingles to match any other set.
3. Order the remaining sets' shingles by rarity; similar sets must share a prefix shingle. Also
   collapse sets that differ only in their unique shingles, such as one template with many IDs.
4. Join the rest tile by tile with set-relation skipping; see `set_tiles`.
5. Merge the tiles' spanning forests into connected components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_text_batches,
)
from assaylake.llm.bloom import BloomFilter, build_bloom_filter
from assaylake.llm.documents import DOC_KEY_SCHEMA, doc_id, doc_key, text, exclude_docs
from assaylake.llm.set_tiles import meets_threshold, link_sets
from assaylake.llm.words import WHITESPACE, Words
from assaylake.operators.components import connected_components
from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

BLOCK_SHINGLES = 200_000


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links` to other documents.

    A document's set holds its distinct `width`-word shingles, split on ASCII whitespace and with
    A-Z lowercased; a shorter text is a single shingle. Documents are linked when their Jaccard
    similarity is at least `threshold`, and `component_id` is the smallest ID in the connected
    component.

    Rows with a null or blank text or a null ID are never linked. Rows that share an ID count as one
    document; if their texts differ, a representative is chosen by fingerprint. Other columns are
    ignored.
    """
    return _assign_components(docs, width, threshold, block_shingles).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows of the document with the smallest ID in each component, preserving all columns.

    All unlinked documents are kept, including empty ones and those with a null ID.
    """
    components = _assign_components(docs, width, threshold, BLOCK_SHINGLES)
    return exclude_docs(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _assign_components(
    docs: DataFrame, width: int, min_similarity: float, block_shingles: int
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    row_fingerprints = materialize(
        _build_shingle_sets(docs, width, share=0).drop("shingles")
    )
    doc_fingerprints = (
        row_fingerprints.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("fingerprint", "size")).alias("set"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "set.*", "n_rows")
    )
    distinct_sets = materialize(
        doc_fingerprints.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    candidate_sets = _select_candidate_sets(docs, distinct_sets, width, threshold)
    prefixes = _select_prefix_shingles(candidate_sets, threshold)
    equivalent_sets = _find_equivalent_sets(prefixes)
    merged_sets = distinct_sets.join(equivalent_sets, "set_id", "left").select(
        "fingerprint", F.coalesce("first_twin", "set_id").alias("set_id"), "n_docs"
    )
    weights = materialize(
        merged_sets.groupBy("set_id").agg(F.sum("n_docs").alias("n_docs"))
    )
    prefixes = prefixes.drop("shape").join(equivalent_sets, "set_id", "left_anti")
    linked_sets = link_sets(
        candidate_sets, weights, prefixes, threshold, block_shingles
    )
    set_components = materialize(
        weights.join(_find_set_components(linked_sets), "set_id", "left")
        .select(
            "set_id",
            F.coalesce("component_id", "set_id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    components = materialize(
        lookup_join(merged_sets, set_components, ["set_id"]).drop("set_id", "n_docs")
    )
    doc_components = lookup_join(
        doc_fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )
    return row_fingerprints.join(doc_components, "doc_id", "left").select(
        "doc",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, share: float = 1, among: BloomFilter | None = None
) -> DataFrame:
    """Compute each row's set `size`, `fingerprint` and sampled `shingles`.

    The sample covers the lowest `share` of the hash range. If given, `among` prefilters rows by
    their hashed ID. Sets are larger than their texts and cheap to build, so they are recomputed
    where needed.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if among is not None:
            batches = (
                batch.take(among.find(batch["key"].to_numpy())) for batch in batches
            )
        for chunk in chunk_text_batches(batches):
            words = Words(chunk["text"], WHITESPACE)
            starts, counts = words.windows(width)
            hashes, row_indices = words.shingles(width)[starts], lengths_to_segment_ids(
                counts
            )
            for start, stop in pairwise(lengths_to_offsets(counts)):
                hashes[start:stop].sort()
            is_first = (
                np.diff(row_indices, prepend=-1) | np.diff(hashes, prepend=0)
            ) != 0
            hashes, row_indices = hashes[is_first], row_indices[is_first]
            sizes = np.bincount(row_indices, minlength=chunk.num_rows)
            fingerprints = [
                xxhash.xxh3_128_digest(hashes[a:b])
                for a, b in pairwise(lengths_to_offsets(sizes))
            ]
            is_sampled = (hashes >> 48) + (1 << 15) < share * (1 << 16)
            sampled = to_list_array(
                hashes[is_sampled],
                np.bincount(row_indices[is_sampled], minlength=chunk.num_rows),
            )
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "size": sizes,
                    "fingerprint": fingerprints,
                    "shingles": sampled,
                }
            )

    return (
        docs.select(doc_key(), F.xxhash64(doc_id()).alias("key"), text())
        .mapInArrow(
            shingle_batches,
            f"{DOC_KEY_SCHEMA}, size bigint, fingerprint binary, shingles array<bigint>",
        )
        .withColumn("doc_id", F.col("doc.doc_id"))
    )


def _select_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the full `shingles` of the distinct sets that cannot be pruned.

    A set is pruned if more than a 1 - threshold fraction of its shingles occur only in its exact
    duplicates. For most sets a small part of the hash range proves this, so only that part is
    shuffled for all documents. The other sets proceed to the join, so no matches are lost.
    """
    unique_counts = (
        _build_shingle_sets(docs, width, share=1.5 * (1 - threshold))
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n_docs"))
        .groupBy("set_id", "n_docs")
        .agg(F.count("*").alias("n_own"))
    )
    # With a duplicate ID, the counted shingles may belong to a different text.
    n_unique = F.when(F.col("n_rows") == F.col("n_docs"), F.col("n_own"))
    max_overlap = F.col("size") - F.coalesce(n_unique, F.lit(0))
    candidates = materialize(
        distinct_sets.join(unique_counts, ["set_id", "n_docs"], "left")
        .filter(meets_threshold(max_overlap, F.col("size") + max_overlap, threshold))
        .select("set_id", "fingerprint")
    )
    candidate_filter = build_bloom_filter(candidates.select(F.xxhash64("set_id")))
    return materialize(
        _build_shingle_sets(docs, width, among=candidate_filter)
        .withColumnRenamed("doc_id", "set_id")
        .join(candidates, ["set_id", "fingerprint"])
        .dropDuplicates(["set_id", "fingerprint"])
        .select("set_id", "size", "shingles")
    )


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the shingles in each set's prefix that also occur in other sets.

    `remaining` counts the set's shingles from the current one onward, ordered rarest first. `shape`
    is a signature of the set's size and all its shared shingles. It is null unless those shingles
    alone would link two sets of that size.
    """
    set_shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        set_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    set_window = Window.partitionBy("set_id")
    remaining = (
        F.row_number().over(set_window.orderBy(F.desc("count"), "shingle")).cast("long")
    )
    digest = (
        F.bit_xor(F.xxhash64(F.lit(seed), "shingle")).over(set_window)
        for seed in (1, 2)
    )
    is_mergeable = meets_threshold(
        F.count("*").over(set_window), 2 * F.col("size"), threshold
    )
    signature = F.when(is_mergeable, F.array("size", *digest))
    return materialize(
        lookup_join(set_shingles, shared_shingles, ["shingle"])
        # Repartition here so that the digest inputs are computed after the shuffle.
        .repartition("set_id")
        .select(
            "set_id",
            "size",
            "shingle",
            remaining.alias("remaining"),
            signature.alias("shape"),
        )
        .filter(
            meets_threshold(
                F.col("remaining"), F.col("size") + F.col("remaining"), threshold
            )
        )
    )


def _find_equivalent_sets(prefixes: DataFrame) -> DataFrame:
    """Map sets to their representative, `first_twin`: the smallest ID with the same `shape`.

    Equivalent sets link to each other and to the same other sets. Representatives have no row of
    their own in the result.
    """
    signatures = materialize(prefixes.select("set_id", "shape").dropna().distinct())
    representatives = signatures.groupBy("shape").agg(
        F.min("set_id").alias("first_twin")
    )
    equivalent_sets = lookup_join(signatures, representatives, ["shape"]).drop("shape")
    return materialize(equivalent_sets.filter(F.col("set_id") != F.col("first_twin")))


def _find_set_components(linked_sets: DataFrame) -> DataFrame:
    """Return the `component_id` and total `n_links` of each linked `set_id`."""
    link_totals = materialize(
        linked_sets.groupBy("set_id").agg(
            F.min("root").alias("node"), F.sum("n_links").alias("n_links")
        )
    )
    # A root is the smallest ID in its tree, so only roots that share a set still need connecting.
    labels = connected_components(
        linked_sets.join(link_totals, "set_id").selectExpr("root a", "node b")
    )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    roots = materialize(lookup_join(labels, min_nodes, ["component"]))
    return lookup_join(link_totals, roots, ["node"], "left").select(
        "set_id", F.coalesce("smallest", "node").alias("component_id"), "n_links"
    )
