"""Partition the sets of a Jaccard join into tasks of bounded size.

Sets that share prefix posting lists are clustered into families, and large families are split into
blocks. Each block, and each pair of blocks sharing a posting list, forms a tile that one task joins
using set-relation skipping. A tile returns link counts and a spanning forest, so the pairs within
a group are never materialized.

The members of a large family that are close to its centroid form a clique: their distances from
the centroid guarantee that every pair is similar. Pairs within a clique need no tiles, regardless
of its size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import flatten_lists
from assaylake.llm.set_relations import BlockIndex, find_similar_sets
from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

# Fixed overhead added to each set's shingle count, which limits the number of tiny sets per block.
_SET_WEIGHT = 64


def meets_threshold(
    n_shared: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard `threshold`, given their overlap and total size."""
    return (
        n_shared * threshold.denominator
        >= (total_size - n_shared) * threshold.numerator
    )


def link_sets(
    sets_df: DataFrame,
    weights_df: DataFrame,
    prefixes_df: DataFrame,
    threshold: Fraction,
    block_size: int,
) -> DataFrame:
    """Return rows of a linked `set_id`, its spanning tree `root` and a partial `n_links` count.

    `sets_df` provides each set's `size` and `shingles`. `weights_df` provides `n_docs`, the number
    of documents that the set represents.
    """
    shared_shingles_df = materialize(
        prefixes_df.groupBy("shingle")
        .agg(F.min("set_id").alias("first_set"), F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
        .drop("n_sets")
    )
    entries_df = materialize(lookup_join(prefixes_df, shared_shingles_df, ["shingle"]))
    blocks_df = materialize(
        _assign_blocks(sets_df, entries_df, threshold, block_size).join(
            weights_df, "set_id"
        )
    )
    tile_links_df = _join_tiles(
        sets_df, _replicate_to_tiles(entries_df, blocks_df, threshold), threshold
    )
    return materialize(
        tile_links_df.unionByName(_build_clique_links(blocks_df.filter("in_clique")))
    )


def _assign_blocks(
    sets_df: DataFrame, entries_df: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Assign each indexed set a `block` and a `unit`: its clique if `in_clique`, else its block."""
    # Similar sets usually share the minimum id across their posting lists, so use it as family key.
    members_df = materialize(
        entries_df.groupBy("set_id", "size").agg(F.min("first_set").alias("family"))
    )
    n_blocks = F.ceil(F.sum(F.col("size") + _SET_WEIGHT) / block_size).alias("n_blocks")
    family_sizes_df = members_df.groupBy("family").agg(
        n_blocks, F.count("*").alias("n_sets")
    )
    large_families_df = lookup_join(
        members_df.drop("size"),
        family_sizes_df.filter(F.col("n_blocks") > 1),
        ["family"],
    )
    clique_members_df = _find_clique_members(
        sets_df, materialize(large_families_df), threshold
    )
    members_df = materialize(
        members_df.join(clique_members_df, "set_id", "left").fillna(False)
    )

    group_keys = ["family", "in_clique"]
    block = F.struct(
        *group_keys, F.pmod(F.xxhash64("set_id"), "n_blocks").alias("number")
    )
    unit = F.when(F.col("in_clique"), block.withField("number", F.lit(-1).cast("long")))
    return lookup_join(
        members_df, members_df.groupBy(*group_keys).agg(n_blocks), group_keys
    ).select(
        "set_id", "in_clique", block.alias("block"), unit.otherwise(block).alias("unit")
    )


def _find_clique_members(
    sets_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members close enough to their family's centroid to be `in_clique`.

    The centroid consists of the shingles found in more than half of the members. The overlap of two
    sets is at least the centroid size minus the centroid shingles missing from each. This bound and
    the similarity condition are both linear, so two sets match if each would match a set at its own
    distance from the centroid.
    """
    shingles_df = lookup_join(sets_df, members_df, ["set_id"]).select(
        "set_id", "size", "family", "n_sets", F.explode("shingles").alias("shingle")
    )
    centroids_df = materialize(
        shingles_df.groupBy("family", "n_sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("n_sets"))
        .select("family", "shingle")
    )
    centroid_overlaps_df = materialize(
        lookup_join(shingles_df, centroids_df, ["family", "shingle"], "left_semi")
        .groupBy("set_id", "size", "family")
        .agg(F.count("*").alias("n_held"))
    )
    overlap_lower_bound = 2 * F.col("n_held") - F.col("count")
    return (
        lookup_join(
            centroid_overlaps_df, centroids_df.groupBy("family").count(), ["family"]
        )
        .filter(meets_threshold(overlap_lower_bound, 2 * F.col("size"), threshold))
        .select("set_id", F.lit(True).alias("in_clique"))
    )


def _build_clique_links(members_df: DataFrame) -> DataFrame:
    cliques_df = members_df.groupBy("unit").agg(
        F.min("set_id").alias("root"), F.sum("n_docs").alias("all_docs")
    )
    return lookup_join(members_df, cliques_df, ["unit"]).select(
        "set_id", "root", (F.col("all_docs") - F.col("n_docs")).alias("n_links")
    )


def _replicate_to_tiles(
    entries_df: DataFrame, blocks_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replicate each row of `blocks_df` to every tile (`left`, `right`) that includes its block."""
    postings_df = materialize(
        entries_df.join(blocks_df, "set_id")
        .groupBy("shingle", "unit", "block")
        .agg(F.min("size").alias("size"), F.max("remaining").alias("remaining"))
    )
    # Pair blocks through their units so that blocks of the same clique are never paired.
    units_df = postings_df.select("shingle", F.col("unit").alias("other")).distinct()
    overlap_upper_bound = F.least("a.remaining", "b.remaining")
    tiles_df = (
        postings_df.join(units_df, "shingle")
        .filter(F.col("unit") < F.col("other"))
        .alias("a")
        .join(
            postings_df.withColumnRenamed("unit", "other").alias("b"),
            ["shingle", "other"],
        )
        .filter(
            meets_threshold(
                overlap_upper_bound, F.col("a.size") + F.col("b.size"), threshold
            )
        )
        .select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))
        .union(blocks_df.filter(~F.col("in_clique")).select("block", "block"))
        .distinct()
    )
    tile_blocks_df = tiles_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return tile_blocks_df.join(blocks_df, "block")


def _join_tiles(
    sets_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        set_ids, n_docs, is_probe, is_target = (
            tile[name].to_numpy()
            for name in ("set_id", "n_docs", "probes", "is_target")
        )
        index = BlockIndex(*flatten_lists(tile["shingles"]))
        roots = set_ids.copy()
        n_links = np.zeros_like(set_ids)
        for set_idx, matches in find_similar_sets(index, is_probe, threshold):
            matches = matches[is_target[matches] & (matches != set_idx)]
            n_links[set_idx] += n_docs[matches].sum()
            if not is_target[set_idx]:
                n_links[matches] += n_docs[set_idx]
            roots_to_merge = np.append(roots[matches], roots[set_idx])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    block = F.col("block")
    return (
        sets_df.join(members_df, "set_id")
        .withColumns(
            {"probes": block == F.col("left"), "is_target": block == F.col("right")}
        )
        .drop("block", "unit")
        .groupBy("left", "right")
        .applyInArrow(join_tile, "set_id bigint, root bigint, n_links bigint")
    )
