"""Item co-occurrence counts, without loading a whole basket or listing its pairs in one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join, union_all
from assaylake.scratch import materialize
from assaylake.session import shuffle_partitions

BLOCK_ITEMS = 256


class Baskets:
    """Distinct (`basket`, integer `item`) rows, stored as one segment per basket and item block.

    A segment has at most `block_items` items, so a large basket is built and processed across
    many tasks. Numbering the items by popularity keeps most baskets to one or two segments.
    """

    def __init__(self, basket_items: DataFrame, block_items: int = BLOCK_ITEMS):
        self._block = F.floor(F.col("item") / block_items).alias("block")
        items = F.sort_array(F.collect_list(F.col("item").cast("long"))).alias("items")
        self.segments = materialize(
            basket_items.groupBy("basket", self._block).agg(items)
        )

    def pairs(self) -> DataFrame:
        """Return each pair `item_a` < `item_b` with the `n_baskets` that contain both.

        With X as the basket-by-item matrix, this is the upper triangle of X^T X, computed by block
        matrix multiplication. Identical segment pairs are collapsed into one weighted row, and
        tasks emit only partial sums.
        """

        def build_incidence_matrix(
            segments: pa.ListArray,
        ) -> tuple[np.ndarray, np.ndarray]:
            items, column_indices = np.unique(
                segments.flatten().to_numpy(), return_inverse=True
            )
            matrix = np.zeros((len(segments), len(items)))
            matrix[segments.value_parent_indices().to_numpy(), column_indices] = 1
            return items, matrix

        def multiply_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = np.stack([batch["block_a"], batch["block_b"]])
                boundaries = np.flatnonzero(np.diff(blocks).any(axis=0)) + 1
                for start, stop in pairwise([0, *boundaries, batch.num_rows]):
                    rows = batch[start:stop]
                    (items_a, a), (items_b, b) = build_incidence_matrix(
                        rows["a"]
                    ), build_incidence_matrix(rows["b"])
                    pair_counts = ((a.T * rows["count"].to_numpy()) @ b).astype(
                        np.int64
                    )
                    i, j = np.nonzero(pair_counts * (items_a[:, None] < items_b))
                    yield pa.record_batch(
                        [items_a[i], items_b[j], pair_counts[i, j]], ["a", "b", "n"]
                    )

        return (
            self.segments.toDF("basket", "block_a", "a")
            .join(self.segments.toDF("basket", "block_b", "b"), "basket")
            .filter(F.col("a")[0] < F.element_at("b", -1))
            .groupBy("block_a", "block_b", "a", "b")
            .count()
            # Fix the partition count, as the segments' byte size understates their compute cost.
            .repartition(shuffle_partitions(self.segments.sparkSession), "a", "b")
            .sortWithinPartitions("block_a", "block_b")
            .mapInArrow(multiply_blocks, "a bigint, b bigint, n bigint")
            .groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
            .agg(F.sum("n").alias("n_baskets"))
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return every sorted `itemset` of two or more items with `n_baskets` >= `min_baskets`.

        Itemsets grow by one item per level (Apriori). Each level is a materialized table of the
        baskets that contain each itemset, so every step can spill to disk.
        """
        pairs = materialize(self.pairs().filter(F.col("n_baskets") >= min_baskets))
        pairs = pairs.select(
            F.col("item_a").alias("last"), F.col("item_b").alias("item")
        )
        candidates = pairs.select(F.array("last").alias("itemset"), "item")
        occurrences = self.segments.select("basket", F.explode("items").alias("item"))
        occurrences = occurrences.select("basket", F.array("item").alias("itemset"))
        levels = []
        while not levels or not candidates.isEmpty():
            occurrences = materialize(self._extend(occurrences, candidates))
            support_counts = occurrences.groupBy("itemset").agg(
                F.count("*").alias("n_baskets")
            )
            levels.append(
                materialize(support_counts.filter(F.col("n_baskets") >= min_baskets))
            )
            candidates = materialize(
                _generate_candidates(levels[-1].select("itemset"), pairs)
            )
        return union_all(levels)

    def _extend(self, occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extend each basket's `itemset` with each candidate `item` that the basket contains."""
        next_items = F.collect_list("item").alias("next")
        candidates_by_block = candidates.groupBy("itemset", self._block).agg(next_items)
        return (
            lookup_join(occurrences, candidates_by_block, ["itemset"])
            .join(self.segments, ["basket", "block"])
            .withColumn("item", F.explode(F.array_intersect("next", "items")))
            .select("basket", F.array_append("itemset", F.col("item")).alias("itemset"))
        )


def _generate_candidates(frequent_itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the candidate (`itemset`, `item`) extensions for the next Apriori level.

    An item qualifies only if it forms a frequent pair with the itemset's last item, and
    substituting it for that last item also gives a frequent itemset.
    """
    prefix = F.slice("itemset", 1, F.size("itemset") - 1)
    return (
        lookup_join(
            frequent_itemsets.withColumn("last", F.element_at("itemset", -1)),
            pairs,
            ["last"],
        )
        .withColumn("sibling", F.array_append(prefix, F.col("item")))
        .join(frequent_itemsets.toDF("sibling"), "sibling", "left_semi")
        .select("itemset", "item")
    )
