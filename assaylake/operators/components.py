"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given edges between distinct ids `a` and `b`.

    A component is labelled with the id of one of its nodes. Each iteration merges every node into
    the neighbour with the lowest hash, which removes a constant fraction of the nodes on average,
    so even a long chain takes a logarithmic number of iterations. The graph never grows.
    """
    edges = materialize(_deduplicate_links(edges))
    parent_mappings = []
    while not edges.isEmpty():
        parents = materialize(_choose_parents(edges, seed=len(parent_mappings)))
        edges = materialize(
            _deduplicate_links(_relabel(_relabel(edges, "a", parents), "b", parents))
        )
        parent_mappings.append(parents)
    if not parent_mappings:
        return edges.toDF("node", "component")
    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        labels = materialize(_relabel(parents, "component", labels))
    return labels


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("winner")
        )
        .groupBy("node")
        .agg(F.min_by("winner", hash_node("winner")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their labels, leaving unlabelled ids unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )
