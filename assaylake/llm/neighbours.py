"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., VLDB 2012).

Vectors are first mapped onto a sphere, where a higher inner product means a shorter distance. Data
and queries are assigned to the cell of their nearest pivot. Per-cell statistics then bound the
distance to a query's k-th neighbour, so each group of query cells receives only the data that can
lie within that bound. Groups and their data are split into blocks, and each pair of blocks is
scored with a matrix product, so a skewed cell is spread over multiple tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import flatten_lists, lengths_to_segment_ids, concat_ranges
from assaylake.operators.ranking import top_n_per_group
from assaylake.scratch import materialize

# Below this squared norm, every inner product and all of its partial sums fit in a long.
MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)

# Slack added to distance bounds on the unit sphere, far larger than any rounding error.
_TOLERANCE = 1e-5
_BLOCK_COMPONENTS = 1 << 20
_SCORES_PER_BATCH = 1 << 21


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if x is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < 2.0**62, F.floor(value))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    n_pivots: int = 256,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id, rank, vec_id, score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches the row with its own id, and ties are broken by the smaller id. Shorter vectors are
    zero-padded. Rows are skipped if their id, vector or any component is null, or if their squared
    norm overflows a long. Duplicate ids are resolved by keeping the smallest vector. By default,
    `block_rows` is chosen so that a block holds about a million components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = materialize(_filter_valid_vectors(queries)), materialize(
        _filter_valid_vectors(data)
    )
    space = _build_pivot_space(queries, data, n_pivots)
    block_rows = block_rows or max(1, _BLOCK_COMPONENTS // (space.n_dimensions + 1))
    queries, data = _assign_cells(queries, space, is_query=True), _assign_cells(
        data, space, is_query=False
    )
    groups, routes = (
        F.broadcast(data.sparkSession.createDataFrame(table))
        for table in _plan(queries, data, space, k, block_rows)
    )

    def group_by_block_pair(
        rows: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        """Hash each row to one block of its side and replicate it to every block of the other."""
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_col}s") - 1))
        return (
            rows.withColumn(hash_col, F.pmod(F.xxhash64("vec_id"), f"n_{hash_col}s"))
            .withColumn(replicate_col, all_blocks)
            .select("group", "query_block", "data_block", "vec_id", "vector")
            .groupBy("group", "query_block", "data_block")
        )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, data_block, k, space.n_dimensions)

    candidates = data.join(routes, "cell").filter(
        F.col("distance") >= F.col("min_distance")
    )
    block_matches = (
        group_by_block_pair(queries.join(groups, "cell"), "query_block", "data_block")
        .cogroup(group_by_block_pair(candidates, "data_block", "query_block"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    top_matches = top_n_per_group(
        block_matches, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _PivotSpace:
    """A unit sphere with one more dimension than the vectors, and the `pivots` on it."""

    n_dimensions: int
    longest: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        """Map vectors onto the unit sphere.

        Data vectors are divided by the maximum norm, and the extra dimension brings them to unit
        norm. Queries are only normalized.
        """
        points = _to_matrix(vectors, self.n_dimensions + 1).astype(np.float64)
        scale = (
            np.linalg.norm(points, axis=1, keepdims=True) if is_query else self.longest
        )
        points /= np.maximum(scale, 1)
        if not is_query:
            points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared_norm_sums = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(
            axis=1
        )
        return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ self.pivots.T, 0))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
        .select(
            "vec_id",
            F.struct("vector", squared_norm.alias("squared_norm")).alias("point"),
        )
        .filter(
            F.col("vec_id").isNotNull()
            & (F.col("point.squared_norm") < MAX_SQUARED_NORM)
        )
        .groupBy("vec_id")
        .agg(F.min("point").alias("point"))
        .select("vec_id", "point.*")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _build_pivot_space(
    queries: DataFrame, data: DataFrame, n_pivots: int
) -> _PivotSpace:
    """Sample pivots from the data by hash, adding the zero vector so there is at least one."""
    n_dimensions, max_squared_norm = (
        data.union(queries.withColumn("squared_norm", F.lit(0.0)))
        .agg(F.max(F.size("vector")), F.max("squared_norm"))
        .first()
    )
    base_space = _PivotSpace(n_dimensions or 0, math.sqrt(max_squared_norm or 0))
    sampled_rows = (
        data.orderBy(F.xxhash64("vec_id"))
        .limit(n_pivots - 1)
        .select("vector")
        .collect()
    )
    vectors = pa.array(
        [[], *(row.vector for row in sampled_rows)], pa.list_(pa.int64())
    )
    pivots = np.unique(base_space.lift(vectors, is_query=False), axis=0)
    return _PivotSpace(base_space.n_dimensions, base_space.longest, pivots)


def _assign_cells(rows: DataFrame, space: _PivotSpace, is_query: bool) -> DataFrame:
    """Add the `cell` of each row's nearest pivot and the `distance` to that pivot."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.distances(space.lift(batch["vector"], is_query))
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    return materialize(
        rows.select("vec_id", "vector").mapInArrow(assign_nearest_pivot, schema)
    )


def _compute_cell_stats(rows: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _plan(
    queries: DataFrame, data: DataFrame, space: _PivotSpace, k: int, block_rows: int
) -> tuple[pa.Table, pa.Table]:
    """Build the tables that assign query cells to a `group` and route data cells to groups.

    A group only needs the rows of a data cell that are at least `min_distance` from its pivot.
    Both tables include the group's block counts and have at most one row per pair of pivots.
    """
    pivot_distances = space.distances(space.pivots)
    n_queries, query_radii = _compute_cell_stats(queries, len(pivot_distances))
    n_data, data_radii = _compute_cell_stats(data, len(pivot_distances))
    # Take k + 1 rows, since the query's own row may be among them.
    nearest = top_n_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], k + 1
    )
    nearest = nearest.toArrow()
    upper_bounds = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    kth_bounds = (
        np.partition(upper_bounds, k, axis=1)[:, k] if nearest.num_rows > k else np.inf
    )
    search_radii = kth_bounds + query_radii
    min_distances = pivot_distances - (query_radii + search_radii + _TOLERANCE)[:, None]

    groups, routes = [], []
    for group, cells in enumerate(_group_cells(pivot_distances, n_queries, block_rows)):
        lower_bounds = min_distances[cells].min(axis=0)
        data_cells = np.flatnonzero((n_data > 0) & (data_radii >= lower_bounds))
        group_info = {
            "group": group,
            "n_query_blocks": math.ceil(n_queries[cells].sum() / block_rows),
            "n_data_blocks": max(1, math.ceil(n_data[data_cells].sum() / block_rows)),
        }
        groups += [{"cell": cell, **group_info} for cell in cells]
        routes += [
            {"cell": cell, **group_info, "min_distance": lower_bounds[cell]}
            for cell in data_cells
        ]
    fields = [
        (name, pa.int64())
        for name in ("cell", "group", "n_query_blocks", "n_data_blocks")
    ]
    return (
        pa.Table.from_pylist(groups, pa.schema(fields)),
        pa.Table.from_pylist(
            routes, pa.schema([*fields, ("min_distance", pa.float64())])
        ),
    )


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Greedily group the largest unassigned cell with its nearest cells, up to a block of queries."""
    unassigned = np.flatnonzero(counts)
    while len(unassigned):
        seed = unassigned[counts[unassigned].argmax()]
        unassigned = unassigned[
            np.argsort(pivot_distances[seed, unassigned], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[unassigned]), block_rows, "right")
        )
        yield unassigned[:group_size]
        unassigned = unassigned[group_size:]


def _top_k_in_block(
    query_block: pa.Table, data_block: pa.Table, k: int, width: int
) -> pa.Table:
    """Return a superset of each query's top `k` matches in the data block."""
    data_block = data_block.sort_by("vec_id")
    query_ids = query_block["vec_id"].to_numpy()
    data_ids = data_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block["vector"], width)
    data = _to_matrix(data_block["vector"], width)
    # Doubles multiply much faster than longs, and are exact as long as no sum can reach 2^53.
    if (
        width * int(np.abs(queries).max(initial=0)) * int(np.abs(data).max(initial=0))
        < 2**53
    ):
        queries = queries.astype(np.float64)
        data = data.astype(np.float64)
    results = [np.empty((3, 0), np.int64)]
    batch_size = _SCORES_PER_BATCH // (len(data_ids) + 1) + 1
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ data.T
        rows = np.arange(len(scores))
        for _ in range(min(k + 1, len(data_ids))):
            best_indices = scores.argmax(axis=1)
            best_scores = scores[rows, best_indices].astype(np.int64)
            results.append(
                np.stack([query_ids[start + rows], data_ids[best_indices], best_scores])
            )
            scores[rows, best_indices] = np.iinfo(np.int64).min
    query_id, vec_id, score = np.concatenate(results, axis=1)
    matches = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return matches.filter(query_id != vec_id)
