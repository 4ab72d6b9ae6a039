"""Near-duplicate embedding detection using an exact metric-space range join (after Jacox and Samet, 2008).

For unit vectors, cosine similarity >= ``t`` is equivalent to Euclidean distance <= ``sqrt(2 - 2t)``, the radius.
Each vector is assigned to the cell of its nearest pivot. By the triangle inequality, it can have a neighbour in
another cell only if that cell's pivot is at most two radii further away, so it is replicated only to such cells.
Cells are joined independently and emit neighbour counts and spanning forests rather than pairs. Vectors within
half a radius of a pivot (the cell's core) all match each other, so dense clusters are counted without comparisons.

There are no false negatives. Pruning efficiency depends on the data: uniformly distributed high-dimensional
vectors lie near every cell boundary, in which case most pairs are compared, as with any exact method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rulesieve.llm.batches import lengths_to_offsets
from rulesieve.llm.frames import join_lookup_null_safe, uniform
from rulesieve.llm.linking import (
    CORE,
    RESIDENT,
    VISITOR,
    UnionFind,
    tiles,
    with_component_ids,
)
from rulesieve.storage import materialize

MIN_PIVOTS, MAX_PIVOTS = 8, 4_096

_SAMPLED_PER_PIVOT = 16
_BLOCK_ROWS = 512
# Distances derived from dot products lose half their precision near zero, so all pruning allows this margin.
_DISTANCE_TOLERANCE = 1e-6
# Cosine similarities this close to the threshold are recomputed from the unnormalised values.
_COSINE_TOLERANCE = 1e-12


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    cell_rows: int = 8_192,
    part_rows: int = 12_288,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts direct matches, and ``component_id`` is the smallest id in the connected component.
    Vectors match if their double-precision cosine similarity is at least ``min_cosine`` and their dimensions
    are equal. Null, empty and zero vectors never match, nor do those with a null or non-finite element.
    Duplicate rows count as separate vectors. A row with a null id can match, but never supplies the component
    id and is not kept. Other columns are ignored.

    The target is one pivot per ``cell_rows`` distinct vectors, clamped between ``MIN_PIVOTS`` and ``MAX_PIVOTS``
    and selected from a sample 16 times that size. Cells are split into chunks of ``part_rows`` rows. These
    settings do not affect the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = when(
        is_valid,
        struct(*(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))),
    )
    hashed_df = embeddings.select("vec_id", vector, digest.alias("digest"))

    # Deduplicate identical vectors into a single node before the join.
    by_vector = hashed_df.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    distinct_df = by_vector.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))
    matches_df = materialize(_join_cells(nodes, min_cosine, cell_rows, part_rows, seed))

    counts_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    labelled_df = with_component_ids(
        nodes.drop("embedding"), matches_df.select("node", "root")
    ).filter("linked OR copies > 1")
    n_links = (zeroifnull("partners") + col("copies") - 1).alias("n_links")
    duplicates_df = materialize(
        labelled_df.join(counts_df, "node", "left").select(
            "digest", n_links, "component_id"
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return join_lookup_null_safe(
        hashed_df.drop("embedding"), duplicates_df, ["digest"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _select_pivots(
    nodes: DataFrame, radius: float, cell_rows: int, seed: int
) -> dict[int, np.ndarray]:
    """Select pivots per dimension. Each is the normalised mean of an uncovered sample vector's neighbours."""
    node_count = max(nodes.count(), 1)
    sample_size = _SAMPLED_PER_PIVOT * min(
        max(math.ceil(node_count / cell_rows), MIN_PIVOTS), MAX_PIVOTS
    )
    sample_key = uniform(seed, "digest")
    sample_df = (
        nodes.filter(sample_key < 2 * sample_size / node_count)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    pivots = {}
    for _, candidates in _iter_blocks_by_dimension(sample, len(sample)):
        selected = []
        uncovered = np.ones(len(candidates), bool)
        while uncovered.any() and len(selected) * _SAMPLED_PER_PIVOT < len(candidates):
            neighbours = _cosine_to_euclidean(
                candidates @ candidates[uncovered.argmax()]
            ) <= min(radius, 1)
            selected.append(candidates[neighbours].sum(axis=0))
            uncovered &= ~neighbours
        pivots[candidates.shape[1]] = selected / np.linalg.norm(
            selected, axis=1, keepdims=True
        )
    return pivots


def _join_cells(
    nodes: DataFrame, min_cosine: float, cell_rows: int, part_rows: int, seed: int
) -> DataFrame:
    """Return the matching row count and the ``root`` of each matched ``node``, per core or tile."""
    radius = _cosine_to_euclidean(min_cosine) + _DISTANCE_TOLERANCE
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(
        _select_pivots(nodes, radius, cell_rows, seed)
    )

    def get_pivots(dimension: int) -> np.ndarray:
        return broadcast_pivots.value.get(dimension, np.eye(1, dimension))

    def assign_batch_cells(vectors: pa.Array) -> pa.Array:
        assignments = []
        for row_indices, unit_vectors in _iter_blocks_by_dimension(
            vectors, _BLOCK_ROWS
        ):
            vector_indices, pivot_indices, roles = assign_cells(
                unit_vectors, get_pivots(unit_vectors.shape[1]), radius
            )
            assignments.append(
                np.array([row_indices[vector_indices], pivot_indices, roles], np.int32)
            )
        parent_indices, *fields = np.concatenate(assignments, axis=1)
        cell_structs = pa.StructArray.from_arrays(fields, ["pivot", "role"]).take(
            parent_indices.argsort(stable=True)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(parent_indices)), cell_structs
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        key = tile["tile"][0].as_py()
        pivot = get_pivots(key["cell"]["length"])[key["cell"]["pivot"]]
        return _join_tile(tile, key["low"] == key["high"], pivot, min_cosine, radius)

    node_cols = ("node", "copies", "embedding")
    cells_udf = arrow_udf(assign_batch_cells, "array<struct<pivot: int, role: int>>")
    length = size("embedding").alias("length")
    assigned_df = materialize(
        nodes.select(*node_cols, length, cells_udf("embedding").alias("cells"))
    )
    entries_df = assigned_df.select("*", inline("cells")).select(
        *node_cols, struct("length", "pivot").alias("cell"), "role"
    )
    tiled_df = tiles(entries_df, part_rows).select("tile", "second", *node_cols)
    matches_df = tiled_df.groupBy("tile").applyInArrow(
        process_tile, "node bigint, partners bigint, root bigint"
    )

    core_nodes_df = entries_df.filter(col("role") == CORE).drop("embedding")
    core_stats_df = materialize(
        core_nodes_df.groupBy("cell").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("root")
        )
    )
    return matches_df.union(
        join_lookup_null_safe(core_nodes_df, core_stats_df, ["cell"]).select(
            "node", col("rows") - col("copies"), "root"
        )
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Return cell assignments as an array with three rows: vector index, pivot index and role in that cell."""
    distances = _cosine_to_euclidean(unit_vectors @ pivots.T)
    primary_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    indices, cells = np.nonzero(distances <= min_distances[:, None] + 2 * radius)
    # Each pair of cells needs replication in one direction only. Alternate the direction to balance cell sizes.
    is_outbound = (cells != primary_cells[indices]) & (
        (cells > primary_cells[indices]) == ((cells + primary_cells[indices]) % 2 == 0)
    )
    # In Euclidean space, the distance to the hyperplane bisecting two pivots gives a tighter bound.
    pivot_distances = (
        _cosine_to_euclidean(pivots[primary_cells] @ pivots.T)[indices, cells]
        + _DISTANCE_TOLERANCE
    )
    is_replicated = is_outbound & (
        distances[indices, cells] ** 2 - min_distances[indices] ** 2
        <= 2 * radius * pivot_distances
    )
    primary_assignments = [
        np.arange(len(unit_vectors)),
        primary_cells,
        np.where(min_distances < radius / 2 - _DISTANCE_TOLERANCE, CORE, RESIDENT),
    ]
    return np.concatenate(
        [
            primary_assignments,
            [
                indices[is_replicated],
                cells[is_replicated],
                np.full(is_replicated.sum(), VISITOR),
            ],
        ],
        axis=1,
    )


def _join_tile(
    tile: pa.Table,
    is_self_join: bool,
    pivot: np.ndarray,
    min_cosine: float,
    radius: float,
) -> pa.Table:
    values = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(values, axis=1)
    unit_vectors = values / norms[:, None]
    copies = tile["copies"].to_numpy()
    is_right = tile["second"].to_numpy()
    pivot_distances = _cosine_to_euclidean(unit_vectors @ pivot)
    order = pivot_distances.argsort()
    left_indices = order[~is_right[order]]
    right_indices = left_indices if is_self_join else order[is_right[order]]

    forest = UnionFind(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for left_start in range(0, len(left_indices), _BLOCK_ROWS):
        left_block = left_indices[left_start : left_start + _BLOCK_ROWS]
        # The pivot distances of matching vectors differ by at most the radius.
        low, high = np.searchsorted(
            pivot_distances[right_indices],
            pivot_distances[left_block[[0, -1]]] + [-radius, radius],
        )
        for right_start in range(
            left_start if is_self_join else low, high, _BLOCK_ROWS
        ):
            right_block = right_indices[right_start : right_start + _BLOCK_ROWS]
            cosines = unit_vectors[left_block] @ unit_vectors[right_block].T
            is_candidate = cosines >= min_cosine - _COSINE_TOLERANCE
            flat_indices = np.flatnonzero(
                np.triu(is_candidate, 1)
                if is_self_join and right_start == left_start
                else is_candidate
            )
            left, right, cosines = (
                left_block[flat_indices // len(right_block)],
                right_block[flat_indices % len(right_block)],
                cosines.ravel()[flat_indices],
            )
            if (is_borderline := cosines < min_cosine + _COSINE_TOLERANCE).any():
                exact_cosines = (values[left_block] @ values[right_block].T).ravel()[
                    flat_indices
                ] / (norms[left] * norms[right])
                left, right = (
                    side[~is_borderline | (exact_cosines >= min_cosine)]
                    for side in (left, right)
                )
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            forest.link(left, right)
    nodes = tile["node"].to_numpy()
    return pa.table(
        {"node": nodes, "partners": match_counts, "root": nodes[forest.roots]}
    ).filter(match_counts > 0)


def _iter_blocks_by_dimension(
    vectors: pa.Array, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices into ``vectors``, unit vectors) for each block of vectors with the same dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for block in np.split(indices, range(block_rows, len(indices), block_rows)):
            values = _to_scaled_matrix(vectors.take(block))
            yield block, values / np.linalg.norm(values, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two (which is exact) so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
