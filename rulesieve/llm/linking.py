"""Shared helpers for near-duplicate detection: splitting skewed cells and grouping rows into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rulesieve.llm.frames import join_lookup_null_safe
from rulesieve.operators.components import connected_components
from rulesieve.storage import materialize

EDGES_PER_TASK = 500_000
# A cell's CORE rows are already known to be connected; VISITOR rows are compared with each other in another cell.
CORE, RESIDENT, VISITOR = range(3)


class UnionFind:
    """Disjoint sets over ``range(size)``. Lets a task track connectivity without storing the edges it finds."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair. Afterwards ``roots`` maps every element to the smallest member of its set."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def tiles(entries: DataFrame, rows_per_block: int) -> DataFrame:
    """Replicate the rows of each ``cell`` into tiles of bounded size, so each candidate pair is compared once.

    ``role`` determines the candidate pairs: all pairs except those of two ``CORE`` rows or two ``VISITOR`` rows.
    The rows of each role are hashed by ``node`` into blocks of about ``rows_per_block``. A ``tile`` pairs a block
    with itself or with a later block; ``second`` flags the rows of the later block.
    """
    role = col("role")
    roles = {"cores": CORE, "residents": RESIDENT, "visitors": VISITOR}
    count_exprs = (
        ceil(count_if(role == role_id) / rows_per_block).alias(name)
        for name, role_id in roles.items()
    )
    block_counts = entries.groupBy("cell").agg(*count_exprs)
    cores, residents, visitors = map(col, roles)
    block = array(lit(0), cores, cores + residents)[role] + pmod(
        xxhash64("node"), array(*roles)[role]
    )
    first = when(role == CORE, cores).otherwise(0)
    last = cores + residents + when(role == VISITOR, 0).otherwise(visitors) - 1
    paired_blocks = when(first <= last, sequence(first, last))
    replicated = join_lookup_null_safe(
        entries, materialize(block_counts), ["cell"]
    ).select("*", block.alias("part"), explode(paired_blocks).alias("partner"))
    tile = struct(
        "cell",
        least("part", "partner").alias("low"),
        greatest("part", "partner").alias("high"),
    )
    return replicated.select(
        tile.alias("tile"),
        (col("part") > col("partner")).alias("second"),
        *entries.columns,
    )


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``linked`` and ``component_id``, the minimum ``first_id`` over a ``node`` and all nodes connected to it."""

    def propose_roots(remaining_edges: DataFrame, edge_count: int) -> DataFrame:
        partitioned = remaining_edges.repartition(
            math.ceil(edge_count / edges_per_task)
        )
        return partitioned.mapInArrow(
            _contract_local_edges, "node bigint, rank bigint, first bigint"
        )

    components = connected_components(edges, propose_roots)
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest"))
    )
    joined = nodes.join(
        join_lookup_null_safe(components, materialize(min_ids), ["component"]),
        "node",
        "left",
    )
    return joined.select(
        *nodes.columns,
        col("component").isNotNull().alias("linked"),
        coalesce("smallest", "first_id").alias("component_id"),
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, which avoids most iterations of the distributed contraction."""
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    # The hash is one-to-one on 64-bit integers, so each rank uniquely identifies its node.
    ranks, first_indices, inverse = np.unique(
        np.concatenate([edges["a_rank"], edges["b_rank"]]),
        return_index=True,
        return_inverse=True,
    )
    union_find = UnionFind(len(ranks))
    nodes = endpoints[first_indices]
    union_find.link(*np.split(inverse, 2))
    yield pa.record_batch(
        {
            "node": nodes,
            "rank": ranks[union_find.roots],
            "first": nodes[union_find.roots],
        }
    )
