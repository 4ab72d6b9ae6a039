"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rulesieve.operators.distribution import LookupSize, lookup_join
from rulesieve.storage import materialize, release_materialized

CandidateGenerator = Callable[[DataFrame, int], DataFrame]


def neighbours(edges: DataFrame, count: int) -> DataFrame:
    """Emit each edge's lower-ranked endpoint as a candidate representative for both of its endpoints."""
    min_endpoint = least(
        *(
            struct(col(f"{endpoint}_rank").alias("rank"), col(endpoint).alias("first"))
            for endpoint in "ab"
        )
    )
    return edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    ).select("node", "offer.*")


def connected_components(
    edge_list: DataFrame, generate_candidates: CandidateGenerator = neighbours
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in the two-column ``edge_list``.

    Each iteration assigns new pseudo-random ranks, maps every node to its lowest-ranked candidate
    representative, and rewrites the edges between the representatives. The graph shrinks by a constant
    factor per iteration regardless of topology, so even a long chain converges quickly.

    ``generate_candidates`` proposes representatives known to be connected to each node. It takes the edges
    (``a_rank``, ``a``, ``b_rank``, ``b``) and their count, and must return at least one row
    (``node``, ``rank``, ``first``) per node.
    """
    edges = materialize(_normalize_edges(edge_list))
    iterations = []
    while (edges_size := LookupSize.of(edges)).keys:
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(len(iterations)), endpoint)
            for endpoint in "ab"
        }
        candidates = generate_candidates(edges.withColumns(ranks), edges_size.keys)
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min(struct("rank", "first"))["first"].alias("component")
            )
        )
        size = LookupSize(2 * edges_size.bytes, 2 * edges_size.keys)
        iterations.append((mapping, size))
        contracted = materialize(
            _normalize_edges(
                _remap_nodes(
                    _remap_nodes(edges, "a", mapping, size), "b", mapping, size
                )
            )
        )
        release_materialized(edges)
        edges = contracted
    if not iterations:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse order, resolving each against the smaller ones from later iterations.
    components, size = iterations.pop()
    for mapping, mapping_size in reversed(iterations):
        resolved = materialize(_remap_nodes(mapping, "component", components, size))
        release_materialized(mapping, components)
        components, size = resolved, mapping_size
    return components


def _normalize_edges(edge_list: DataFrame) -> DataFrame:
    ordered = edge_list.select(
        least(*edge_list.columns).alias("a"), greatest(*edge_list.columns).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, size: LookupSize
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives. High-degree nodes can heavily skew the join key."""
    joined = lookup_join(df, mapping.toDF(column, "moved_to"), [column], "left", size)
    return joined.withColumn(column, coalesce("moved_to", column)).select(*df.columns)
