"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.lookup import join_on_key
from docloom.session import materialize

_EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column bigint edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. The large-star and small-star steps of Kiveris et al. (2014) reduce each component
    to a star in a number of iterations logarithmic in its size. Neighbour lists are never collected: they are reduced
    with ``min`` before the shuffle. Each iteration is materialized, so executor loss only affects the current one.
    """
    edges = materialize(_contract_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(_small_star(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition and return the distinct edges from ``high`` to ``low``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= _EDGE_BATCH_SIZE:
                yield pa.record_batch(
                    list(build_spanning_stars(*np.hstack(buffer))), ["high", "low"]
                )
                buffer = []
        if buffer:
            yield pa.record_batch(
                list(build_spanning_stars(*np.hstack(buffer))), ["high", "low"]
            )

    # Sort so that a retried task emits the same edges as the original attempt.
    sorted_edges = edges.hint("rebalance").sortWithinPartitions(*edges.columns)
    return sorted_edges.mapInArrow(
        contract_partition, "high bigint, low bigint"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``high`` endpoint appears in exactly one edge."""
    by_node = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    ).groupBy("node")
    return (
        by_node.agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    return join_on_key(edges, _min_neighbours(edges), "low", "high").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that neighbour."""
    return join_on_key(edges, _min_neighbours(edges), "high", "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest"
    )
