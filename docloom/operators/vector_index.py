"""A stored IVF index for approximate cosine search: vectors are clustered into cells, and queries probe the nearest."""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.functions.matrices import (
    BLOCK_ROWS,
    as_matrix,
    iter_normalized_blocks,
    to_normalized_matrix,
    to_vector_column,
)
from docloom.functions.vectors import fingerprint
from docloom.operators import clustering
from docloom.operators.lookup import join_on_key, collect_ordered_list
from docloom.operators.nearest import (
    exact_nearest,
    nearest_in_tiles,
    nearest_within_cells,
)
from docloom.operators.ordered import draw, top_k_per_group
from docloom.session import materialize, run_concurrently, vector_batches
from docloom.sources.store import Draft, Store, Version

# Centroids are broadcast to every task, so the cell count is capped. With default sizing this fits 68 billion vectors.
MAX_CELLS = 1 << 18

# Optional index settings and their defaults. A definition must also provide ``dimensions``.
DEFAULT_SETTINGS = {
    "cells": None,
    "probes": None,
    "target_recall": 0.95,
    "trial_queries": 128,
}
_TRIAL_NEIGHBOURS = 10
_CELL_ITEM_KEY = ["cell_id", "item_id"]


@dataclass(frozen=True)
class VectorIndex:
    """A snapshot of the index ``name`` at one store version. A search reads ``probes`` cells per query."""

    version: Version
    name: str
    centres: np.ndarray
    sizes: np.ndarray
    probes: int

    @classmethod
    def load(cls, version: Version, name: str) -> "VectorIndex":
        cells = version.read(f"{name}.centres").toArrow().sort_by("cell_id")
        return cls(
            version,
            name,
            as_matrix(cells["centre"]),
            cells["size"].to_numpy(),
            version.notes["probes"][name],
        )

    @property
    def vectors(self) -> DataFrame:
        """Rows of ``item_id``, ``vector``, ``cell_id`` and the ``similarity`` to that cell's centroid."""
        return self.version.read(f"{self.name}.vectors")

    def search(
        self, queries: DataFrame, k: int, num_probes: int | None = None
    ) -> DataFrame:
        """Search like ``exact_nearest`` within each query's ``num_probes`` nearest cells, reading only their buckets.

        Unseen vectors are harder to route than indexed ones, so the default is at least sqrt(number of cells).
        """
        num_probes = num_probes or max(self.probes, math.isqrt(len(self.centres)))
        with vector_batches(queries.sparkSession):
            routed_queries = materialize(self.with_cells(queries, k, num_probes))
        candidates = self.version.read(
            f"{self.name}.vectors",
            near=routed_queries.select(F.explode("cells").alias("cell_id")),
        )
        return nearest_within_cells(candidates, routed_queries, k)

    def with_cells(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Add each query's ``num_probes`` nearest ``cells``, or more if those contain fewer than ``k`` vectors."""
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            (self.centres, self.sizes)
        )

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, sizes = broadcast_cells.value
            for batch in batches:
                for row_slice, points in iter_normalized_blocks(batch["vector"]):
                    cells = [
                        ranked_cells[
                            : max(
                                num_probes,
                                np.searchsorted(np.cumsum(sizes[ranked_cells]), k) + 1,
                            )
                        ].astype(np.int32)
                        for ranked_cells in _rank_cells_by_distance(points, centroids)
                    ]
                    yield batch[row_slice].append_column(
                        "cells", pa.array(cells, pa.list_(pa.int32()))
                    )

        query_vectors = queries.select("query_id", "vector")
        return query_vectors.mapInArrow(
            route, f"{query_vectors.schema.toDDL()}, cells array<int>"
        )


def _rank_cells_by_distance(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cell IDs for each point, ordered from nearest to farthest."""
    for chunk in np.split(points, range(256, len(points), 256)):
        yield from np.argsort(
            -(chunk @ centroids.reshape(-1, chunk.shape[1]).T), axis=1
        )


def build_vector_index(
    draft: Draft, name: str, items: DataFrame, definition: Mapping
) -> VectorIndex:
    """Fit centroids on all items and store the index partitioned by cell.

    ``definition`` contains ``dimensions`` and any overrides of ``DEFAULT_SETTINGS``. ``cells`` defaults to the square
    root of the distinct vector count. Unless given, ``probes`` is tuned to reach ``target_recall`` on a sample of
    ``trial_queries`` stored vectors, so poorly clustered data reduces speed rather than recall.
    """
    settings = DEFAULT_SETTINGS | dict(definition)
    if (num_cells := settings["cells"]) is None:
        num_cells = (
            math.isqrt(
                items.agg(F.approx_count_distinct(F.xxhash64("vector"))).first()[0]
            )
            + 1
        )
    if not 1 <= num_cells <= MAX_CELLS:
        raise ValueError(f"an index has from 1 to {MAX_CELLS} cells, not {num_cells}")
    with vector_batches(draft.spark):
        centroids = clustering.fit_centres(items, num_cells, settings["dimensions"])
        vectors = draft.replace(
            f"{name}.vectors", _assign_cells(items, centroids), bucket_by=["cell_id"]
        )
        steps = (
            lambda: _store_centres(
                draft, name, centroids, _cell_sizes(vectors, len(centroids))
            ),
            lambda: settings["probes"]
            or _estimate_probes(vectors, centroids, settings),
        )
        sizes, num_probes = run_concurrently(draft.spark, operator.call, steps)
    draft.notes.setdefault("indexes", {})[name] = {
        "kind": "vector",
        "similarity": "cosine",
        **definition,
    }
    draft.notes.setdefault("probes", {})[name] = num_probes
    return VectorIndex(draft, name, centroids, sizes, num_probes)


def refresh_vector_index(
    draft: Draft, name: str, changed: DataFrame, deleted: DataFrame
) -> VectorIndex:
    """Upsert new or ``changed`` items and remove each ``item_id`` in ``deleted``. Deletes take precedence.

    Centroids are not refitted, and no other vector is read or written. The operation is idempotent.
    """
    index = VectorIndex.load(draft, name)
    table = f"{name}.vectors"
    changed = changed.join(deleted, "item_id", "anti").dropDuplicates(["item_id"])
    if not len(index.centres):
        return build_vector_index(
            draft, name, materialize(changed), draft.notes["indexes"][name]
        )
    new_entries = materialize(_assign_cells(changed, index.centres))
    affected_ids = new_entries.select("item_id").union(deleted.select("item_id"))
    old_entries = materialize(
        index.vectors.select(*_CELL_ITEM_KEY).join(affected_ids, "item_id", "semi")
    )
    updates = new_entries.unionByName(
        old_entries.join(new_entries, _CELL_ITEM_KEY, "anti"), allowMissingColumns=True
    )
    draft.upsert(table, updates, _CELL_ITEM_KEY, deleted="similarity IS NULL")
    size_deltas = _cell_sizes(new_entries, len(index.centres)) - _cell_sizes(
        old_entries, len(index.centres)
    )
    return replace(
        index,
        sizes=_store_centres(draft, name, index.centres, index.sizes + size_deltas),
    )


def _cell_sizes(vectors: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(vectors.groupBy("cell_id").count().collect())
    return np.array([counts.get(cell_id, 0) for cell_id in range(num_cells)], np.int64)


def _store_centres(
    draft: Draft, name: str, centroids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    columns = {
        "cell_id": np.arange(len(centroids), dtype=np.int32),
        "centre": to_vector_column(centroids),
        "size": sizes,
    }
    draft.replace(
        f"{name}.centres", draft.spark.createDataFrame(pa.table(columns)).coalesce(1)
    )
    return sizes


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_centroids = items.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids, similarity = map(
                pa.array, clustering.place(batch["vector"], broadcast_centroids.value)
            )
            assigned = batch.append_column("cell_id", cell_ids).append_column(
                "similarity", similarity
            )
            # Batches are copied when returned to Spark, so split the output into blocks as well.
            yield from pa.table(assigned).to_batches(BLOCK_ROWS)

    item_vectors = items.select("item_id", "vector")
    return item_vectors.mapInArrow(
        assign, f"{item_vectors.schema.toDDL()}, cell_id int, similarity double"
    )


def _estimate_probes(
    vectors: DataFrame, centroids: np.ndarray, settings: Mapping
) -> int:
    """Estimate the probe count needed for the target recall by running exact k-NN for a sample of the vectors."""
    sample = draw(
        vectors.select("vector"), "vector", settings["trial_queries"]
    ).toArrow()
    if not len(sample):
        return 1
    query_matrix = to_normalized_matrix(sample["vector"])
    queries = pa.table(
        {
            "query_id": np.arange(len(query_matrix)),
            "vector": to_vector_column(query_matrix),
        }
    )
    labelled = vectors.select(F.col("cell_id").alias("item_id"), "vector")
    ground_truth = exact_nearest(
        labelled, vectors.sparkSession.createDataFrame(queries), _TRIAL_NEIGHBOURS + 1
    )
    neighbours = ground_truth.filter("rank > 1").toArrow()
    cell_ranks = np.argsort(
        np.array(list(_rank_cells_by_distance(query_matrix, centroids))), axis=1
    )
    required_probes = (
        cell_ranks[neighbours["query_id"].to_numpy(), neighbours["item_id"].to_numpy()]
        + 1
    )
    return (
        int(np.quantile(required_probes, settings["target_recall"], method="higher"))
        if len(required_probes)
        else 1
    )


def approx_knn_self_join(
    items: DataFrame, k: int, store: Store, definition: Mapping
) -> DataFrame:
    """Return each item's approximate ``k`` nearest other items: ``item_id``, ``rank``, ``neighbour_id``, ``score``.

    Duplicate vectors share one query, and only the first ``k + 1`` of them can appear as neighbours, so only those
    are indexed. This avoids a cost that is quadratic in the number of duplicates.
    """
    fingerprinted = items.withColumn("copy_of", fingerprint(F.col("vector")))
    candidates = materialize(
        top_k_per_group(fingerprinted, ["copy_of"], ["item_id"], k + 1)
    )
    with store.publish() as draft:
        index = build_vector_index(draft, "neighbours", candidates, definition)
    queries = candidates.filter("rank = 1").withColumnRenamed("copy_of", "query_id")
    matches = nearest_in_tiles(
        index.vectors, index.with_cells(queries, k + 1, index.probes), k + 1
    )
    neighbour_lists = matches.groupBy("query_id").agg(
        collect_ordered_list(F.struct("item_id", "score"), "rank").alias("near")
    )
    neighbours = F.slice(
        F.filter("near", lambda neighbour: neighbour.item_id != F.col("item_id")), 1, k
    )
    return (
        join_on_key(
            fingerprinted.select("item_id", "copy_of"),
            neighbour_lists,
            "copy_of",
            "query_id",
            "inner",
        )
        .select("item_id", F.posexplode(neighbours).alias("place", "other"))
        .selectExpr(
            "item_id",
            "place + 1 AS rank",
            "other.item_id AS neighbour_id",
            "other.score",
        )
    )
