"""Nearest neighbour search by cosine similarity.

``items`` have ``item_id`` and ``vector``, ``queries`` have ``query_id`` and ``vector``, and all vectors must be valid.
Results have ``query_id``, ``item_id``, ``score`` and ``rank``. Tasks compute scores by matrix multiplication and emit
only the top ``k`` candidates per query, so the full cross join is never materialized as rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docloom.functions.matrices import iter_normalized_blocks, to_normalized_matrix
from docloom.functions.values import is_in_list
from docloom.operators.ordered import best_scores
from docloom.session import materialize

# Broadcast up to this many queries (3 MB at 384 dimensions); larger query sets use a tiled join.
MAX_BROADCAST_QUERIES = 1024
# Target maximum number of items, and of queries, per tile.
TILE_ROWS = 8192
# Scores that differ by more than this cannot tie when rounded to six decimals.
_TIE_TOLERANCE = 2e-6


def _pair_schema(items: DataFrame, queries: DataFrame) -> StructType:
    query_type = queries.schema["query_id"].dataType
    item_type = items.schema["item_id"].dataType
    return (
        StructType()
        .add("query_id", query_type)
        .add("item_id", item_type)
        .add("score", "double")
    )


def _top_k_pairs(items: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` items per query, breaking ties as in ``best_scores``.

    Items are merged into a running top ``k`` one block at a time. Each item is identified by its rank in ID order.
    """
    id_order = pc.sort_indices(items["item_id"]).to_numpy()
    k = min(k, len(items))
    id_ranks = np.argsort(id_order)
    top_ranks = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    for item_rows, item_vectors in iter_normalized_blocks(items["vector"]):
        for query_rows, query_vectors in iter_normalized_blocks(queries["vector"]):
            candidate_ranks = np.hstack(
                [
                    top_ranks[query_rows],
                    np.broadcast_to(
                        id_ranks[item_rows], (len(query_vectors), len(item_vectors))
                    ),
                ]
            )
            similarity = np.hstack(
                [top_scores[query_rows], query_vectors @ item_vectors.T]
            )
            top_indices = np.argpartition(
                candidate_ranks - np.rint(similarity * 1e6) * len(items), k - 1, axis=1
            )[:, :k]
            top_ranks[query_rows], top_scores[query_rows] = np.take_along_axis(
                candidate_ranks, top_indices, 1
            ), np.take_along_axis(similarity, top_indices, 1)
    query_ids = queries["query_id"].take(np.repeat(np.arange(len(queries)), k))
    item_ids = items["item_id"].take(id_order[top_ranks.ravel()])
    return pa.table(
        {"query_id": query_ids, "item_id": item_ids, "score": top_scores.ravel()}
    )


def _take_rows(batch: pa.RecordBatch, rows: np.ndarray) -> pa.Table:
    """Select the ascending indices ``rows`` from a batch. Zero-copy if they are contiguous, as in a stored cell."""
    is_contiguous = rows[-1] - rows[0] < len(rows)
    return pa.table(
        batch.slice(rows[0], len(rows)) if is_contiguous else batch.take(rows)
    )


def exact_nearest(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the exact ``k`` nearest items for each query."""
    single_cell_inputs = items.withColumn("cell_id", F.lit(0)), queries.withColumn(
        "cells", F.lit([0])
    )
    return nearest_within_cells(*single_cell_inputs, k, max_broadcast)


def nearest_within_cells(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` nearest items among those whose ``cell_id`` is in the query's ``cells`` array.

    Small query sets are broadcast, so items are scanned once without a shuffle. Larger sets use a tiled join.
    Each task tracks the top ``k`` scores per query and prunes pairs that score below all of them.
    """
    query_table = (
        queries.select("query_id", "vector", "cells").limit(max_broadcast + 1).toArrow()
    )
    if len(query_table) > max_broadcast:
        return nearest_in_tiles(items, queries, k)
    query_rows_by_cell = defaultdict(list)
    for query_row, cells in enumerate(query_table["cells"].to_pylist()):
        for cell in cells:
            query_rows_by_cell[cell].append(query_row)
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        (query_table.drop_columns("cells"), query_rows_by_cell)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_queries, rows_by_cell = broadcast_queries.value
        top_scores = np.full((len(local_queries), k), -np.inf)
        for batch in batches:
            cell_ids = batch["cell_id"].to_numpy()
            for cell in np.unique(cell_ids):
                cell_items = _take_rows(batch, np.flatnonzero(cell_ids == cell))
                query_rows = rows_by_cell[cell]
                candidates = _top_k_pairs(cell_items, local_queries.take(query_rows), k)
                scores = candidates["score"].to_numpy().reshape(len(query_rows), -1)
                top_scores[query_rows] = np.sort(
                    np.hstack([top_scores[query_rows], scores])
                )[:, scores.shape[1] :]
                thresholds = (
                    top_scores[query_rows].min(axis=1, keepdims=True, initial=np.inf)
                    - _TIE_TOLERANCE
                )
                yield from candidates.filter(
                    (scores >= thresholds).ravel()
                ).to_batches()

    probed_items = items.filter(is_in_list("cell_id", query_rows_by_cell)).select(
        "cell_id", "item_id", "vector"
    )
    pairs = probed_items.mapInArrow(score_partition, _pair_schema(items, queries))
    return best_scores(pairs, "query_id", "item_id", k)


def nearest_in_tiles(
    items: DataFrame, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute ``nearest_within_cells`` with a tiled join that scales to any number of queries.

    Each cell is split into a grid of tiles based on its item and query counts, so a task processes only one tile
    at a time, even for heavily skewed cells.
    """
    queries = materialize(queries.select("query_id", "vector", "cells")).withColumn(
        "cell_id", F.explode("cells")
    )

    def count_splits(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell_id").agg(F.ceil(F.count("*") / tile_rows).alias(name))

    # Safe to broadcast: there is one row per cell, and the number of cells in an index is bounded.
    grid = F.broadcast(
        count_splits(items, "columns").join(count_splits(queries, "rows"), "cell_id")
    )

    def group_by_tile(
        rows: DataFrame, key: str, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        assignments = rows.join(grid, "cell_id").select(
            "cell_id",
            key,
            "vector",
            F.pmod(F.xxhash64(key), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)).alias(
                replication_axis
            ),
        )
        return assignments.groupBy("cell_id", "row", "column")

    def score_tile(tile_items: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _top_k_pairs(tile_items, tile_queries, k)

    tiles = group_by_tile(items, "item_id", "column", "row").cogroup(
        group_by_tile(queries, "query_id", "row", "column")
    )
    return best_scores(
        tiles.applyInArrow(score_tile, _pair_schema(items, queries)),
        "query_id",
        "item_id",
        k,
    )


def nearest_among_candidates(
    items: DataFrame,
    queries: DataFrame,
    pairs: DataFrame,
    k: int,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each query's ``k`` nearest items among the ``(query_id, item_id)`` candidates in ``pairs``.

    An item is sent to a tile once, with the IDs of its candidate queries. Each tile emits only its top ``k`` per query.
    """
    num_items, num_queries = pairs.agg(
        *map(F.approx_count_distinct, ("item_id", "query_id"))
    ).first()
    grid_columns, grid_rows = (
        math.ceil((count + 1) / tile_rows) for count in (num_items, num_queries)
    )
    row = F.pmod(F.xxhash64("query_id"), F.lit(grid_rows))
    column = F.pmod(F.xxhash64("item_id"), F.lit(grid_columns))
    query_ids_by_item = pairs.groupBy("item_id", row.alias("row")).agg(
        F.collect_list("query_id").alias("askers")
    )
    candidate_items = query_ids_by_item.join(
        items.select("item_id", "vector"), "item_id"
    ).withColumn("column", column)
    all_columns = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(grid_columns - 1))
    )
    replicated_queries = queries.select(
        "query_id", "vector", row.alias("row"), all_columns.alias("column")
    )

    def score_tile(tile_items: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not len(tile_items):
            return _top_k_pairs(tile_items, tile_queries, k)
        query_ids = tile_items["askers"].combine_chunks()
        item_indices = pc.list_parent_indices(query_ids).to_numpy()
        query_indices = pc.index_in(query_ids.flatten(), tile_queries["query_id"])
        scores = (
            to_normalized_matrix(tile_items["vector"])
            @ to_normalized_matrix(tile_queries["vector"]).T
        )[item_indices, query_indices.to_numpy()]
        scored_pairs = pa.table(
            {
                "query_id": query_ids.flatten(),
                "item_id": tile_items["item_id"].take(item_indices),
                "score": scores,
            }
        )
        sort_order = np.lexsort(
            [
                pc.rank(tile_items["item_id"]).to_numpy()[item_indices],
                -np.rint(scores * 1e6),
                query_indices,
            ]
        )
        sorted_queries = query_indices.to_numpy()[sort_order]
        return scored_pairs.take(
            sort_order[
                np.arange(len(sorted_queries))
                - np.searchsorted(sorted_queries, sorted_queries)
                < k
            ]
        )

    tiles = candidate_items.groupBy("row", "column").cogroup(
        replicated_queries.groupBy("row", "column")
    )
    return best_scores(
        tiles.applyInArrow(score_tile, _pair_schema(items, queries)),
        "query_id",
        "item_id",
        k,
    )
