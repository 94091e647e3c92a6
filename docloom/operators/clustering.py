"""Spherical k-means: unit-length centres that maximise the mean cosine similarity of vectors to their nearest centre.

Seeding and every iteration use the full dataset. Only the centres are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.functions.matrices import (
    sum_by_label,
    iter_normalized_blocks,
    to_normalized_matrix,
    normalize_rows,
)
from docloom.operators.matrix_sums import sum_matrix

# Training has converged when an iteration improves the mean similarity by less than this.
TOLERANCE = 0.002
_SEED_DRAWS = 2
_BUCKETS_PER_SEED = 4
_CENTRES_PER_PRODUCT = 128
_SAME_DIRECTION_TOLERANCE = 1e-9


def fit_centres(vectors: DataFrame, num_cells: int, dimensions: int) -> np.ndarray:
    """Fit ``num_cells`` centres to the ``vector`` column, or fewer if it has fewer distinct directions."""
    vectors = vectors.select("vector")
    centres = np.zeros((0, dimensions))
    while num_seeds := min(
        num_cells - len(centres), math.ceil(num_cells / _SEED_DRAWS)
    ):
        if not len(seeds := _sample_seeds(vectors, centres, num_seeds)):
            break
        centres = np.vstack([centres, seeds])
    return _refine_centres(vectors, centres) if len(centres) else centres


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's most similar centre.

    Near ties resolve to the lower index, so duplicate points always get the same centre. The number of centres grows
    with the table, so they are compared in blocks against a running maximum.
    """
    nearest = np.zeros(len(points), np.int64)
    running_max = np.full(len(points), -np.inf)
    for start in range(0, len(centres), _CENTRES_PER_PRODUCT):
        similarity = (points @ centres[start : start + _CENTRES_PER_PRODUCT].T).round(9)
        block_max = similarity.max(axis=1)
        nearest = np.where(
            block_max > running_max, start + similarity.argmax(axis=1), nearest
        )
        running_max = np.maximum(running_max, block_max)
    return nearest


def place(vectors: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and its cosine similarity to that centre."""
    cells = np.empty(len(vectors), np.int32)
    similarity = np.empty(len(vectors))
    for rows, points in iter_normalized_blocks(vectors):
        cells[rows] = find_nearest_centres(points, centres)
        similarity[rows] = np.sum(points * centres[cells[rows]], axis=1)
    return cells, similarity


def _sample_seeds(
    vectors: DataFrame, centres: np.ndarray, num_seeds: int
) -> np.ndarray:
    """Sample up to ``num_seeds`` new directions, weighted by distance from the existing centres as in k-means++.

    The vectors with the smallest exponential sampling keys (``time``) are selected. Keys derive from a hash of the
    vector, so sampling is deterministic and duplicates count once. Candidates are reduced per hash bucket (``heat``),
    so their number does not grow with the task count. A task only emits vectors that lower its minimum for a bucket.
    """
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_keys = np.full(_BUCKETS_PER_SEED * num_seeds, np.inf)
        for batch in batches:
            distance = np.ones(len(batch))
            bucket = batch["heat"].to_numpy()
            if len(broadcast_centres.value):
                distance -= place(batch["vector"], broadcast_centres.value)[1]
            sample_keys = batch["time"].to_numpy() / np.maximum(
                distance, _SAME_DIRECTION_TOLERANCE
            )
            eligible = np.flatnonzero(
                (distance > _SAME_DIRECTION_TOLERANCE)
                & (sample_keys < min_keys[bucket])
            )
            eligible = eligible[np.argsort(sample_keys[eligible])]
            selected = eligible[
                np.sort(np.unique(bucket[eligible], return_index=True)[1])[:num_seeds]
            ]
            min_keys[bucket[selected]] = sample_keys[selected]
            yield batch.set_column(1, "time", pa.array(sample_keys)).take(selected)

    vector_hash = F.xxhash64("vector")
    sample_key = -F.ln((F.shiftrightunsigned(vector_hash, 11) + 1) / 2.0**53)
    bucket = F.pmod(vector_hash, F.lit(_BUCKETS_PER_SEED * num_seeds))
    keyed_df = vectors.select("vector", sample_key.alias("time"), bucket.alias("heat"))
    by_bucket = keyed_df.mapInArrow(select_candidates, keyed_df.schema).groupBy("heat")
    candidates_df = by_bucket.agg(
        F.min("time").alias("time"), F.min_by("vector", "time").alias("vector")
    )
    seeds = to_normalized_matrix(
        candidates_df.orderBy("time").limit(num_seeds).toArrow()["vector"]
    )
    return (
        seeds[np.unique(seeds.round(6), axis=0, return_index=True)[1]]
        if len(seeds)
        else seeds
    )


def _cell_sums(
    batch: pa.RecordBatch, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the points in each cell, with the point count appended as the last element."""
    points = to_normalized_matrix(batch["vector"])
    return sum_by_label(
        find_nearest_centres(points, centres),
        np.hstack([points, np.ones((len(points), 1))]),
    )


def _refine_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    num_cells, dimensions = centres.shape
    while True:
        totals = sum_matrix(vectors, _cell_sums, centres, (num_cells, dimensions + 1))
        sums, count = totals[:, :-1], totals[:, -1].sum()
        prev_centres = centres
        centres = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centres
        )
        if np.sum(sums * (centres - prev_centres)) / count < TOLERANCE:
            return centres
