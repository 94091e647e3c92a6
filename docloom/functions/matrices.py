"""Executor-side helpers for converting between Arrow vector columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of vectors upcast to double precision at a time: 1.5 MB at 384 dimensions.
BLOCK_ROWS = 512


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0).astype(np.float64)
    # Scale by the largest magnitude first to avoid overflow and underflow when squaring.
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors without nulls to a matrix."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(as_matrix(vectors))


def iter_normalized_blocks(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's row slice and ``to_normalized_matrix`` result, one at a time to bound memory use."""
    for start in range(0, len(vectors), BLOCK_ROWS):
        row_slice = slice(start, start + BLOCK_ROWS)
        yield row_slice, to_normalized_matrix(vectors[row_slice])


def sum_by_label(
    labels: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and the sum of the matrix rows for each label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    sums = [
        matrix[row_indices].sum(axis=0) for row_indices in np.split(order, starts)[1:]
    ]
    return unique_labels, np.reshape(sums, (len(unique_labels), matrix.shape[1]))


def sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Sum the rows at ``row_indices`` by zero-based group ID. Equivalent to a sparse matrix product.

    Each iteration adds the next row of every unfinished group, so many small groups need only a few iterations.
    """
    sizes = np.bincount(group_ids)
    grouped_indices = row_indices[np.argsort(group_ids, kind="stable")]
    size_order = np.argsort(-sizes)
    starts = (np.cumsum(sizes) - sizes)[size_order]
    sums = np.zeros((len(sizes), matrix.shape[1]), np.result_type(matrix, np.int32))
    for step, n_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))):
        sums[:n_active] += matrix[grouped_indices[starts[:n_active] + step]]
    return sums[np.argsort(size_order)]


def to_vector_column(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
