"""Distributed aggregation of a fixed-size matrix over a DataFrame of any size, used for model training."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from docloom.functions.matrices import as_matrix, sum_by_label, to_vector_column

Contribution = Callable[[pa.RecordBatch, Any], tuple[np.ndarray, np.ndarray]]
_ROW_SCHEMA = "row bigint, values array<float>"
_INPUT_BATCH_SIZE = 1024


def sum_matrix(
    df: DataFrame, contribution_fn: Contribution, model: Any, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``contribution_fn(batch, model)`` over all batches into a matrix of the given shape.

    ``contribution_fn`` returns distinct row indices and the values to add to those rows. ``model`` is broadcast and
    must be of bounded size. Each task emits one partial sum per matrix row, and these are merged after a shuffle by
    row, so the driver collects a single matrix regardless of the number of tasks.
    """
    # A plain broadcast would pickle the model's class by name, which executors without this package cannot resolve.
    broadcast_model = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def accumulate(
        contributions: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for row_indices, values in contributions:
            total[row_indices] += values
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "values": to_vector_column(total[nonzero_rows].astype(np.float32)),
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(broadcast_model.value)
        chunk_size = _INPUT_BATCH_SIZE
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        return accumulate(contribution_fn(chunk, local_model) for chunk in chunks)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return accumulate(
            sum_by_label(batch["row"].to_numpy(), as_matrix(batch["values"]))
            for batch in batches
        )

    sums = (
        df.mapInArrow(compute_partial_sums, _ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(merge_partial_sums, _ROW_SCHEMA)
        .toArrow()
    )
    broadcast_model.unpersist()
    result = np.zeros(shape)
    result[sums["row"].to_numpy()] = as_matrix(sums["values"]).reshape(-1, shape[1])
    return result
