"""Vectorized processing of Arrow text batches, sliced to bound each task's memory use."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docloom.llm.columns import unique_column_name

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of roughly ``slice_bytes`` bytes, without splitting any value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name for each slice of the non-null ``input_col``."""
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                columns = compute(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a filter on one of its outputs.
    temp_col = unique_column_name(df, "computed")
    df = df.withColumn(temp_col, compute_batches.asNondeterministic()(input_col))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def broadcast_cached[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size. Each Python worker unpickles it once, so its caches persist across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]

    return get_value


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and each list's offset into them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's offset into them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def count_true_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def join_segments(
    items: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), items),
        pa.scalar(separator, items.type),
    )
