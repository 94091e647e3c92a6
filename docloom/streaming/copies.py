"""Deduplicate events that are delivered more than once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(False), return_index=True)[1]] = True
    return pa.array(is_first)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, however late duplicates arrive. Every ID stays in Spark's state store.

    Spark does not deduplicate a stream before the shuffle, so a heavily duplicated event would skew a single task.
    To avoid this, each task first deduplicates within its Arrow batches. Only the IDs are sent to Python.
    """
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return changes.filter(is_first("change_id")).dropDuplicates(["change_id"])
