"""Run checkpointed streaming queries that can be stopped at any point and resumed without data loss or duplicates.

``every`` is a processing-time trigger interval, such as ``"30 seconds"``, for a long-running query. If it is omitted,
the query processes all available data and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from docloom.sources.store import Draft, Store

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option("checkpointLocation", checkpoint_dir).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def append_stream(
    stream_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start(
        stream_df.writeStream.format("parquet").option("path", path),
        f"{path}/_checkpoint",
        every,
    )


def read_committed_rows(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the committed rows of a table written by ``append_stream``."""
    return spark.read.schema(schema).parquet(path)


def run_append_stream(
    stream_df: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Run ``append_stream`` until it terminates and return the output table."""
    await_queries(append_stream(stream_df, path, every))
    return read_committed_rows(stream_df.sparkSession, path, stream_df.schema)


def get_batch_key(batch: DataFrame) -> str:
    """Return a unique micro-batch key that is stable across retries. Only valid while the batch is being processed."""
    get_property = batch.sparkSession.sparkContext.getLocalProperty
    return f"{get_property('sql.streaming.queryId')}-{get_property('streaming.sql.batchId')}"


def start_store_updates(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each batch of new or updated rows and commits one store version.

    The batch ID is committed with its changes, so writes are idempotent when Spark replays a batch after a restart.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.publish() as draft:
            last_batch_ids = draft.notes.setdefault("applied_batches", {})
            if batch_id > last_batch_ids.get(query_id, -1):
                process_batch(draft, batch)
                last_batch_ids[query_id] = batch_id
            else:
                # Force evaluation of the replayed batch: Spark's streaming state only advances when it is computed.
                batch.write.format("noop").mode("append").save()

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once),
        f"{store.path}/checkpoint",
        every,
    )
