"""Publish a change feed to a topic and consume messages from it."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docloom.functions.shop import order_fields
from docloom.operators.messages import from_messages, to_messages
from docloom.sources.topics import Topic
from docloom.streaming.copies import deduplicate_changes
from docloom.streaming.runner import append_stream, start, await_queries


def relay(
    changes: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    every: str | None = None,
    skip_copies: bool = False,
) -> StreamingQuery:
    """Publish one message per delivered change event, deduplicating first if ``skip_copies`` is set."""
    outgoing = deduplicate_changes(changes) if skip_copies else changes
    return start(topic.writer(to_messages(outgoing)), checkpoint_dir, every)


def parse_order_changes(messages: DataFrame) -> DataFrame:
    """Parse valid messages into typed rows. Status and total come from the full document, or the updated fields if it is null."""
    return (
        from_messages(messages)
        .filter("readable")
        .select(
            F.col("document_id").alias("order_id"),
            "operation_type",
            *order_fields(
                F.coalesce("full_document", "updated_fields"), "status", "total"
            ),
            "removed_fields",
            F.col("full_document_before_change").isNotNull().alias("has_before"),
            "cluster_time",
        )
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    return from_messages(messages).filter("NOT readable").select("key", "value")


def catch_up_consumers(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    consumer_phases: Sequence[Sequence[str]],
) -> None:
    """Append each consumer's unread messages to ``output_dir/<consumer>``, which also holds its checkpoint.

    Phases run sequentially, and the consumers within a phase run concurrently. A failed consumer does not block the
    others; errors are raised together once all consumers have finished.
    """
    failures = []
    for consumer_names in consumer_phases:
        for query in [
            append_stream(topic.stream(spark), f"{output_dir}/{name}")
            for name in consumer_names
        ]:
            try:
                await_queries(query)
            except StreamingQueryException as exc:
                failures.append(exc)
    if failures:
        raise ExceptionGroup("consumers failed", failures)
