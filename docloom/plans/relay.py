"""Jobs that watch the change feed, relay it to a topic and consume that topic.

``topic`` is a folder or ``kafka://host:port/name``; by default it is the folder ``topic`` inside ``out_dir``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.shop import ORDERS, SHOP
from docloom.operators.messages import with_header_columns
from docloom.operators.ordered import with_position
from docloom.session import resolve_output_folder
from docloom.sources.change_feed import filter_collection_changes, stream_changes
from docloom.sources.store import Store
from docloom.sources.topics import (
    FolderTopic,
    FilteringTopic,
    MessageSink,
    Topic,
    open_topic,
)
from docloom.streaming import monitor, relay
from docloom.streaming.logged_relay import LoggedRelay
from docloom.streaming.runner import (
    run_append_stream,
    append_stream,
    read_committed_rows,
    await_queries,
)

# Operation types watched by default. Unlike the relay, this excludes replace events.
WATCHED_OPERATIONS = ("insert", "update", "delete")


def _resolve_outputs(
    spark: SparkSession, out_dir: str | None, topic: MessageSink | str | None
) -> tuple[str, Topic]:
    folder = resolve_output_folder(spark, out_dir)
    resolved_topic = topic or f"{folder}/topic"
    return folder, (
        open_topic(resolved_topic)
        if isinstance(resolved_topic, str)
        else resolved_topic
    )


def watch_order_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    db: str = SHOP,
    coll: str = ORDERS,
    operations: Sequence[str] = WATCHED_OPERATIONS,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one collection's change events to a table as they arrive, including late and duplicate events."""
    changes = filter_collection_changes(
        stream_changes(spark, data_dir), db, coll, operations
    ).selectExpr(
        "change_id",
        "operation_type",
        "document_id AS order_id",
        "full_document",
        "full_document_before_change",
        "updated_fields",
        "removed_fields",
        "cluster_time",
    )
    return run_append_stream(
        changes, f"{resolve_output_folder(spark, out_dir)}/changes", every
    )


def cdc_publish_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    db: str = SHOP,
    coll: str = ORDERS,
    topic: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish one collection's changes as keyed JSON messages, one per delivery, and return the topic's messages."""
    changes = filter_collection_changes(stream_changes(spark, data_dir), db, coll)
    folder, target = _resolve_outputs(spark, out_dir, topic)
    await_queries(relay.relay(changes, target, f"{folder}/relay", every))
    return target.read(spark).selectExpr("key AS message_key", "value AS message_value")


def cdc_publish_once(
    spark: SparkSession,
    data_dir: str,
    *,
    db: str = SHOP,
    coll: str = ORDERS,
    topic: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each change exactly once across redeliveries and restarts, and return the topic's events."""
    changes = filter_collection_changes(stream_changes(spark, data_dir), db, coll)
    folder, target = _resolve_outputs(spark, out_dir, topic)
    await_queries(
        relay.relay(changes, target, f"{folder}/relay", every, skip_copies=True)
    )
    messages = with_header_columns(target.read(spark))
    return messages.selectExpr(
        "change_id", "key AS message_key", "operation_type", "cluster_time"
    )


def cdc_publish_log(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = 4096,
    topic: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish order changes and log their status: ``change_seen``, followed by ``published`` or ``publish_error``.

    The topic rejects payloads larger than ``max_bytes``. Send failures never stop the stream, regardless of cause.
    """

    def to_log_entries(outcomes: DataFrame) -> DataFrame:
        entry_type = F.explode(
            F.array_compact(
                F.array(F.when(F.col("attempts") > 0, "change_seen"), "outcome")
            )
        )
        return outcomes.withColumn("entry_type", entry_type).selectExpr(
            "change_id",
            "entry_type",
            "operation_type",
            "document_id AS order_id",
            "payload_bytes",
            "logged_at",
        )

    folder, target = _resolve_outputs(spark, out_dir, topic)
    size_limited_topic = FilteringTopic(
        target, F.when(F.col("payload_bytes") > max_bytes, "too large")
    )
    publisher = LoggedRelay(
        size_limited_topic, Store(spark, f"{folder}/log"), to_log_entries, retries=0
    )
    return publisher.run(
        lambda: filter_collection_changes(
            stream_changes(spark, data_dir), SHOP, ORDERS
        ),
        every,
    )


def cdc_publish_with_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    retries: int = 3,
    reopen_seconds: float = 3,
    topic: MessageSink | str | None = None,
    feed: Callable[[SparkSession, str], DataFrame] = stream_changes,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish order changes with retries, and return the stored log of all message outcomes and feed failures.

    A send that exhausts its retries is logged with the topic's error and skipped. A failed ``feed`` is reopened after
    ``reopen_seconds`` and resumes from its checkpoint.
    """

    def to_log_entries(outcomes: DataFrame) -> DataFrame:
        return outcomes.selectExpr(
            "change_id", "document_id AS order_id", "outcome", "attempts", "detail"
        )

    folder, target = _resolve_outputs(spark, out_dir, topic)
    publisher = LoggedRelay(
        target, Store(spark, f"{folder}/log"), to_log_entries, retries, reopen_seconds
    )
    return publisher.run(
        lambda: filter_collection_changes(feed(spark, data_dir), SHOP, ORDERS), every
    )


def consume_order_changes(
    spark: SparkSession,
    topic: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse a topic of order changes into a typed table from the earliest offset, quarantining malformed messages."""
    folder, source = _resolve_outputs(spark, out_dir, topic)
    messages = source.stream(spark)
    parsed_changes = relay.parse_order_changes(messages)
    await_queries(
        append_stream(parsed_changes, f"{folder}/order_changes", every),
        append_stream(
            relay.get_malformed_messages(messages), f"{folder}/unreadable", every
        ),
    )
    return read_committed_rows(spark, f"{folder}/order_changes", parsed_changes.schema)


def cdc_fan_out(
    spark: SparkSession,
    data_dir: str,
    *,
    consumers: Sequence[str] = ("inventory", "analytics", "email"),
    late_consumers: Sequence[str] = ("audit",),
    topic: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish order changes once, fan them out to independent consumers, and return per-consumer metrics.

    ``late_consumers`` start after the others finish and resume from their own checkpoints.
    """
    folder, target = _resolve_outputs(spark, out_dir, topic)
    await_queries(
        relay.relay(
            filter_collection_changes(stream_changes(spark, data_dir), SHOP, ORDERS),
            target,
            f"{folder}/relay",
        )
    )
    relay.catch_up_consumers(
        spark, target, f"{folder}/consumers", [consumers, late_consumers]
    )
    consumer_dfs = [
        FolderTopic(f"{folder}/consumers/{name}")
        .read(spark)
        .withColumn("consumer", F.lit(name))
        for name in (*consumers, *late_consumers)
    ]
    return (
        with_header_columns(reduce(DataFrame.union, consumer_dfs))
        .groupBy("consumer", "operation_type")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("change_id").alias("changes"),
            F.count_distinct("document_id").alias("documents"),
            F.max("change_id").alias("last_change_id"),
        )
    )


def cdc_latest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 80,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a timeline of the latest ``length`` order changes, ranked newest first."""
    store = Store(spark, out_dir)
    await_queries(
        monitor.maintain_timeline(
            filter_collection_changes(stream_changes(spark, data_dir), SHOP, ORDERS),
            length,
            store,
            every,
        )
    )
    return with_position(store.read("timeline"), [F.desc("change_id")]).selectExpr(
        "int(position) AS position",
        "change_id",
        "operation_type",
        "document_id AS order_id",
        "cluster_time",
    )


def cdc_hourly_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of distinct changes, redeliveries and changes with a pre-image across the whole feed."""
    store = Store(spark, out_dir)
    await_queries(
        monitor.maintain_hourly_activity(stream_changes(spark, data_dir), store, every)
    )
    return store.read("activity")
