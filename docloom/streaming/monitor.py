"""Streaming monitoring tables for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docloom.functions.times import hour_start
from docloom.sources.store import Draft, Store
from docloom.streaming.copies import deduplicate_changes
from docloom.streaming.runner import start_store_updates


def maintain_timeline(
    changes: DataFrame, max_rows: int, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``timeline``: the latest ``max_rows`` distinct changes. The query keeps no state outside that table."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        candidates = (
            batch.union(draft.read("timeline")) if draft.has("timeline") else batch
        )
        draft.replace(
            "timeline",
            candidates.distinct().orderBy(F.desc("change_id")).limit(max_rows),
        )

    return start_store_updates(
        changes.select("change_id", "operation_type", "document_id", "cluster_time"),
        store,
        process_batch,
        every,
    )


def maintain_hourly_activity(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``activity``: counts of changes, redeliveries and pre-images by hour, collection and operation.

    Events can arrive arbitrarily late, so there is no watermark and hourly windows are never finalized.
    """
    group_keys = ["hour_start", "db", "coll", "operation_type"]
    deliveries = changes.withColumn(
        "hour_start", hour_start(F.col("cluster_time"))
    ).select(
        *group_keys,
        "change_id",
        F.col("full_document_before_change").isNotNull().alias("has_image")
    )
    deduplicated = deduplicate_changes(deliveries)
    is_event = F.col("is_event")
    activity = (
        deduplicated.withColumn("is_event", F.lit(True))
        .union(deliveries.withColumn("is_event", F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_event).alias("changes"),
            (F.count_if(~is_event) - F.count_if(is_event)).alias("redeliveries"),
            F.count_if(is_event & F.col("has_image")).alias("with_pre_image"),
        )
    )
    return start_store_updates(
        activity,
        store,
        lambda draft, batch: draft.upsert("activity", batch, group_keys),
        every,
    )
