"""Incrementally update the offer summary from a stream of impression events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.operators import rollup
from docloom.sources.store import Draft, Store
from docloom.streaming.runner import start_store_updates


def maintain_offer_summary(
    events: DataFrame,
    offers: DataFrame,
    cutoff_time: datetime,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``devices`` and ``summary`` tables. Each batch reads only the buckets of the affected offers.

    The device table holds the state, so late events are never dropped. Keeping it in the store rather than in Spark's
    streaming state also leaves adaptive query execution enabled, which handles join skew from hot offers.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_devices = rollup.aggregate_by_device(
            rollup.match_events_to_offers(batch, offers, cutoff_time)
        )
        offer_key = rollup.OFFER_KEY
        merge_aggregates = rollup.device_merge_aggregates()
        changed = draft.accumulate(
            "devices",
            batch_devices,
            [*offer_key, "ifa"],
            merge_aggregates,
            bucket_by=offer_key,
        )
        draft.upsert(
            "summary",
            rollup.aggregate_by_offer(
                rollup.filter_by_offers(draft.read("devices", near=changed), changed)
            ),
            offer_key,
        )

    return start_store_updates(
        events.select("_id", "event_time", "weight"), store, process_batch, every
    )
