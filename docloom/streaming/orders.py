"""Streaming order enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.operators.enrichment import enrich
from docloom.operators.lookup import join_on_key
from docloom.session import cached
from docloom.sources.store import Draft, Store
from docloom.streaming.runner import start_store_updates


def maintain_enriched_orders(
    orders: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich incoming orders and upsert them into the ``orders`` table. A redelivered order overwrites its existing row.

    Only the products referenced by a batch are grouped, so a small batch does not shuffle the whole catalog.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch.select("value.product_id").distinct()) as product_ids:
            ordered_products = join_on_key(
                products,
                product_ids,
                "value.product_id",
                "product_id",
                "semi",
                null_matches=True,
            )
            draft.upsert(
                "orders",
                enrich(batch.dropDuplicates(["_id"]), ordered_products, warehouses),
                ["_id"],
            )

    return start_store_updates(orders, store, process_batch, every)
