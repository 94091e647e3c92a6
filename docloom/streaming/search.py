"""Incrementally update search indexes and saved search results. Assumes each document is delivered exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.operators.lookup import join_on_key
from docloom.operators.nearest import exact_nearest
from docloom.operators.ordered import best_scores
from docloom.operators.text_index import append_to_text_index, extract_field_texts
from docloom.sources.store import Draft, Store
from docloom.streaming.runner import start_store_updates


def maintain_text_index(
    documents: DataFrame,
    fields: Sequence[str],
    store: Store,
    index_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch to the named index. Postings and term statistics are committed atomically."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        append_to_text_index(
            draft,
            index_name,
            extract_field_texts(batch, fields),
            {"fields": list(fields)},
        )

    return start_store_updates(documents, store, process_batch, every)


def maintain_top_k_matches(
    items: DataFrame, queries: DataFrame, k: int, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``matches``: each saved query's exact ``k`` nearest items, with the items' non-vector columns.

    Each batch's results are merged with the current top-k matches, so earlier items are never rescanned.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        top_matches = join_on_key(
            exact_nearest(batch, queries, k),
            batch.drop("vector"),
            "item_id",
            "item_id",
            "inner",
        )
        if draft.has("matches"):
            top_matches = best_scores(
                draft.read("matches").unionByName(top_matches), "query_id", "item_id", k
            )
        draft.replace("matches", top_matches)

    return start_store_updates(items, store, process_batch, every)
