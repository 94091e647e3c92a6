"""Incrementally maintain a collection replica, its status totals and its search index from the change feed."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docloom.functions.shop import order_fields
from docloom.operators import replay, text_index
from docloom.operators.documents import with_body
from docloom.session import cached
from docloom.sources.store import Draft, Store
from docloom.streaming.runner import start_store_updates

_SUM_COLUMNS = ("order_count", "with_total", "exact_sum")


def _bootstrap_replica(draft: Draft, documents: DataFrame) -> DataFrame:
    return draft.replace(
        "replica", replay.init_replica(documents), bucket_by=replay.DOCUMENT_KEY
    )


@contextmanager
def _read_affected_rows(draft: Draft, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the replica rows affected by a batch, reading only their buckets. Small batches need no shuffle of the replica."""
    with cached(batch.select("document_id").distinct()) as document_ids:
        yield draft.read("replica", near=document_ids).join(
            document_ids, "document_id", "semi"
        )


def maintain_replica(
    documents: DataFrame, changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Bootstrap the ``replica`` table from the backup once, then upsert the documents changed by each batch.

    Read it through ``replay.get_live_documents``: deleted documents remain as tombstones so late events cannot restore them.
    """
    store.seed("replica", replay.init_replica(documents), bucket_by=replay.DOCUMENT_KEY)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with _read_affected_rows(draft, batch) as before:
            draft.upsert(
                "replica", replay.apply_changes(before, batch), replay.DOCUMENT_KEY
            )

    return start_store_updates(changes, store, process_batch, every)


def _compute_status_deltas(replica: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its status totals, or its retraction when ``sign`` is -1.

    Adding and retracting doubles accumulates rounding error for as long as the stream runs. Totals are therefore
    summed as decimals, scaled within bands of nine orders of magnitude so that any double fits.
    """
    total = F.col("total")
    scale_exponent = F.greatest(
        F.zeroifnull(F.floor(F.log10(F.abs(total)) / 9)) * 9.0, F.lit(-306)
    )
    return (
        with_body(replay.get_live_documents(replica), "document")
        .select(*order_fields(F.col("body"), "status", "total"))
        .withColumn("unit", F.pow(F.lit(10.0), scale_exponent))
        .select(
            "status",
            "unit",
            F.lit(sign).alias("order_count"),
            (total.isNotNull().cast("int") * sign).alias("with_total"),
            (total / F.col("unit") * sign)
            .try_cast("decimal(26,16)")
            .alias("exact_sum"),
        )
    )


def _update_totals(draft: Draft, contributions: DataFrame) -> None:
    sums = contributions.groupBy("status", "unit").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    draft.replace("totals", sums.filter("order_count > 0"))


def read_status_totals(store: Store) -> DataFrame:
    """Return the order count and sum of order totals per status, as last written by ``maintain_status_totals``."""
    amount = F.when(
        F.col("with_total") > 0, F.col("exact_sum").cast("double") * F.col("unit")
    )
    by_status = store.read("totals").groupBy("status")
    return by_status.agg(
        F.sum("order_count").alias("order_count"), F.sum(amount).alias("total_sum")
    )


def maintain_status_totals(
    documents: DataFrame, changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``replica`` and ``totals``, committing both in the same store version.

    Each batch retracts the affected orders' previous contributions and adds their new ones, so the totals are never
    recomputed from the whole collection.
    """
    with store.publish() as initial_draft:
        if not initial_draft.has("totals"):
            _update_totals(
                initial_draft,
                _compute_status_deltas(_bootstrap_replica(initial_draft, documents), 1),
            )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with _read_affected_rows(draft, batch) as before:
            after = draft.upsert(
                "replica", replay.apply_changes(before, batch), replay.DOCUMENT_KEY
            )
            deltas = _compute_status_deltas(before, -1).union(
                _compute_status_deltas(after, 1)
            )
            _update_totals(draft, draft.read("totals").union(deltas))

    return start_store_updates(changes, store, process_batch, every)


def maintain_search_index(
    documents: DataFrame,
    changes: DataFrame,
    scope: Mapping,
    store: Store,
    index_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``replica`` and a text index of all its strings, committing both in the same store version.

    Each batch removes overwritten or deleted texts from the index and adds the new ones; a changed document's other texts
    are left untouched. ``scope`` holds the constant parts of the index's fields, such as database and collection.
    """

    def extract_texts(replica: DataFrame) -> DataFrame:
        live_docs = replay.get_live_documents(replica).withColumnRenamed(
            "document", "doc"
        )
        return text_index.extract_dynamic_texts(
            live_docs.withColumns({column: F.lit(scope[column]) for column in scope}),
            list(scope),
        )

    with store.publish() as initial_draft:
        if not initial_draft.has("replica"):
            text_index.build_text_index(
                initial_draft,
                index_name,
                extract_texts(_bootstrap_replica(initial_draft, documents)),
                {"dynamic": True},
            )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with _read_affected_rows(draft, batch) as before:
            after = draft.upsert(
                "replica", replay.apply_changes(before, batch), replay.DOCUMENT_KEY
            )
            text_index.update_text_index(
                draft, index_name, extract_texts(before), extract_texts(after)
            )

    return start_store_updates(changes, store, process_batch, every)
