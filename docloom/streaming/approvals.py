"""Match approval requests with their decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docloom.operators.ledger import approval, transfer_deadline
from docloom.sources.store import Draft, Store
from docloom.streaming.runner import start_store_updates


def maintain_approval_results(
    requests: DataFrame,
    decisions: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``verdicts`` table by matching requests and decisions on ``_id``.

    Requests have ``created_at``; decisions have ``decision`` and ``decided_at``. The earliest decision per request is
    used. Either side may arrive first or arbitrarily late, so a watermark cannot finalize a request. A request with no
    decision is recorded as timed out, and its row is updated if a decision made within the deadline arrives later.
    """
    decision = F.when(
        F.col("decided_at").isNotNull(), F.struct("decided_at", "decision")
    )
    resolved_at = F.when(
        F.col("verdict") == "timed_out", transfer_deadline()
    ).otherwise(F.col("decided_at"))
    results = (
        requests.unionByName(decisions, allowMissingColumns=True)
        .groupBy(F.col("_id").alias("transfer_id"))
        .agg(F.min("created_at").alias("created_at"), F.min(decision).alias("answer"))
        .filter(F.col("created_at").isNotNull())
        .select("transfer_id", "created_at", "answer.*")
        .withColumn("verdict", approval())
        .select("transfer_id", "verdict", resolved_at.alias("resolved_at"))
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.upsert("verdicts", batch, ["transfer_id"])

    return start_store_updates(results, store, upsert_batch, trigger_interval)
