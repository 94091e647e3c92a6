"""Compute a payer's available balance before each transfer, excluding incoming credits.

Up to a payer's first rejected claim this is a running sum. A rejected claim leaves the balance unchanged, so a later,
smaller one may still succeed and the remaining transfers must be scanned sequentially. High-volume payers are split
into slices, which are scanned in parallel once each slice's starting balance is known.
"""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    preceding_max,
    preceding_sum,
)
from docloom.session import materialize
from docloom.sources.tables import create_small_df

MONEY_TYPE = "decimal(28,2)"


def group_by_payer(transfers: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(transfers, ["from_account"], ["created_at", "transfer_id"])


def with_available_balance(payers: OrderedGroups) -> DataFrame:
    """Add the ``available`` balance. Input rows need the payer's opening ``from_balance`` and a nullable ``claim``."""
    balance = F.col("from_balance")
    prior_claims = F.col("claimed")
    all_prior_funded = prior_claims <= F.greatest(balance, F.lit(0))
    running_totals = (
        payers.with_earlier(claimed=preceding_sum(F.col("claim")))
        .with_earlier(met=preceding_max(F.when(all_prior_funded, prior_claims)))
        .transform(materialize)
    )
    prefix_df = (
        running_totals.result()
        .filter(all_prior_funded)
        .withColumn("available", (balance - prior_claims).cast(MONEY_TYPE))
    )
    remaining = running_totals.transform(
        lambda df: df.filter(~all_prior_funded).withColumn(
            "start", (balance - F.col("met")).cast(MONEY_TYPE)
        )
    )
    scanned_df = _walk(
        _with_start_balances(
            remaining, _compute_slice_start_balances(remaining), "left"
        )
        if remaining.is_sliced
        else remaining
    )
    return prefix_df.unionByName(scanned_df).drop("claimed", "met")


def _with_start_balances(
    payers: OrderedGroups, start_balances: list[tuple], how: str
) -> OrderedGroups:
    balances_df = create_small_df(
        payers.rows.sparkSession,
        start_balances,
        f"from_account string, {SLICE_COLUMN} int, carried {MONEY_TYPE}",
    )
    joined = payers.transform(
        lambda df: df.join(
            F.broadcast(balances_df), ["from_account", SLICE_COLUMN], how
        )
    )
    return joined.transform(
        lambda df: df.withColumn("start", F.coalesce("carried", "start")).drop(
            "carried"
        )
    )


def _compute_slice_start_balances(payers: OrderedGroups) -> list[tuple]:
    """Return (payer, slice, starting balance) tuples, fewer than two per shuffle partition.

    A slice whose claims are all funded, or all too large, is resolved from its aggregates. Only slices in which funds
    run out need to be scanned first, and there are typically one or two of those per payer.
    """
    slice_stats_df = (
        payers.rows.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy("from_account", SLICE_COLUMN, "start")
        .agg(F.zeroifnull(F.sum("claim")), F.min("claim"))
    )
    balances = {}
    pending_slices = {}
    start_balances = []
    for payer, slice_id, opening_balance, total_claims, min_claim in sorted(
        slice_stats_df.collect()
    ):
        balances[payer] = opening_balance
        pending_slices.setdefault(payer, deque()).append(
            (slice_id, total_claims, min_claim)
        )
    while any(pending_slices.values()):
        slices_to_scan = []
        for payer, slices in pending_slices.items():
            while slices:
                slice_id, total_claims, min_claim = slices.popleft()
                start_balances.append((payer, slice_id, balances[payer]))
                if total_claims <= max(balances[payer], 0):
                    balances[payer] -= total_claims
                elif min_claim <= balances[payer] and slices:
                    slices_to_scan.append(start_balances[-1])
                    break
        if slices_to_scan:
            balances.update(
                _compute_remaining_balances(
                    _with_start_balances(payers, slices_to_scan, "inner")
                ).collect()
            )
    return start_balances


def _compute_remaining_balances(payers: OrderedGroups) -> DataFrame:
    available = F.col("available")
    claim = F.col("claim")
    balance_after = F.when(claim <= available, available - claim).otherwise(available)
    return _walk(payers).groupBy("from_account").agg(F.min(balance_after))


def _walk(payers: OrderedGroups) -> DataFrame:
    sorted_df = payers.in_order()
    return sorted_df.mapInArrow(
        _add_available_balance, f"{sorted_df.schema.toDDL()}, available {MONEY_TYPE}"
    ).drop(SLICE_COLUMN, "start")


def _add_available_balance(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = balance = None
    for batch in batches:
        available = []
        group_keys = zip(
            batch["from_account"].to_pylist(), batch[SLICE_COLUMN].to_pylist()
        )
        start_balances, claims = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("start", "claim")
        )
        for group_key, start_balance, claim in zip(group_keys, start_balances, claims):
            if group_key != current_key:
                current_key, balance = group_key, start_balance
            available.append(balance)
            if claim is not None and claim <= balance:
                balance -= claim
        yield batch.append_column(
            "available", pa.array(available, pa.decimal128(28, 2))
        )
