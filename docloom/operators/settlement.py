"""Determine which approved transfers are funded, with serial semantics where incoming credits can be spent.

Whether a transfer is funded depends on which earlier ones committed, so a running sum is not enough. Instead, this
iterates over the pending legs: the debit and the credit of every undecided transfer.

* An *account pass* scans all accounts in parallel. Each tracks a lower and an upper bound on its balance, which
  differ by its pending credits. A debit within the lower bound commits and one above the upper bound fails. A large
  account is split into slices, each initialized with bounds derived from the preceding slices.
* When few legs remain, or a pass makes little progress, the remaining legs form dependency chains. Accounts are then
  grouped into connected components by pending transfer. Components are settled in parallel, each one sequentially.

Each step is materialized before the next one starts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.components import find_component_roots
from docloom.operators.funds import MONEY_TYPE
from docloom.operators.lookup import join_on_key
from docloom.operators.ordered import SLICE_COLUMN, OrderedGroups, preceding_sum
from docloom.session import materialize, get_max_task_rows

# Run another account pass only if the previous one left less than this fraction of the legs pending.
_PROGRESS_THRESHOLD = 0.75
_LEG_ORDER = ("created_at", "transfer_id", "is_credit")
_DECISION_SCHEMA = "transfer_id string, covered boolean"


def find_funded_transfers(approved: DataFrame) -> DataFrame:
    """Return the ``transfer_id`` of each transfer that commits.

    ``approved`` has ``transfer_id``, ``created_at``, a positive ``amount``, and the account and opening balance of
    both sides: ``from_account``, ``from_balance``, ``to_account`` and ``to_balance``.
    """
    legs = OrderedGroups.of(build_transfer_legs(approved), ["account"], _LEG_ORDER)
    decisions = []
    num_pending = math.inf
    while True:
        decisions.append(materialize(_run_account_pass(legs)))
        legs = _drop_decided_legs(legs, decisions[-1])
        prev_pending = num_pending
        if (
            not get_max_task_rows(approved.sparkSession)
            < (num_pending := legs.rows.count())
            < _PROGRESS_THRESHOLD * prev_pending
        ):
            break
    decisions.append(
        materialize(
            partition_independent_groups(legs.result()).mapInPandas(
                _settle_sequentially, _DECISION_SCHEMA
            )
        )
    )
    return reduce(DataFrame.union, decisions).where("covered").select("transfer_id")


def partition_independent_groups(legs: DataFrame) -> DataFrame:
    """Return the legs that can affect a decision, partitioned by connected component (``group``) and sorted.

    A credit matters only if its account has a later pending debit, so receive-only accounts do not link components.
    """
    last_debits = (
        legs.where("NOT is_credit")
        .groupBy("account")
        .agg(F.max("created_at").alias("last_debit"))
    )
    relevant_legs = join_on_key(legs, last_debits, "account", "account").where(
        "created_at <= last_debit"
    )
    relevant_legs = materialize(relevant_legs.withColumn("node", F.xxhash64("account")))
    edges = relevant_legs.groupBy("transfer_id").agg(
        F.max("node").alias("high"), F.min("node").alias("low")
    )
    with_roots = join_on_key(
        relevant_legs,
        find_component_roots(edges.where("high > low").drop("transfer_id")),
        "node",
        "node",
    )
    num_partitions = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = with_roots.withColumn(
        "group", F.coalesce("root", "node")
    ).repartition(num_partitions, "group")
    sorted_legs = partitioned.sortWithinPartitions("group", *_LEG_ORDER)
    return sorted_legs.select(
        "group", "transfer_id", "account", "is_credit", "amount", "settled"
    )


def build_transfer_legs(approved: DataFrame) -> DataFrame:
    """Split transfers into debit and credit legs. ``settled`` is the prior balance, counting only decided transfers."""
    leg_structs = [
        F.struct(
            F.col(f"{side}_account").alias("account"),
            F.lit(side == "to").alias("is_credit"),
            F.zeroifnull(f"{side}_balance").cast(MONEY_TYPE).alias("settled"),
        )
        for side in ("from", "to")
    ]
    return approved.select(
        "transfer_id", "created_at", "amount", F.inline(F.array(*leg_structs))
    )


def _drop_decided_legs(legs: OrderedGroups, decisions: DataFrame) -> OrderedGroups:
    balance_delta = F.when(
        F.col("covered"),
        F.when(F.col("is_credit"), F.col("amount")).otherwise(-F.col("amount")),
    )

    def filter_pending(df: DataFrame) -> DataFrame:
        settled = (F.col("settled") + F.col("moved")).cast(MONEY_TYPE)
        return materialize(
            df.where("covered IS NULL")
            .withColumn("settled", settled)
            .drop("covered", "moved")
        )

    with_decisions = legs.transform(
        lambda df: df.join(decisions, "transfer_id", "left")
    )
    return with_decisions.with_earlier(moved=preceding_sum(balance_delta)).transform(
        filter_pending
    )


def _run_account_pass(legs: OrderedGroups) -> DataFrame:
    is_credit = F.col("is_credit")
    amount = F.col("amount")
    with_bounds = legs.with_carried(
        may_pay=preceding_sum(F.when(~is_credit, amount)),
        may_get=preceding_sum(F.when(is_credit, amount)),
    )
    columns = [
        "transfer_id",
        "account",
        "is_credit",
        "amount",
        "settled",
        "may_pay",
        "may_get",
    ]
    return (
        with_bounds.in_order()
        .select(*columns, F.zeroifnull(SLICE_COLUMN).alias("part"))
        .mapInPandas(_decide_by_balance_bounds, _DECISION_SCHEMA)
    )


def _decide_by_balance_bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide debits using ``lower`` and ``upper`` bounds on the net balance change from earlier pending legs."""
    current_slice = None
    for frame in frames:
        decisions = []
        for (
            transfer_id,
            account,
            is_credit,
            amount,
            settled,
            prior_debits,
            prior_credits,
            slice_id,
        ) in frame.itertuples(False, None):
            if current_slice != (account, slice_id):
                current_slice = (account, slice_id)
                lower = -(prior_debits or 0)
                upper = prior_credits or 0
            if is_credit:
                upper += amount
            elif amount <= settled + lower:
                decisions.append((transfer_id, True))
                lower, upper = lower - amount, upper - amount
            elif amount > settled + upper:
                decisions.append((transfer_id, False))
            else:
                # If the debit commits, the balance stays non-negative; if it fails, the balance is below the amount.
                lower = min(lower, -settled)
                upper = max(upper - amount, amount - settled)
        yield pd.DataFrame(decisions, columns=["transfer_id", "covered"])


def _settle_sequentially(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle streamed legs in order. A credit directly follows its debit, so only one group's balances are in memory."""
    current_group = None
    for frame in frames:
        decisions = []
        for group, transfer_id, account, is_credit, amount, settled in frame.itertuples(
            False, None
        ):
            if group != current_group:
                current_group = group
                balance_deltas = defaultdict(int)
            if not is_credit:
                is_funded = amount <= settled + balance_deltas[account]
                decisions.append((transfer_id, is_funded))
            if is_funded:
                balance_deltas[account] += amount if is_credit else -amount
        yield pd.DataFrame(decisions, columns=["transfer_id", "covered"])
