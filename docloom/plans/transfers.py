"""Jobs that validate and settle transfers that require approval.

A transfer commits if its amount is positive, both accounts exist, it was approved before the timeout and the payer has
sufficient funds. Transfers are processed in ``created_at``, ``_id`` order. Unless a job documents otherwise, all
transfers form one batch, and funds received in a batch cannot be spent in the same batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docloom.functions.times import seconds_between
from docloom.operators import ledger
from docloom.operators.funds import MONEY_TYPE
from docloom.operators.ordered import with_position
from docloom.session import materialize
from docloom.sources.store import Store
from docloom.sources.tables import read_table, stream_table
from docloom.streaming.approvals import maintain_approval_results
from docloom.streaming.runner import await_queries

_DAILY_BALANCE_SCHEMA = f"settle_date date, account_id string, debited {MONEY_TYPE}, credited {MONEY_TYPE}, closing_balance {MONEY_TYPE}"


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    transfers = (
        read_table(spark, data_dir, "transfers")
        .withColumnRenamed("_id", "transfer_id")
        .drop("note")
    )
    return transfers, read_table(spark, data_dir, "accounts")


def approval_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as approved, denied or timed out, and compute its wait time in seconds."""
    response_seconds = F.greatest(
        seconds_between(F.col("created_at"), F.col("decided_at")), F.lit(0)
    )
    wait_seconds = F.when(
        F.col("verdict") == "timed_out", ledger.TIMEOUT_SECONDS
    ).otherwise(response_seconds)
    return (
        read_table(spark, data_dir, "transfers")
        .withColumn("verdict", ledger.approval())
        .select(
            F.col("_id").alias("transfer_id"),
            "verdict",
            wait_seconds.cast("double").alias("wait_seconds"),
        )
    )


def pending_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending requests, numbered from newest to oldest."""
    pending = read_table(spark, data_dir, "transfers").filter("decision IS NULL")
    requests = pending.selectExpr("_id AS transfer_id", "created_at", "amount", "note")
    numbered = with_position(requests, [F.desc("created_at"), "transfer_id"])
    return numbered.select("transfer_id", "position", "created_at", "amount", "note")


def approval_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the request stream with the decision stream and store one approval result per request."""
    store = Store(spark, out_dir)
    requests = stream_table(spark, data_dir, "transfers").select("_id", "created_at")
    decisions = stream_table(spark, data_dir, "transfers").filter(
        "decision IS NOT NULL"
    )
    await_queries(
        maintain_approval_results(
            requests, decisions.select("_id", "decision", "decided_at"), store, every
        )
    )
    return store.read("verdicts")


def transfer_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-approval check, validating each transfer independently against the opening balances."""
    insufficient_funds = F.when(
        F.zeroifnull("from_balance") < F.col("amount"), "insufficient_funds"
    )
    verdict = F.coalesce(
        ledger.objection(), insufficient_funds, F.lit("awaits_approval")
    )
    return ledger.with_accounts(*_read_inputs(spark, data_dir)).select(
        "transfer_id",
        "from_owner",
        "from_balance",
        "to_owner",
        "to_balance",
        verdict.alias("verdict"),
    )


def transfer_outcomes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store each transfer's outcome (committed, or the abort reason) and the payer's available balance."""
    settled = ledger.settle_batch(*_read_inputs(spark, data_dir))
    return Store(spark, out_dir).save(
        "outcomes", settled.select("transfer_id", "outcome", "available")
    )


def transfer_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    reset: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Post unprocessed transfers to the stored ledger, and return its accounts.

    The new balances and the journal of processed transfers are published as one version, so reruns are idempotent.
    ``reset`` restarts from the opening accounts and an empty journal.
    """
    transfers, accounts = _read_inputs(spark, data_dir)
    with Store(spark, out_dir).publish() as draft:
        if reset or not draft.has("accounts"):
            draft.drop("journal")
            ledger_accounts = ledger.initialize_ledger(accounts)
        else:
            ledger_accounts = draft.read("accounts")
            transfers = transfers.join(draft.read("journal"), "transfer_id", "anti")
        settled = draft.append(
            "journal", ledger.settle_batch(transfers, ledger_accounts)
        )
        ledger.check_total_balance(
            ledger_accounts,
            draft.replace("accounts", ledger.post(ledger_accounts, settled)),
        )
    return draft.read("accounts").withColumnRenamed("_id", "account_id")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debit and credit entries of each committed transfer, with the account balance before and after."""
    committed = materialize(
        ledger.settle_batch(*_read_inputs(spark, data_dir)).filter("committed")
    )
    return ledger.with_balances(ledger.entries(committed)).select(
        "transfer_id",
        F.when(F.col("is_credit"), "credit").otherwise("debit").alias("side"),
        "account_id",
        "created_at",
        F.col("delta").cast(MONEY_TYPE),
        "balance_before",
        "balance_after",
    )


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reconciliation row for checking that the batch preserves the total balance and overdraws no account."""
    transfers, accounts = _read_inputs(spark, data_dir)
    is_debit = ~F.col("is_credit")
    account_totals = (
        ledger.entries(ledger.settle_batch(transfers, accounts).filter("committed"))
        .groupBy(F.col("account_id").alias("_id"))
        .agg(
            F.count_if(is_debit).alias("payments"),
            F.sum(F.when(is_debit, -F.col("delta"))).alias("paid"),
            F.sum("delta").alias("net"),
        )
    )
    closing_balance = F.zeroifnull("balance") + F.zeroifnull("net")
    return accounts.join(account_totals, "_id", "left").agg(
        F.count("*").alias("account_count"),
        F.zeroifnull(F.sum("payments")).alias("committed_transfers"),
        F.zeroifnull(F.sum("paid")).cast(MONEY_TYPE).alias("moved"),
        F.zeroifnull(F.sum("balance")).cast(MONEY_TYPE).alias("opening_total"),
        F.zeroifnull(F.sum(closing_balance)).cast(MONEY_TYPE).alias("closing_total"),
        F.count_if(F.col("balance") < 0).alias("negative_before"),
        F.count_if(closing_balance < 0).alias("negative_after"),
    )


def transfer_serial_settlement(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Settle transfers as if they ran serially, so received funds are available immediately.

    Stores the closing balances and returns each transfer with the payer's resulting balance.
    """
    transfers, accounts = _read_inputs(spark, data_dir)
    settled = materialize(ledger.settle_with_credits(transfers, accounts))
    with Store(spark, out_dir).publish() as draft:
        ledger.check_total_balance(
            accounts,
            draft.replace(
                "accounts", ledger.post(ledger.initialize_ledger(accounts), settled)
            ),
        )
    entries = ledger.with_balances(
        ledger.entries(settled).filter("committed OR NOT is_credit")
    )
    payer_balance = F.when(F.col("to_self"), F.col("balance_before")).otherwise(
        F.col("balance_after")
    )
    return entries.filter("NOT is_credit").select(
        "transfer_id", "committed", payer_balance.alias("payer_balance")
    )


def transfer_daily_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = date.max,
    out_dir: str | None = None,
) -> DataFrame:
    """Settle transfers in daily batches through ``last_day``; received funds become available the next day.

    Payers are independent within a day. Each day is published separately, and a later run resumes from the first
    unsettled day. A published day is closed: late-arriving transfers for that day are written to the
    ``late_transfers`` table instead of being posted.
    """
    store = Store(spark, out_dir)
    for day in _stage_unsettled_days(store, *_read_inputs(spark, data_dir), last_day):
        with store.publish() as draft:
            daily_claims = draft.read_partition("claims", day.isoformat()).filter(
                "claim IS NOT NULL"
            )
            closing_balances = draft.replace(
                "balances", ledger.settle_claims(daily_claims, draft.read("balances"))
            )
            activity = closing_balances.filter("debited IS NOT NULL").withColumnRenamed(
                "balance", "closing_balance"
            )
            draft.append(
                "days",
                activity.withColumn("settle_date", F.lit(day.isoformat()).cast("date")),
            )
            draft.notes["settled_through"] = day.isoformat()
    return store.read("days")


def _stage_unsettled_days(
    store: Store, transfers: DataFrame, accounts: DataFrame, last_day: date
) -> list[date]:
    """Stage the claims for unsettled days and return those days.

    Claims are partitioned by date so that each daily batch reads only its own partition.
    """
    created_date = F.col("created_at").cast("date")
    with store.publish() as draft:
        if "settled_through" not in draft.notes:
            draft.create("days", StructType.fromDDL(_DAILY_BALANCE_SCHEMA))
            draft.replace(
                "balances",
                accounts.selectExpr(
                    "_id AS account_id", "zeroifnull(balance) AS balance"
                ),
            )
        is_closed = (
            created_date <= F.lit(draft.notes.get("settled_through")).cast("date")
        ).eqNullSafe(True)
        unsettled = transfers.filter(~is_closed & (created_date <= last_day))
        draft.replace_partitions(
            "claims", ledger.claims(unsettled, accounts), created_date
        )
        draft.replace(
            "late_transfers",
            transfers.filter(is_closed).join(
                draft.read("claims"), "transfer_id", "anti"
            ),
        )
    return sorted(day for (day,) in unsettled.select(created_date).distinct().collect())
