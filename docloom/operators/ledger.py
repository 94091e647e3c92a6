"""Business rules for account transfers that require approval. A null balance is treated as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions.times import add_seconds
from docloom.operators.funds import MONEY_TYPE, group_by_payer, with_available_balance
from docloom.operators.lookup import join_on_key
from docloom.operators.ordered import OrderedGroups, preceding_sum
from docloom.operators.settlement import find_funded_transfers
from docloom.session import materialize

# Approval timeout for a transfer request.
TIMEOUT_SECONDS = 120


class LedgerError(RuntimeError):
    """Raised when the total balance across accounts would change."""


def transfer_deadline() -> Column:
    return add_seconds(F.col("created_at"), TIMEOUT_SECONDS)


def approval() -> Column:
    """Return ``approved`` or ``denied`` for a decision of exactly Y or N before the deadline, else ``timed_out``."""
    timely_decision = F.when(
        F.col("decided_at") < transfer_deadline(), F.col("decision")
    )
    return (
        F.when(timely_decision == "Y", "approved")
        .when(timely_decision == "N", "denied")
        .otherwise("timed_out")
    )


def objection() -> Column:
    """Return the validation error for a ``with_accounts`` transfer, or null if valid. Balances are not checked."""
    has_valid_amount = F.zeroifnull("amount") > 0
    has_accounts = F.col("from_found").isNotNull() & F.col("to_found").isNotNull()
    return F.when(~has_valid_amount, "invalid_amount").when(
        ~has_accounts, "account_not_found"
    )


def with_accounts(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each side's ``owner``, ``balance`` and ``found`` onto transfers, prefixed with ``from_`` and ``to_``."""
    for side in ("from", "to"):
        party_df = accounts.selectExpr(
            "_id",
            f"owner {side}_owner",
            f"balance {side}_balance",
            f"true {side}_found",
        )
        transfers = join_on_key(transfers, party_df, f"{side}_account", "_id")
    return transfers


def _validate_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``objection``, ``approval``, both opening balances and ``claim`` (the amount, if valid and approved)."""
    sides = ("from", "to")
    opening_balances = {
        f"{side}_balance": F.when(
            F.col(f"{side}_found"), F.zeroifnull(f"{side}_balance")
        )
        for side in sides
    }
    claim = F.when(
        F.col("objection").isNull() & (F.col("approval") == "approved"), F.col("amount")
    )
    return (
        with_accounts(transfers, accounts)
        .withColumns(
            {**opening_balances, "objection": objection(), "approval": approval()}
        )
        .withColumn("claim", claim)
        .drop(
            "decision",
            "decided_at",
            "note",
            "from_owner",
            "from_found",
            "to_owner",
            "to_found",
        )
    )


def settle_batch(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every transfer with its payer's ``available`` balance, its ``outcome`` and a ``committed`` flag.

    Incoming credits cannot be spent within the same batch.
    """
    outcome = (
        F.when(F.col("objection").isNotNull(), F.col("objection"))
        .when(F.col("available") < F.col("amount"), "insufficient_funds")
        .when(F.col("approval") == "timed_out", "timed_out")
        .when(F.col("approval") == "denied", "not_approved")
        .otherwise("committed")
    )
    available_df = with_available_balance(
        group_by_payer(transfers).transform(
            lambda df: _validate_transfers(df, accounts)
        )
    )
    return available_df.withColumns(
        {"outcome": outcome, "committed": outcome == "committed"}
    )


def settle_with_credits(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every transfer with a ``committed`` flag, allowing incoming credits to be spent immediately."""
    validated_df = materialize(_validate_transfers(transfers, accounts))
    funded_df = find_funded_transfers(validated_df.filter("claim IS NOT NULL"))
    return validated_df.join(
        funded_df.withColumn("committed", F.lit(True)), "transfer_id", "left"
    ).fillna(False, "committed")


def claims(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every transfer with its ``claim``: the amount if valid and approved, else null. Funds are not checked."""
    validated_df = _validate_transfers(transfers, accounts.hint("merge"))
    return validated_df.select(
        "transfer_id", "created_at", "from_account", "to_account", "claim"
    )


def settle_claims(due: DataFrame, balances: DataFrame) -> DataFrame:
    """Settle one batch of ``claims`` and return ``balance``, ``debited`` and ``credited`` per ``account_id``.

    ``debited`` and ``credited`` are null for accounts with no committed transfer. Both joins are hinted as sort-merge
    joins; otherwise Spark would collect and broadcast one row per account for every batch.
    """
    payers_df = balances.selectExpr("account_id", "balance AS from_balance").hint(
        "merge"
    )
    claims_by_payer = group_by_payer(due).transform(
        lambda df: join_on_key(df, payers_df, "from_account", "account_id")
    )
    turnover_df = (
        with_available_balance(claims_by_payer)
        .filter("claim <= available")
        .selectExpr(
            "stack(2, from_account, claim, NULL, to_account, NULL, claim) AS (account_id, debited, credited)"
        )
        .groupBy("account_id")
        .agg(
            *(
                F.zeroifnull(F.sum(side)).cast(MONEY_TYPE).alias(side)
                for side in ("debited", "credited")
            )
        )
    )
    closing_balance = F.col("balance") + F.zeroifnull(
        F.col("credited") - F.col("debited")
    )
    joined_df = balances.select("account_id", "balance").join(
        turnover_df.hint("merge"), "account_id", "left"
    )
    return joined_df.withColumn("balance", closing_balance.cast(MONEY_TYPE))


def entries(settled_df: DataFrame) -> DataFrame:
    """Explode each transfer into a debit entry and a credit entry.

    Entries have ``account_id``, ``is_credit``, ``opening`` and ``delta``, which is 0 for uncommitted transfers.
    """
    committed_amount = F.when(F.col("committed"), F.col("amount")).otherwise(0)
    entry_structs = [
        F.struct(
            F.col(f"{side}_account").alias("account_id"),
            F.lit(side == "to").alias("is_credit"),
            F.col(f"{side}_balance").alias("opening"),
            delta.alias("delta"),
        )
        for side, delta in (("from", -committed_amount), ("to", committed_amount))
    ]
    is_self_transfer = (
        F.col("from_account").eqNullSafe(F.col("to_account")).alias("to_self")
    )
    return settled_df.select(
        "transfer_id",
        "created_at",
        "committed",
        is_self_transfer,
        F.inline(F.array(*entry_structs)),
    )


def with_balances(entries_df: DataFrame) -> DataFrame:
    """Add running ``balance_before`` and ``balance_after``, ordered by time with each debit before its credit."""
    accounts = OrderedGroups.of(
        entries_df, ["account_id"], ["created_at", "transfer_id", "is_credit"]
    )
    balance_before = F.col("opening") + F.col("moved")
    return (
        accounts.with_earlier(moved=preceding_sum(F.col("delta")))
        .result()
        .withColumns(
            {
                "balance_before": balance_before.cast(MONEY_TYPE),
                "balance_after": (balance_before + F.col("delta")).cast(MONEY_TYPE),
            }
        )
    )


def compute_turnover(settled_df: DataFrame) -> DataFrame:
    """Return ``opening`` and the ``debited`` and ``credited`` totals for each account with a committed transfer."""
    is_credit = F.col("is_credit")
    delta = F.col("delta")
    return (
        entries(settled_df.filter("committed"))
        .groupBy("account_id", "opening")
        .agg(
            F.sum(F.when(is_credit, 0).otherwise(-delta))
            .cast(MONEY_TYPE)
            .alias("debited"),
            F.sum(F.when(is_credit, delta).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("credited"),
        )
    )


def initialize_ledger(accounts: DataFrame) -> DataFrame:
    """Return accounts with ``debited`` and ``credited`` set to 0, ready for ``post``."""
    zero = F.lit(0).cast(MONEY_TYPE)
    return accounts.select(
        "_id",
        "owner",
        zero.alias("debited"),
        zero.alias("credited"),
        F.col("balance").cast(MONEY_TYPE),
    )


def post(ledger_df: DataFrame, settled_df: DataFrame) -> DataFrame:
    """Apply committed transfers to the ledger. Accounts with none keep their balance, even if it is null."""
    turnover_df = compute_turnover(settled_df).selectExpr(
        "account_id AS _id", "debited AS paid", "credited AS received"
    )
    closing_balance = F.zeroifnull("balance") - F.col("paid") + F.col("received")
    return ledger_df.join(turnover_df, "_id", "left").select(
        "_id",
        "owner",
        (F.col("debited") + F.zeroifnull("paid")).cast(MONEY_TYPE).alias("debited"),
        (F.col("credited") + F.zeroifnull("received"))
        .cast(MONEY_TYPE)
        .alias("credited"),
        F.coalesce(closing_balance, "balance").cast(MONEY_TYPE).alias("balance"),
    )


def check_total_balance(before: DataFrame, after: DataFrame) -> None:
    """Raise ``LedgerError`` unless the two tables' ``balance`` columns add up to the same total."""
    signed_balances_df = after.select("balance").union(before.select(-F.col("balance")))
    (difference,) = signed_balances_df.agg(F.sum("balance")).first()
    if difference:
        raise LedgerError(f"the total balance would change by {difference}")
