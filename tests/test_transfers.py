"""Tests for transfer approval and posting, checked against serial execution."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from docloom.operators import funds, ledger, settlement
from docloom.plans import transfers, transfers_sql
from docloom.session import TASK_ROWS_CONF
from docloom.sources.store import Store
from docloom.sources.tables import create_small_df, stream_table
from docloom.streaming.approvals import maintain_approval_results
from docloom.streaming.runner import await_queries
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.streams import run_with_restart
from tests.support.tables import (
    settings,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)

JOBS_WITH_SQL = {
    transfers.approval_decisions: transfers_sql.APPROVAL_DECISIONS,
    transfers.pending_approvals: transfers_sql.PENDING_APPROVALS,
    transfers.transfer_snapshot_check: transfers_sql.SNAPSHOT_CHECK,
    transfers.transfer_outcomes: transfers_sql.OUTCOMES,
    transfers.transfer_apply: transfers_sql.CLOSING_ACCOUNTS,
    transfers.account_statements: transfers_sql.STATEMENTS,
    transfers.balance_check: transfers_sql.BALANCE_CHECK,
}
ZERO = Decimal("0.00")
NOON = datetime(2024, 6, 1, 12)


def accounts(**balances):
    return [
        {"_id": account_id, "balance": Decimal(balance)}
        for account_id, balance in balances.items()
    ]


def approved(number, payer, payee, amount):
    request = {
        "_id": f"t{number:04}",
        "from_account": payer,
        "to_account": payee,
        "amount": Decimal(amount),
    }
    return request | {"created_at": NOON, "decision": "Y", "decided_at": NOON}


def load_initial_state(data_dir):
    balances = {
        row["_id"]: row["balance"] or ZERO
        for row in read_table_rows(data_dir, "accounts")
    }
    return balances, sorted(
        read_table_rows(data_dir, "transfers"),
        key=lambda row: (row["created_at"], row["_id"]),
    )


def commits(transfer, balances):
    return (
        {transfer["from_account"], transfer["to_account"]} <= balances.keys()
        and 0 < (transfer["amount"] or 0) <= balances[transfer["from_account"]]
        and transfer["decision"] == "Y"
        and (transfer["decided_at"] or datetime.max)
        < transfer["created_at"] + timedelta(seconds=120)
    )


def replay_transfers_serially(data_dir):
    balances, sorted_transfers = load_initial_state(data_dir)
    rows = []
    for transfer in sorted_transfers:
        payer = transfer["from_account"]
        committed = commits(transfer, balances)
        if committed:
            balances[payer] -= transfer["amount"]
            balances[transfer["to_account"]] += transfer["amount"]
        rows.append(
            {
                "transfer_id": transfer["_id"],
                "committed": committed,
                "payer_balance": balances.get(payer),
            }
        )
    return rows, balances


def replay_transfers_daily(data_dir):
    balances, sorted_transfers = load_initial_state(data_dir)
    for day, daily_transfers in groupby(
        sorted_transfers, key=lambda row: row["created_at"].date()
    ):
        totals_by_account = defaultdict(lambda: {"debited": ZERO, "credited": ZERO})
        for transfer in daily_transfers:
            if commits(transfer, balances):
                balances[transfer["from_account"]] -= transfer["amount"]
                totals_by_account[transfer["from_account"]]["debited"] += transfer[
                    "amount"
                ]
                totals_by_account[transfer["to_account"]]["credited"] += transfer[
                    "amount"
                ]
        for account, totals in totals_by_account.items():
            balances[account] += totals["credited"]
            yield {
                "settle_date": day,
                "account_id": account,
                **totals,
                "closing_balance": balances[account],
            }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_serial_settlement(spark, data_dir, out_dir):
    expected, closing_balances = replay_transfers_serially(data_dir)
    assert_same_rows(
        transfers.transfer_serial_settlement(spark, data_dir, out_dir=out_dir), expected
    )
    assert {
        row["_id"]: row["balance"] or ZERO
        for row in collect_rows(Store(spark, out_dir).read("accounts"))
    } == closing_balances


def test_chain_exceeding_task_size_commits_until_first_rejection(spark, tmp_path):
    chain = [
        approved(i, f"a{i}", f"a{i + 1}", 11 if i == 250 else 10) for i in range(300)
    ]
    source = write_tables(
        tmp_path,
        accounts=accounts(a0=10, **{f"a{i}": 0 for i in range(1, 301)}),
        transfers=chain,
    )
    with settings(spark, {TASK_ROWS_CONF: 301}):
        result = collect_rows(transfers.transfer_serial_settlement(spark, source))
    assert_same_rows(result, replay_transfers_serially(source)[0])
    assert sum(row["committed"] for row in result) == 250


def test_daily_settlement(spark, data_dir):
    assert_same_rows(
        transfers.transfer_daily_settlement(spark, data_dir),
        replay_transfers_daily(data_dir),
    )


def test_daily_settlement_resumes_from_first_unsettled_day(spark, odd_dir, out_dir):
    expected = list(replay_transfers_daily(odd_dir))
    cutoff_date = date(2024, 3, 9)
    partial_df = transfers.transfer_daily_settlement(
        spark, odd_dir, last_day=cutoff_date, out_dir=out_dir
    )
    assert_same_rows(
        partial_df, [row for row in expected if row["settle_date"] <= cutoff_date]
    )
    for _ in range(2):
        assert_same_rows(
            transfers.transfer_daily_settlement(spark, odd_dir, out_dir=out_dir),
            expected,
        )
    assert Store(spark, out_dir).read("late_transfers").isEmpty()


def test_daily_settlement_does_not_broadcast_accounts(spark, tmp_path, monkeypatch):
    batch = [
        approved(1, "a", "b", 5),
        approved(2, "a", "b", 5),
        approved(3, "a", "b", 4),
    ]
    source = write_tables(tmp_path, accounts=accounts(a=9, b=0), transfers=batch)
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan_on_write(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_on_write))
    assert_same_rows(
        transfers.transfer_daily_settlement(spark, source),
        replay_transfers_daily(source),
    )
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_failure_preserves_settled_days_and_late_transfer_is_quarantined(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_transfer(day, number):
        return approved(number, "a", "b", 1) | dict.fromkeys(
            ["created_at", "decided_at"], NOON.replace(day=day)
        )

    source = write_tables(
        tmp_path,
        accounts=accounts(a=9, b=0),
        transfers=[make_transfer(1, 1), make_transfer(2, 2)],
    )
    remaining_calls = [ledger.settle_claims]
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(
            ledger, "settle_claims", lambda *tables: remaining_calls.pop()(*tables)
        )
        transfers.transfer_daily_settlement(spark, source, out_dir=out_dir)
    expected = list(replay_transfers_daily(source))
    assert_same_rows(Store(spark, out_dir).read("days"), expected[:2])
    write_tables(source, transfers=[make_transfer(1, 3)])
    assert_same_rows(
        transfers.transfer_daily_settlement(spark, source, out_dir=out_dir), expected
    )
    assert [
        row.transfer_id
        for row in Store(spark, out_dir).read("late_transfers").collect()
    ] == ["t0003"]


def test_chains_sharing_credit_only_account_are_partitioned_independently(spark):
    hops = [
        (f"{chain}{i}", f"{chain}{i + 1}" if i < 4 else "bank", i)
        for chain in "abcdefgh"
        for i in range(5)
    ]
    rows = [
        (f"{step} {payer}", NOON, Decimal(1), payer, payee, 0, 0)
        for payer, payee, step in hops
    ]
    schema = """transfer_id string, created_at timestamp_ntz, amount decimal(18,2), from_account string,
        to_account string, from_balance int, to_balance int"""
    legs_df = settlement.partition_independent_groups(
        settlement.build_transfer_legs(create_small_df(spark, rows, schema))
    )
    assignments = {
        tuple(row)
        for row in legs_df.select(
            F.left("account", F.lit(1)), "group", F.spark_partition_id()
        ).collect()
    }
    chains, groups, partition_ids = map(set, zip(*assignments))
    assert (
        len(assignments) == len(chains) == len(groups) == 8 and len(partition_ids) > 1
    )


def test_only_transfers_after_rejection_are_processed_in_python(
    spark, tmp_path, monkeypatch
):
    batch = [
        approved(i, payer, "rich", 4) for i, payer in enumerate(["rich", "poor"] * 4)
    ]
    source = write_tables(tmp_path, accounts=accounts(rich=99, poor=5), transfers=batch)
    original_walk = funds._walk
    processed_rows = []
    monkeypatch.setattr(
        funds,
        "_walk",
        lambda payers: processed_rows.extend(payers.rows.collect())
        or original_walk(payers),
    )
    transfers.transfer_outcomes(spark, source)
    assert sorted(row.transfer_id for row in processed_rows) == ["t0005", "t0007"]


def test_ledger_posts_each_transfer_once_until_reset(spark, tmp_path, out_dir):
    def apply_and_get_balances(**options):
        result_df = transfers.transfer_apply(spark, source, out_dir=out_dir, **options)
        return {row["account_id"]: row["balance"] for row in collect_rows(result_df)}

    source = write_tables(
        tmp_path, accounts=accounts(a=50, b=10), transfers=[approved(1, "a", "b", 20)]
    )
    assert apply_and_get_balances() == {"a": 30, "b": 30}
    write_tables(source, transfers=[approved(2, "b", "a", 30)])
    assert apply_and_get_balances() == {"a": 60, "b": 0}
    assert apply_and_get_balances(reset=True) == {"a": 30, "b": 30}


def test_unbalanced_ledger_is_not_published(spark, tmp_path, out_dir, monkeypatch):
    source = write_tables(tmp_path, accounts=accounts(a=50, b=10), transfers=[])
    monkeypatch.setattr(
        ledger, "post", lambda accounts_df, _: accounts_df.filter("_id = 'a'")
    )
    with pytest.raises(ledger.LedgerError, match="-10.00"):
        transfers.transfer_apply(spark, source, out_dir=out_dir)
    assert Store(spark, out_dir).current().names() == []


def test_approval_stream_matches_reference_sql(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, transfers.approval_stream, data_dir, "transfers", tmp_path
    )
    assert_same_rows(
        result, run_duckdb_query(data_dir, transfers_sql.RESOLVED_APPROVALS)
    )


def test_decision_can_arrive_before_or_after_request(spark, tmp_path, out_dir):
    def process_events(request, decision):
        requests_df = stream_table(
            spark, write_tables(tmp_path / "requests", transfers=[request]), "transfers"
        )
        decisions_df = stream_table(
            spark,
            write_tables(tmp_path / "decisions", transfers=[decision]),
            "transfers",
        )
        store = Store(spark, out_dir)
        await_queries(
            maintain_approval_results(
                requests_df["_id", "created_at"],
                decisions_df["_id", "decision", "decided_at"],
                store,
            )
        )
        return {
            row["transfer_id"]: row["verdict"]
            for row in collect_rows(store.read("verdicts"))
        }

    first_transfer = approved(1, "a", "b", 1)
    second_transfer = approved(2, "a", "b", 1)
    assert process_events(request=first_transfer, decision=second_transfer) == {
        "t0001": "timed_out"
    }
    assert process_events(request=second_transfer, decision=first_transfer) == {
        "t0001": "approved",
        "t0002": "approved",
    }
