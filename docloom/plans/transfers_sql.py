"""DuckDB reference queries for the transfer jobs."""

_REQUESTS = """
    SELECT t._id AS transfer_id, t.* EXCLUDE (_id), created_at + INTERVAL 120 SECOND AS deadline,
           CASE WHEN decision = 'Y' AND decided_at < deadline THEN 'approved'
                WHEN decision = 'N' AND decided_at < deadline THEN 'denied'
                ELSE 'timed_out' END AS approval,
           CASE WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
                WHEN payer._id IS NULL OR payee._id IS NULL THEN 'account_not_found' END AS objection,
           CASE WHEN payer._id IS NOT NULL THEN coalesce(payer.balance, 0) END AS opening,
           payer.owner AS from_owner, payer.balance AS from_balance,
           payee.owner AS to_owner, payee.balance AS to_balance
    FROM transfers t
    LEFT JOIN accounts payer ON payer._id = from_account
    LEFT JOIN accounts payee ON payee._id = to_account
"""

APPROVAL_DECISIONS = f"""
    SELECT transfer_id, approval AS verdict,
           CASE WHEN approval = 'timed_out' THEN 120
                ELSE greatest(epoch_us(decided_at) - epoch_us(created_at), 0) / 1e6 END AS wait_seconds
    FROM ({_REQUESTS})
"""

PENDING_APPROVALS = """
    SELECT _id AS transfer_id, row_number() OVER (ORDER BY created_at DESC, _id) AS position, created_at, amount, note
    FROM transfers WHERE decision IS NULL
"""

RESOLVED_APPROVALS = f"""
    SELECT transfer_id, approval AS verdict,
           CASE WHEN approval = 'timed_out' THEN deadline ELSE decided_at END AS resolved_at
    FROM ({_REQUESTS})
"""

SNAPSHOT_CHECK = f"""
    SELECT transfer_id, from_owner, from_balance, to_owner, to_balance,
           coalesce(objection, CASE WHEN opening < amount THEN 'insufficient_funds' ELSE 'awaits_approval' END)
               AS verdict
    FROM ({_REQUESTS})
"""

_WITH_BATCH_SETTLEMENT = f"""
    WITH RECURSIVE queued AS MATERIALIZED (
        SELECT *, objection IS NULL AND approval = 'approved' AS allowed,
               row_number() OVER (PARTITION BY from_account ORDER BY created_at, transfer_id) AS turn
        FROM ({_REQUESTS})
    ), funds AS (
        SELECT from_account, turn, opening::DECIMAL(28, 2) AS available FROM queued WHERE turn = 1
        UNION ALL
        SELECT from_account, turn + 1, available - CASE WHEN allowed AND amount <= available THEN amount ELSE 0 END
        FROM funds JOIN queued USING (from_account, turn)
    ), judged AS (
        SELECT *, CASE WHEN objection IS NOT NULL THEN objection
                       WHEN available < amount THEN 'insufficient_funds'
                       WHEN approval = 'timed_out' THEN 'timed_out'
                       WHEN approval = 'denied' THEN 'not_approved'
                       ELSE 'committed' END AS outcome
        FROM queued LEFT JOIN funds USING (from_account, turn)
    ), entries AS (
        SELECT transfer_id, 'debit' AS side, from_account AS account_id, created_at, -amount AS delta
        FROM judged WHERE outcome = 'committed'
        UNION ALL
        SELECT transfer_id, 'credit', to_account, created_at, amount FROM judged WHERE outcome = 'committed'
    ), books AS (
        SELECT _id, owner, balance AS opening, count(*) FILTER (side = 'debit') AS payments,
               coalesce(-sum(delta) FILTER (side = 'debit'), 0)::DECIMAL(28, 2) AS debited,
               coalesce(sum(delta) FILTER (side = 'credit'), 0)::DECIMAL(28, 2) AS credited,
               coalesce(coalesce(balance, 0) + sum(delta), balance)::DECIMAL(28, 2) AS closing
        FROM accounts LEFT JOIN entries ON account_id = _id GROUP BY _id, owner, balance
    )
"""

OUTCOMES = (
    f"{_WITH_BATCH_SETTLEMENT} SELECT transfer_id, outcome, available FROM judged"
)

CLOSING_ACCOUNTS = f"{_WITH_BATCH_SETTLEMENT} SELECT _id AS account_id, owner, debited, credited, closing AS balance FROM books"

STATEMENTS = f"""{_WITH_BATCH_SETTLEMENT}
    SELECT transfer_id, side, account_id, created_at, delta::DECIMAL(28, 2) AS delta,
           (coalesce(balance, 0) + sum(delta) OVER so_far - delta)::DECIMAL(28, 2) AS balance_before,
           (coalesce(balance, 0) + sum(delta) OVER so_far)::DECIMAL(28, 2) AS balance_after
    FROM entries JOIN accounts ON account_id = _id
    WINDOW so_far AS (PARTITION BY account_id ORDER BY created_at, transfer_id, side DESC)
"""

BALANCE_CHECK = f"""{_WITH_BATCH_SETTLEMENT}
    SELECT count(*) AS account_count, coalesce(sum(payments), 0)::BIGINT AS committed_transfers,
           coalesce(sum(debited), 0)::DECIMAL(28, 2) AS moved,
           coalesce(sum(opening), 0)::DECIMAL(28, 2) AS opening_total,
           coalesce(sum(closing), 0)::DECIMAL(28, 2) AS closing_total,
           count(*) FILTER (opening < 0) AS negative_before, count(*) FILTER (closing < 0) AS negative_after
    FROM books
"""
