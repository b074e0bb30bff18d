-- The balances from all input against those from what had arrived before the cutoff.
WITH before_cutoff AS (
    WITH jetton_operations AS (
        SELECT * FROM main.jetton_operations WHERE parsed_at < TIMESTAMPTZ '2024-01-30 00:00:00+00'
    ), account_state AS (
        SELECT * FROM main.account_state WHERE check_time < epoch(TIMESTAMP '2024-01-30')
    )
    SELECT * FROM ({{jetton_balances}})
)
SELECT wallet_address, n.balance, n.balance_newest, o.balance AS old_balance,
    o.balance_newest AS old_balance_newest, CASE
        WHEN o.balance IS NULL THEN 'insert'
        WHEN o.balance = n.balance AND o.balance_newest = n.balance_newest THEN 'same'
        ELSE 'update'
    END AS change_type
FROM jetton_balances n
LEFT JOIN before_cutoff o USING (wallet_address)
