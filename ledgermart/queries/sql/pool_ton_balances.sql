-- Each coin pool's newest state plus the messages of its later successful transactions.
WITH newest AS (
    SELECT * FROM account_state
    WHERE address IN (SELECT address FROM pool_token_pairs WHERE jetton_b = 'TON')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY last_tx_lt DESC, state_id DESC) = 1
), succeeded AS (
    SELECT * FROM chain_transactions WHERE action_result_code = 0 AND compute_exit_code = 0
)
SELECT *, state_balance + incoming - outgoing AS balance_ton
FROM (
    SELECT address, balance::DECIMAL(38, 0) AS state_balance, (
        SELECT coalesce(sum(value - fee), 0) FROM chain_messages JOIN succeeded ON tx_id = in_tx_id
        WHERE destination = address AND lt > last_tx_lt
    )::DECIMAL(38, 0) AS incoming, (
        SELECT coalesce(sum(value + fee), 0) FROM chain_messages JOIN succeeded ON tx_id = out_tx_id
        WHERE source = address AND lt > last_tx_lt
    )::DECIMAL(38, 0) AS outgoing
    FROM newest
)
