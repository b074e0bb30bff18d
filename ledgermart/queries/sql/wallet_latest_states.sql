-- The newest state of every wallet.
SELECT *, count(*) OVER (PARTITION BY wallet_address) AS state_count
FROM wallet_states
QUALIFY row_number() OVER (PARTITION BY wallet_address ORDER BY last_tx_lt DESC, state_id DESC) = 1
