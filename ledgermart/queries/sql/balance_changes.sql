-- All stored states of a wallet, and its movements since the newest.
SELECT wallet_address, 'balance' AS type, s.state_id AS ref_id, w.owner, s.last_tx_lt AS lt,
    s.balance AS delta
FROM wallet_states s
JOIN wallet_latest_states w USING (wallet_address)
UNION ALL
SELECT * EXCLUDE (moved_at, last_tx_lt) FROM wallet_movements WHERE lt > last_tx_lt
