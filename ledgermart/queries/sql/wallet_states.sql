-- The parsed wallet states whose account state is known.
SELECT w.address AS wallet_address, state_id, w.owner, w.jetton_master, w.balance, s.last_tx_lt
FROM jetton_wallets w
JOIN account_state s USING (state_id)
