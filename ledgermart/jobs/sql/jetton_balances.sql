-- Each wallet's whole ledger, and its newest state plus the movements since.
SELECT wallet_address, w.owner, w.jetton_master, sum(c.delta) AS balance,
    any_value(w.balance) + sum(if(c.type = 'balance', 0, c.delta)) AS balance_newest
FROM wallet_latest_states w
JOIN balance_changes c USING (wallet_address)
GROUP BY ALL
