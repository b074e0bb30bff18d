-- Each wallet's balance from its newest state, with the movements applied to it.
SELECT wallet_address, balance_newest, count(*) FILTER (type <> 'balance') AS movements,
    max(lt) FILTER (type <> 'balance') AS last_lt
FROM jetton_balances
JOIN balance_changes USING (wallet_address)
GROUP BY ALL
