-- Every owner's positive wallets at pool prices.
SELECT owner, count(DISTINCT token) AS tokens_held,
    count(DISTINCT token) FILTER (price IS NOT NULL) AS tokens_priced,
    sum(balance_newest * price) / 1e9 AS value_ton
FROM (
    SELECT b.owner, b.jetton_master AS token, b.balance_newest,
        if(b.jetton_master IN (FROM coin_tokens), 1, p.price_raw) AS price
    FROM jetton_balances b
    LEFT JOIN pool_token_prices p ON p.token = b.jetton_master
    WHERE b.balance_newest > 0 AND b.owner IS NOT NULL AND b.jetton_master IS NOT NULL
)
GROUP BY owner
