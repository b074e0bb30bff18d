-- The owners of each token's positive wallets.
SELECT jetton_master AS token, count(DISTINCT owner) AS total_holders
FROM jetton_balances
WHERE balance > 0 AND jetton_master IS NOT NULL
GROUP BY ALL
