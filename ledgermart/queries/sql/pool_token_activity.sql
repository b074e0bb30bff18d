-- The attempts to send each token to each listed pool, ranked.
SELECT destination_owner AS address, jetton_master AS token, count(DISTINCT msg_id) AS transfers,
    count(*) OVER (PARTITION BY address ORDER BY transfers DESC, token DESC) AS activity_rank
FROM jetton_operations
JOIN wallet_tokens USING (wallet)
WHERE kind = 'transfer'
    AND destination_owner IN (SELECT address FROM market_registry WHERE kind = 'lp')
GROUP BY address, token
