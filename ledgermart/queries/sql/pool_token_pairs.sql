-- Each listed pool's assets, by the tokens most often sent to it.
WITH ordered AS (
    SELECT address, list(token ORDER BY activity_rank) AS tokens
    FROM pool_token_activity
    GROUP BY address
)
SELECT address, platform, type, pair[1] AS jetton_a, pair[2] AS jetton_b
FROM (
    SELECT *, CASE
        WHEN type = 'ton2token' THEN [tokens[1], 'TON']
        WHEN type = 'token2token' AND len(tokens) > 1 THEN list_reverse_sort(tokens[1:2])
    END AS pair
    FROM market_registry
    JOIN ordered USING (address)
    WHERE kind = 'lp'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY address)
)
