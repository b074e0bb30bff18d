-- Prices from liquid pools: against the coin, or else through one such price.
WITH liquid AS (
    SELECT * FROM dex_pool_balances JOIN pair_swap_counts USING (jetton_a, jetton_b)
    WHERE swaps_cnt > 100
), direct AS (
    SELECT jetton_a AS token, sum(balance_b) / sum(balance_a) AS price_raw
    FROM liquid
    WHERE jetton_b IN (FROM coin_tokens)
    GROUP BY jetton_a
    HAVING sum(balance_b) > 100 * 1000000000::BIGINT
)
SELECT *, 'direct' AS price_source FROM direct
UNION ALL
SELECT jetton_a, avg(balance_b / balance_a * price_raw), 'indirect'
FROM liquid
JOIN direct ON token = jetton_b
WHERE jetton_a NOT IN (SELECT token FROM direct)
GROUP BY jetton_a
