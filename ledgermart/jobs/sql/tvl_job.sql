-- The value of every pool that the coin or a price can value.
SELECT TIMESTAMP '2024-01-31' AS build_time, platform, address, jetton_a, jetton_b,
    round(nano / 1e9)::DECIMAL(38, 0) AS tvl_ton
FROM (
    SELECT pool.*, balance_a * a.price_raw AS worth_a, balance_b * b.price_raw AS worth_b, coalesce(
        if(jetton_b IN (FROM coin_tokens), 2 * balance_b::DOUBLE, NULL),
        if(jetton_a IN (FROM coin_tokens), 2 * balance_a::DOUBLE, NULL),
        worth_a + worth_b, 2 * worth_a, 2 * worth_b
    ) AS nano
    FROM dex_pool_balances pool
    LEFT JOIN pool_token_prices a ON a.token = jetton_a
    LEFT JOIN pool_token_prices b ON b.token = jetton_b
)
WHERE nano IS NOT NULL
