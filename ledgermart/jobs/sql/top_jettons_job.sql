-- The ranked tokens for which every figure of the list is known.
SELECT TIMESTAMP '2024-01-31' AS build_time, token AS address, creation_time, m.symbol,
    price_raw * 10 ** (coalesce(m.decimals, 9) - 9) AS price,
    market_volume_ton, market_volume_rank, active_owners_24, total_holders
FROM token_volume_ranks
JOIN last_trade_prices USING (token)
JOIN token_creation_times USING (token)
JOIN token_holder_counts USING (token)
JOIN token_active_owners_24h USING (token)
JOIN current_tokens m ON m.address = token
WHERE market_volume_rank > 100 OR market_volume_ton > 10
