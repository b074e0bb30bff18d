-- The first usable entry per poll and listed pair, as a quote in the coin.
WITH figures AS (
    SELECT e.*, r.address, r.symbol, r.token_position,
        if(r.token_position = 0, '$.quoteVolume24h', '$.mainVolume24h') AS volume_path,
        try_cast(json_extract(entry, volume_path)::VARCHAR AS DOUBLE) AS volume,
        (try_cast((entry -> 'buyPrice')::VARCHAR AS DOUBLE)
            + try_cast((entry -> 'sellPrice')::VARCHAR AS DOUBLE))
            / 2 * coalesce(r.price_multiplier, 1) AS middle
    FROM pair_list_entries e
    JOIN listed_pairs r ON r.platform = 'cex_pairs' AND r.pair_name = e.pair_name
)
SELECT fetch_time AS check_time, pair_name, address, symbol,
    if(token_position = 1, 1 / nullif(middle, 0), middle) AS price,
    round_even(volume, 0)::DECIMAL(38, 0) AS market_volume_ton_24
FROM figures
WHERE price IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_time, pair_name ORDER BY response_id, position) = 1
