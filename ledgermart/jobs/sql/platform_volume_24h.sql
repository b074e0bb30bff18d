-- The last day's volume of every platform and exchange.
SELECT TIMESTAMP '2024-01-31' AS build_time, 'dex' AS venue, platform,
    round(sum(coalesce(amount_ton, 0)) / 1e9)::DECIMAL(38, 0) AS market_volume_ton
FROM trades_in_ton_24h
GROUP BY platform
UNION ALL
SELECT TIMESTAMP '2024-01-31', 'cex', platform, sum(market_volume_ton_24)
FROM cex_latest_quotes
GROUP BY platform
