-- The last week's hourly means of every token.
SELECT address, floor(epoch(build_time) / 3600)::BIGINT * 3600 AS ts, avg(price) AS price,
    round(sum(market_volume_ton) / nullif(count(market_volume_ton), 0))::DECIMAL(38, 0) AS volume
FROM earlier_builds
WHERE mart = 'top_jettons' AND address IS NOT NULL
    AND build_time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
    AND build_time <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL
