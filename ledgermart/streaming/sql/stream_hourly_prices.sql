-- The hourly means of every token over the whole history.
SELECT address, date_trunc('hour', timezone('UTC', build_time)) AS hour_start, count(*) AS points,
    avg(price) AS price,
    round(sum(market_volume_ton) / nullif(count(market_volume_ton), 0))::DECIMAL(38, 0) AS volume
FROM earlier_builds
WHERE mart = 'top_jettons' AND address IS NOT NULL
GROUP BY ALL
