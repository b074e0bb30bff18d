-- The last-trade price and the volume over the day up to every full hour.
SELECT as_of, token,
    sum(amount_ton) FILTER (recent) / nullif(sum(amount_token) FILTER (recent), 0) AS price_raw,
    count(*) FILTER (recent) AS trades_used,
    (round(sum(amount_ton), -9)::HUGEINT // 1000000000)::DECIMAL(38, 0) AS direct_volume_ton
FROM (
    SELECT *, date_trunc('hour', swap_time) + to_hours(range) AS as_of,
        rank() OVER (PARTITION BY as_of, token, direction ORDER BY swap_time DESC) <= 3 AS recent
    FROM direct_trades, range(25)
    WHERE swap_time <= as_of AND swap_time > as_of - INTERVAL 24 HOUR
        AND as_of <= TIMESTAMP '2024-01-31'
)
GROUP BY as_of, token
