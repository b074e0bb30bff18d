-- Each token's price over the last day's trades that fewer than three of their direction follow.
SELECT token,
    sum(amount_ton) FILTER (recent) / nullif(sum(amount_token) FILTER (recent), 0) AS price_raw,
    count(*) FILTER (recent) AS trades_used,
    (round(sum(amount_ton), -9)::HUGEINT // 1000000000)::DECIMAL(38, 0) AS direct_volume_ton,
    direct_volume_ton > 100 AS significant
FROM (
    SELECT *, rank() OVER (PARTITION BY token, direction ORDER BY swap_time DESC) <= 3 AS recent
    FROM direct_trades
    WHERE swap_time > TIMESTAMP '2024-01-30'
)
GROUP BY token
