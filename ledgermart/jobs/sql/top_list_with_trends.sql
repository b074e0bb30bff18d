-- The newest build's leading tokens against the last build that is over a day old.
WITH newest AS (
    SELECT *, rank() OVER (PARTITION BY build_time ORDER BY market_volume_ton DESC) AS place
    FROM addressed_builds
    WHERE mart = 'top_jettons'
    QUALIFY build_time = max(build_time) OVER () AND market_volume_ton IS NOT NULL
), day_old AS (
    SELECT * FROM addressed_builds
    WHERE mart = 'top_jettons' AND build_time < TIMESTAMP '2024-01-30'
    QUALIFY build_time = max(build_time) OVER ()
)
SELECT address, symbol AS name, place AS market_volume_rank, price, market_volume_ton,
    total_holders, active_owners_24, change[1] AS price_percent, change[2] AS volume_percent,
    change[3] AS holders_percent, change[4] AS active_owners_percent
FROM (
    SELECT n.*, [
        if(x[2] > 0, round_even(100 * (x[1] - x[2]) / x[2], 0), NULL)::BIGINT
        FOR x IN [
            [n.price, o.price], [n.market_volume_ton, o.market_volume_ton],
            [n.total_holders, o.total_holders], [n.active_owners_24, o.active_owners_24]
        ]
    ] AS change
    FROM newest n
    LEFT JOIN day_old o USING (address)
)
WHERE market_volume_ton > 300 OR place < 10
