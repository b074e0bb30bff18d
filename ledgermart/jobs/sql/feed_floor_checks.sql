-- Each hour's events against half the mean of the 24 hours before it.
WITH events AS (
    SELECT feed, NULL AS platform, make_timestamp(utime * 1000000) AS time
    FROM (
        SELECT 'chain_transactions' AS feed, tx_id, utime FROM chain_transactions
        UNION SELECT 'jetton_operations', msg_id, utime FROM jetton_operations
        UNION SELECT 'nft_transfers', msg_id, utime FROM nft_transfers
    )
    UNION ALL SELECT 'dex_swaps', platform, swap_time FROM dex_swaps
), hours AS (
    SELECT feed, platform, date_trunc('hour', time) + to_hours(age) AS hour_start,
        count(*) FILTER (age = 0) AS measured, count(*) FILTER (age > 0) AS previous_24h
    FROM (SELECT *, unnest(range(25)) AS age FROM events)
    GROUP BY ALL
)
SELECT *, previous_24h * 50 // 2400 AS min_allowed, measured < min_allowed AS breached
FROM hours
WHERE hour_start < TIMESTAMP '2024-01-31'
