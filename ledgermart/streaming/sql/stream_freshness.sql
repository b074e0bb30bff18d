-- The newest event and the row count of three feeds.
WITH feeds (feed, newest, rows_seen, max_allowed) AS (
    SELECT 'chain_transactions', max(utime) * 1000000, count(*), 60 FROM chain_transactions
    UNION ALL SELECT 'jetton_operations', max(utime) * 1000000, count(*), 1800
        FROM jetton_operations
    UNION ALL SELECT 'top_jettons', epoch_us(max(build_time)), count(*), 1800
        FROM earlier_builds WHERE mart = 'top_jettons'
)
SELECT feed, make_timestamp(newest) AS newest_time, rows_seen,
    round((epoch_us(TIMESTAMP '2024-01-31') - newest) / 1e6)::BIGINT AS lag_seconds,
    max_allowed::BIGINT AS max_allowed, lag_seconds > max_allowed AS breached
FROM feeds
