-- The direct trades in each of the 72 windows that hold them.
SELECT time_bucket(INTERVAL 20 MINUTE, swap_time) + to_minutes(20 * range) AS window_end,
    platform, token, count(*) AS trades, sum(amount_ton) AS volume_nano
FROM direct_trades, range(1, 73)
GROUP BY ALL
