-- The gaps between a feed's runs that are longer than its limit.
WITH runs (feed, gap_start, max_age) AS (
    SELECT platform, check_time, 400 FROM stream_tickers
    UNION
    SELECT mart, timezone('UTC', build_time), 1800 FROM earlier_builds WHERE mart = 'top_jettons'
)
SELECT feed, gap_start, coalesce(next_run, TIMESTAMP '2024-01-31') AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, next_run IS NULL AS ongoing
FROM (
    SELECT *, lead(gap_start) OVER (PARTITION BY feed ORDER BY gap_start) AS next_run
    FROM runs
    WHERE gap_start < TIMESTAMP '2024-01-31'
)
WHERE gap_seconds > max_age
