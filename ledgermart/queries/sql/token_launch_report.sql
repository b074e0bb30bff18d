-- The age, rank and first day of trading of every created or listed token.
WITH traded AS (
    SELECT *, min(swap_time) OVER (PARTITION BY token) AS first_swap_time
    FROM (SELECT *, unnest(list_distinct([swap_src_token, swap_dst_token])) AS token FROM dex_swaps)
), tokens AS (
    SELECT coalesce(token, address) AS token, market_volume_rank, creation_time
    FROM token_creation_times
    FULL JOIN top_list_with_trends ON address = token
)
SELECT t.token, market_volume_rank, creation_time,
    date_diff('second', creation_time, TIMESTAMP '2024-01-31') AS since_creation, first_swap_time,
    date_diff('second', creation_time, first_swap_time) AS seconds_to_first_swap,
    count(s.msg_id) AS first_day_swaps, count(DISTINCT s.swap_src_owner) AS first_day_traders
FROM tokens t
LEFT JOIN traded s ON s.token = t.token AND s.swap_time < first_swap_time + INTERVAL 24 HOURS
GROUP BY ALL
