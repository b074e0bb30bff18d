-- Each pool's newest reading on or before every date since its first.
SELECT platform, address, reserve_date, max(last_update_time) AS last_update_time,
    arg_max(balance_a, last_update_time) AS balance_a,
    arg_max(balance_b, last_update_time) AS balance_b,
    count(*) FILTER (last_update_time::DATE = reserve_date) AS readings
FROM (
    SELECT *, unnest(
        generate_series(last_update_time::DATE, DATE '2024-01-30', INTERVAL 1 DAY)
    )::DATE AS reserve_date
    FROM pool_readings_append
)
GROUP BY platform, address, reserve_date
