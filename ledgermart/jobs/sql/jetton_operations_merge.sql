-- The distinct operations per event date and kind.
SELECT make_timestamp(utime * 1000000)::DATE AS event_date, kind, count(*) AS operations,
    count(*) FILTER (successful) AS successful_operations,
    count(*) FILTER (epoch_us(parsed_at) > (utime + 1800) * 1000000) AS late_operations,
    timezone('UTC', max(parsed_at)) AS last_parsed_at
FROM (SELECT DISTINCT * FROM jetton_operations)
GROUP BY ALL
