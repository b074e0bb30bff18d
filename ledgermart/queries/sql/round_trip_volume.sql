-- Each token's trades, and those that an opposite trade of their owner nearly undoes.
SELECT token, count(*) AS trades, sum(amount_ton) AS volume_nano,
    count(*) FILTER (undone) AS round_trip_trades,
    sum(if(undone, amount_ton, 0)) AS round_trip_nano,
    count(DISTINCT swap_owner) FILTER (undone) AS round_trip_owners
FROM (
    SELECT *, EXISTS (
        FROM direct_trades b
        WHERE b.token = a.token AND b.swap_owner = a.swap_owner AND b.direction <> a.direction
            AND b.msg_id <> a.msg_id AND abs(epoch(b.swap_time) - epoch(a.swap_time)) <= 600
            AND least(a.amount_token, b.amount_token) > 0
            AND 20 * abs(a.amount_token - b.amount_token)::HUGEINT
                <= greatest(a.amount_token, b.amount_token)::HUGEINT
    ) AS undone
    FROM direct_trades a
)
GROUP BY token
