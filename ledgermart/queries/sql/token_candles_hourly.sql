-- Hourly candles over the trades with two positive amounts.
SELECT token, date_trunc('hour', swap_time) AS hour_start,
    first(amount_ton / amount_token ORDER BY swap_time, msg_id) AS open_price,
    max(amount_ton / amount_token) AS high_price, min(amount_ton / amount_token) AS low_price,
    last(amount_ton / amount_token ORDER BY swap_time, msg_id) AS close_price,
    sum(amount_ton) / sum(amount_token) AS mean_price, sum(amount_ton) AS volume_nano,
    count(*) AS trades
FROM direct_trades
WHERE amount_token > 0 AND amount_ton > 0
GROUP BY ALL
