-- Every quote with its token's last trade of the day before it.
SELECT q.platform, q.pair_name, q.check_time, q.address, q.price AS cex_price, t.swap_time,
    t.amount_ton / t.amount_token * 10 ** (coalesce(m.decimals, 9) - 9) AS dex_price,
    cex_price / nullif(dex_price, 0) AS price_ratio
FROM stream_tickers q
LEFT JOIN current_tokens m ON m.address = q.address
LEFT JOIN (SELECT * FROM direct_trades WHERE amount_token > 0 AND amount_ton > 0) t
    ON t.token = q.address
    AND t.swap_time <= q.check_time AND t.swap_time > q.check_time - INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY q.platform, q.pair_name, q.check_time ORDER BY t.swap_time DESC, t.msg_id DESC
) = 1
