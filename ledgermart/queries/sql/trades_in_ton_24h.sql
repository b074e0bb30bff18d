-- The last day's direct trades, and its other swaps at the price of their significant sides.
SELECT * REPLACE (amount_ton::DOUBLE AS amount_ton), false AS indirect
FROM direct_trades
WHERE swap_time > TIMESTAMP '2024-01-30'
UNION ALL
SELECT msg_id, if(sold, 'sell', 'buy'), platform, swap_time, swap_src_owner,
    if(sold, swap_src_token, swap_dst_token), if(sold, swap_src_amount, swap_dst_amount),
    round(if(sold, swap_dst_amount, swap_src_amount)::DOUBLE * price_raw), true
FROM dex_swaps
CROSS JOIN (VALUES (true), (false)) sides (sold)
JOIN last_trade_prices p ON p.token = if(sold, swap_dst_token, swap_src_token)
WHERE p.significant AND swap_time > TIMESTAMP '2024-01-30'
    AND swap_src_token NOT IN (FROM coin_tokens) AND swap_dst_token NOT IN (FROM coin_tokens)
