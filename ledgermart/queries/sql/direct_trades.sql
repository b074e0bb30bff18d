-- Swaps against the coin as sales and purchases of the other token.
SELECT msg_id, 'sell' AS direction, platform, swap_time, swap_src_owner AS swap_owner,
    swap_src_token AS token, swap_src_amount AS amount_token, swap_dst_amount AS amount_ton
FROM dex_swaps
WHERE swap_dst_token IN (FROM coin_tokens)
UNION ALL
SELECT msg_id, 'buy', platform, swap_time, swap_src_owner,
    swap_dst_token, swap_dst_amount, swap_src_amount
FROM dex_swaps
WHERE swap_src_token IN (FROM coin_tokens)
