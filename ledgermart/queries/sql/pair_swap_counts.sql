-- The traces of the last 30 days that swapped each ordered pair, in either direction.
SELECT jetton_a, jetton_b, count(DISTINCT originated_msg_id) AS swaps_cnt
FROM (
    SELECT originated_msg_id, unnest([swap_src_token, swap_dst_token]) AS jetton_a,
        unnest([swap_dst_token, swap_src_token]) AS jetton_b
    FROM dex_swaps
    WHERE swap_time > TIMESTAMP '2024-01-01'
)
GROUP BY ALL
