-- The swaps of one owner in one trace, in order, where there are several.
WITH routes AS (
    SELECT s.originated_msg_id, s.swap_src_owner AS owner, count(*) AS hops,
        list(s ORDER BY o.created_lt, s.msg_id) AS swaps
    FROM dex_swaps s
    JOIN (SELECT DISTINCT msg_id, created_lt FROM jetton_operations) o ON o.msg_id = s.msg_id
    WHERE s.originated_msg_id IS NOT NULL AND s.swap_src_owner IS NOT NULL
    GROUP BY ALL
    HAVING hops > 1
)
SELECT originated_msg_id, owner, hops, [s.platform FOR s IN swaps] AS platforms,
    swaps[1].swap_src_token AS first_token, swaps[-1].swap_dst_token AS last_token,
    list_bool_and([swaps[i].swap_dst_token = swaps[i + 1].swap_src_token FOR i IN range(1, hops)])
        AS chained,
    chained AND first_token = last_token AS circular,
    if(circular, swaps[-1].swap_dst_amount - swaps[1].swap_src_amount, NULL) AS gain
FROM routes
