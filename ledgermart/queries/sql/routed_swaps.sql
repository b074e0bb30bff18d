-- The leg pairs in which the in-leg is the only paired leg from its time until the out-leg's.
WITH paired AS (
    SELECT * FROM token_transfers
    WHERE msg_id IN (SELECT unnest([in_msg_id, out_msg_id]) FROM swap_leg_pairs)
)
SELECT a.msg_id, a.originated_msg_id, p.platform, a.transfer_time AS swap_time,
    a.source_owner AS swap_src_owner, a.jetton_master AS swap_src_token,
    a.amount AS swap_src_amount, b.destination_owner AS swap_dst_owner,
    b.jetton_master AS swap_dst_token, b.amount AS swap_dst_amount, p.out_msg_id
FROM swap_leg_pairs p
JOIN paired a ON a.msg_id = p.in_msg_id
JOIN paired b ON b.msg_id = p.out_msg_id
WHERE 1 = (
    SELECT count(*) FROM paired x
    WHERE x.originated_msg_id = p.originated_msg_id
        AND x.created_lt >= a.created_lt AND x.created_lt < b.created_lt
)
