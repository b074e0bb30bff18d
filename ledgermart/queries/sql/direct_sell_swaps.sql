-- Transfers to a coin pool from which the third message on goes back to the seller.
SELECT DISTINCT t.msg_id, t.originated_msg_id, r.platform, t.transfer_time AS swap_time,
    t.source_owner AS swap_src_owner, t.jetton_master AS swap_src_token,
    t.amount AS swap_src_amount, t.source_owner AS swap_dst_owner, 'TON' AS swap_dst_token,
    payout.value::DECIMAL(38, 0) AS swap_dst_amount
FROM token_transfers t
JOIN market_registry r ON r.address = t.destination_owner AND r.sub_op = t.sub_op
JOIN following_messages handover ON handover.earlier = t.msg_id
JOIN following_messages notice ON notice.earlier = handover.later
JOIN following_messages payout ON payout.earlier = notice.later AND payout.destination = t.source_owner
WHERE r.kind = 'dex_pool' AND r.type = 'token2ton'
