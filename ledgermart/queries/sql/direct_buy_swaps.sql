-- Transfers from a coin pool that the receiver's payment set off.
SELECT DISTINCT t.msg_id, t.originated_msg_id, r.platform, t.transfer_time AS swap_time,
    t.destination_owner AS swap_src_owner, 'TON' AS swap_src_token,
    payment.value::DECIMAL(38, 0) - 140000000 AS swap_src_amount,
    t.destination_owner AS swap_dst_owner, t.jetton_master AS swap_dst_token,
    t.amount AS swap_dst_amount
FROM token_transfers t
JOIN chain_messages request USING (msg_id)
JOIN chain_messages payment
    ON payment.in_tx_id = request.out_tx_id AND payment.source = t.destination_owner
JOIN market_registry r ON r.address = payment.destination AND r.sub_op = payment.op
WHERE r.kind = 'dex_pool'
    AND request.out_tx_id IN (SELECT tx_id FROM chain_transactions)
    AND t.source_owner IN (
        SELECT address FROM market_registry WHERE kind = 'dex_pool' AND type = 'ton2token'
    )
