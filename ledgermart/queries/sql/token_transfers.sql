-- Successful transfers, once each, with the token of the sending wallet.
SELECT DISTINCT o.msg_id, o.originated_msg_id, o.query_id, o.created_lt,
    make_timestamp(o.utime * 1000000) AS transfer_time, w.jetton_master,
    o.source_owner, o.destination_owner, o.amount, o.sub_op
FROM jetton_operations o
JOIN wallet_tokens w USING (wallet)
WHERE o.kind = 'transfer' AND o.successful
