-- Every transfer into a pool with every later transfer out of one that could complete it.
SELECT DISTINCT entrance.platform, a.originated_msg_id,
    a.msg_id AS in_msg_id, b.msg_id AS out_msg_id
FROM token_transfers a
JOIN token_transfers b USING (originated_msg_id, query_id)
JOIN market_registry entrance ON entrance.address = a.destination_owner
JOIN market_registry payer ON payer.address = b.source_owner AND payer.platform = entrance.platform
WHERE a.source_owner = b.destination_owner
    AND a.jetton_master <> b.jetton_master
    AND a.created_lt < b.created_lt
    AND entrance.kind = 'dex_pool' AND entrance.type = 'in'
    AND payer.kind = 'dex_pool' AND payer.type = 'out'
    AND (entrance.sub_op IS NULL OR entrance.sub_op = a.sub_op)
    AND (payer.sub_op IS NULL OR payer.sub_op = a.sub_op)
