-- Every signed change to a known wallet, whether or not its newest state includes it.
SELECT w.wallet_address, if(o.kind = 'transfer', 'transfer_out', o.kind) AS type,
    o.msg_id AS ref_id, w.owner, o.created_lt AS lt,
    if(o.kind = 'mint', o.amount, -o.amount) AS delta,
    make_timestamp(o.utime * 1000000) AS moved_at, w.last_tx_lt
FROM jetton_operations o
JOIN wallet_latest_states w ON w.wallet_address = o.wallet
WHERE o.successful AND o.kind IN ('transfer', 'mint', 'burn')
UNION
SELECT w.wallet_address, 'transfer_in', t.msg_id, w.owner, t.created_lt, t.amount,
    t.transfer_time, w.last_tx_lt
FROM token_transfers t
JOIN wallet_latest_states w ON w.owner = t.destination_owner AND w.jetton_master = t.jetton_master
