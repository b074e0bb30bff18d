-- The messages emitted by the indexed transaction that consumed an earlier one.
SELECT x.msg_id AS earlier, y.msg_id AS later, y.destination, y.value
FROM chain_messages x
JOIN chain_messages y ON y.out_tx_id = x.in_tx_id
WHERE x.in_tx_id IN (SELECT tx_id FROM chain_transactions)
