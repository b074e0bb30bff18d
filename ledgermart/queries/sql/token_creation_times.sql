-- The time of the first transaction that sent a message to each token.
SELECT destination AS token, make_timestamp(min(utime) * 1000000) AS creation_time
FROM chain_messages
JOIN chain_transactions ON tx_id = out_tx_id
WHERE destination IN (SELECT address FROM jetton_master)
GROUP BY ALL
