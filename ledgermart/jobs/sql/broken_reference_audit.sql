-- For every link between two tables, the rows whose value is null or leads nowhere.
WITH links (link, used, known) AS (
    SELECT 'chain_messages.in_tx_id', list(in_tx_id::VARCHAR),
        list(in_tx_id IN (SELECT tx_id FROM chain_transactions))
    FROM chain_messages
    UNION ALL SELECT 'chain_messages.out_tx_id', list(out_tx_id::VARCHAR),
        list(out_tx_id IN (SELECT tx_id FROM chain_transactions))
    FROM chain_messages
    UNION ALL SELECT 'jetton_operations.msg_id', list(msg_id::VARCHAR),
        list(msg_id IN (SELECT msg_id FROM chain_messages))
    FROM jetton_operations
    UNION ALL SELECT 'jetton_operations.wallet', list(wallet),
        list(wallet IN (SELECT address FROM jetton_wallets))
    FROM jetton_operations
    UNION ALL SELECT 'jetton_wallets.state_id', list(state_id::VARCHAR),
        list(state_id IN (SELECT state_id FROM account_state))
    FROM jetton_wallets
    UNION ALL SELECT 'jetton_wallets.jetton_master', list(jetton_master),
        list(jetton_master IN (SELECT address FROM jetton_master))
    FROM jetton_wallets
    UNION ALL SELECT 'nft_contracts.state_id', list(state_id::VARCHAR),
        list(state_id IN (SELECT state_id FROM account_state))
    FROM nft_contracts
    UNION ALL SELECT 'nft_transfers.nft_item', list(nft_item),
        list(nft_item IN (SELECT address FROM nft_contracts WHERE kind = 'item'))
    FROM nft_transfers
)
SELECT link, coalesce(len(used), 0) AS total_rows,
    coalesce(len(used) - list_count(used), 0) AS null_rows, coalesce(len(broken), 0) AS broken_rows,
    coalesce(len(list_distinct(broken)), 0) AS broken_values
FROM (
    SELECT *, [x[1] FOR x IN list_zip(used, known) IF x[1] IS NOT NULL AND NOT x[2]] AS broken
    FROM links
)
