-- Each item's owner and asking price, once for every distinct last transfer.
WITH last_moves AS (
    SELECT * FROM nft_transfers
    QUALIFY created_lt = max(if(successful, created_lt, NULL)) OVER (PARTITION BY nft_item)
), held AS (
    SELECT i.address, i.collection, coalesce(m.new_owner, i.owner) AS holder
    FROM current_nft_contracts i
    JOIN account_state s USING (state_id)
    LEFT JOIN last_moves m ON m.nft_item = i.address AND m.created_lt > s.last_tx_lt
    WHERE i.kind = 'item'
)
SELECT *
FROM (
    SELECT DISTINCT held.address, held.collection, coalesce(sale.owner, holder) AS owner, sale.price
    FROM held
    LEFT JOIN current_nft_contracts sale ON sale.kind = 'sale' AND sale.address = holder
)
