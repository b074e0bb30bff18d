-- Each item's latest successful transfer and its number of deals.
SELECT nft_item AS address, new_owner AS holder, created_lt AS last_lt,
    EXISTS (FROM nft_contracts c WHERE c.kind = 'sale' AND c.address = new_owner) AS on_sale,
    (SELECT count(*) FROM nft_deals d WHERE d.address = nft_item) AS deal_count
FROM nft_transfers
WHERE successful
QUALIFY row_number() OVER (PARTITION BY nft_item ORDER BY created_lt DESC, msg_id DESC) = 1
