-- Successful transfers from a sale contract to someone other than the seller.
SELECT DISTINCT msg_id, sale.address AS sale_address, nft_item AS address,
    make_timestamp(utime * 1000000) AS deal_time, sale.owner AS seller, new_owner AS buyer,
    sale.price
FROM nft_transfers
JOIN current_nft_contracts sale ON sale.kind = 'sale' AND sale.address = current_owner
WHERE successful AND sale.owner <> new_owner
