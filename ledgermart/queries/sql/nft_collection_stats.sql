-- Items, owners, listings and paid deals per collection.
SELECT i.collection, count(DISTINCT i.address) AS item_count,
    count(DISTINCT i.owner) AS owner_count,
    count(DISTINCT i.address) FILTER (i.price > 0) AS listed_count,
    min(i.price) FILTER (i.price > 0) AS floor_price, count(d.msg_id) AS deal_count,
    count(DISTINCT d.buyer) AS buyer_count, coalesce(sum(d.price), 0) AS volume_nano,
    list(d.price ORDER BY d.price NULLS LAST)[(count(d.price) + 1) // 2] AS median_price
FROM nft_marts_job i
LEFT JOIN nft_deals d ON d.address = i.address AND d.price > 0
WHERE i.collection IS NOT NULL
GROUP BY i.collection
