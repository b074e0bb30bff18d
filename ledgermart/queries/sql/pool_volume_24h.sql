-- The last day's trades by pool, looking through routers, beside each pool's locked value.
WITH parties AS (
    SELECT msg_id, if(swap_src_token = 'TON', source_owner, destination_owner) AS party
    FROM dex_swaps JOIN token_transfers USING (msg_id)
), behind_routers AS (
    SELECT p.msg_id, arg_min(third.destination, third.later) AS pool
    FROM parties p
    JOIN market_registry r ON r.kind = 'lp_admin' AND r.address = p.party
    JOIN following_messages handover ON handover.earlier = p.msg_id
    JOIN following_messages notice ON notice.earlier = handover.later
    JOIN following_messages third ON third.earlier = notice.later
    JOIN jetton_master m ON m.address = third.destination AND m.admin_address = p.party
    GROUP BY ALL
), traded AS (
    SELECT platform, coalesce(pool, party) AS address, count(DISTINCT msg_id) AS swaps,
        count(DISTINCT swap_owner) AS traders, sum(amount_ton) / 1e9 AS volume
    FROM trades_in_ton_24h JOIN parties USING (msg_id) LEFT JOIN behind_routers USING (msg_id)
    GROUP BY ALL
)
SELECT coalesce(t.platform, v.platform) AS platform, coalesce(t.address, v.address) AS address,
    coalesce(swaps, 0) AS swaps, coalesce(traders, 0) AS traders, coalesce(volume, 0) AS volume_ton,
    tvl_ton, coalesce(volume, 0) / nullif(tvl_ton, 0)::DOUBLE AS turnover
FROM traded t
FULL JOIN tvl_job v ON v.address = t.address AND v.platform IS NOT DISTINCT FROM t.platform
