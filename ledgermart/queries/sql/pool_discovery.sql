-- The receivers of transfers that were answered with another token.
WITH answered_transfers AS (
    SELECT *, destination_owner AS address
    FROM token_transfers a
    WHERE source_owner <> destination_owner
        AND NOT EXISTS (FROM market_registry r WHERE kind = 'dex_pool' AND r.address = source_owner)
        AND EXISTS (
            FROM token_transfers b
            WHERE b.originated_msg_id = a.originated_msg_id AND b.query_id = a.query_id
                AND b.source_owner = a.destination_owner AND b.destination_owner = a.source_owner
                AND b.jetton_master <> a.jetton_master AND b.created_lt > a.created_lt
        )
), usual_codes AS (
    SELECT address, sub_op AS usual_sub_op FROM answered_transfers WHERE sub_op IS NOT NULL
    GROUP BY address, sub_op
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, sub_op) = 1
), entered AS (
    SELECT address, count(DISTINCT type) = 2 AS both_ways FROM market_registry
    WHERE kind = 'dex_pool' AND type IN ('in', 'out')
    GROUP BY ALL
)
SELECT address, count(*) AS answered, count(DISTINCT source_owner) AS traders,
    count(*) FILTER (msg_id NOT IN (SELECT in_msg_id FROM swap_leg_pairs)) AS unpaired,
    min(transfer_time) AS first_seen, max(transfer_time) AS last_seen, usual_sub_op,
    coalesce(both_ways, false) AS registered
FROM answered_transfers LEFT JOIN usual_codes USING (address) LEFT JOIN entered USING (address)
GROUP BY address, usual_sub_op, both_ways
