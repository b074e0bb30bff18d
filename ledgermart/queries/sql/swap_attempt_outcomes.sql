-- What became of the transfers into each platform's pools, per day.
WITH attempts AS (
    SELECT DISTINCT o.msg_id, r.platform, make_timestamp(o.utime * 1000000)::DATE AS attempt_date,
        CASE
            WHEN o.successful IS NOT TRUE THEN 'failed'
            WHEN o.msg_id IN (SELECT msg_id FROM dex_swaps) THEN 'swapped'
            WHEN o.msg_id IN (
                SELECT a.msg_id FROM token_transfers a
                JOIN token_transfers b USING (originated_msg_id, jetton_master)
                WHERE b.created_lt > a.created_lt AND b.source_owner = a.destination_owner
                    AND b.destination_owner = a.source_owner
            ) THEN 'refunded'
        END AS outcome
    FROM jetton_operations o
    JOIN market_registry r ON r.address = o.destination_owner
    WHERE o.kind = 'transfer' AND r.kind = 'dex_pool' AND r.type IN ('in', 'token2ton')
        AND r.platform IS NOT NULL
)
SELECT platform, attempt_date, count(*) AS attempts, count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'swapped') AS swapped,
    count(*) FILTER (outcome = 'refunded') AS refunded,
    count(*) FILTER (outcome IS NULL) AS unexplained
FROM attempts
GROUP BY ALL
