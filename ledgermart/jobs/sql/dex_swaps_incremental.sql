-- The swaps of all operations against those of the operations parsed before the cutoff.
WITH before_cutoff AS (
    WITH jetton_operations AS (
        SELECT * FROM main.jetton_operations WHERE parsed_at < TIMESTAMPTZ '2024-01-30 00:00:00+00'
    )
    SELECT * FROM ({{dex_swaps}})
)
SELECT unnest(if(n.msg_id IS NULL, o, n)), CASE
    WHEN o.msg_id IS NULL THEN 'insert'
    WHEN n.msg_id IS NULL THEN 'delete'
    WHEN o IS NOT DISTINCT FROM n THEN 'same'
    ELSE 'update'
END AS change_type
FROM before_cutoff o
FULL JOIN dex_swaps n ON n.msg_id = o.msg_id
