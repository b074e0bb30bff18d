-- The legs that are in some pair, each after as many places as its trace has earlier ones.
WITH paired AS (
    SELECT originated_msg_id, msg_id, created_lt FROM token_transfers
    WHERE msg_id IN (SELECT unnest([in_msg_id, out_msg_id]) FROM swap_leg_pairs)
)
SELECT *, 1 + (
    SELECT count(*) FROM paired other
    WHERE other.originated_msg_id = leg.originated_msg_id AND other.created_lt < leg.created_lt
) AS position
FROM paired leg
