-- All swaps, less the messages that give differing ones.
SELECT * FROM swap_candidates
QUALIFY count(*) OVER (PARTITION BY msg_id) = 1
