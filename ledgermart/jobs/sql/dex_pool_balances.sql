-- Reserves from the newest readings and from the chain, less the pools with differing rows.
SELECT * FROM reserve_candidates
QUALIFY count(*) OVER (PARTITION BY address) = 1
