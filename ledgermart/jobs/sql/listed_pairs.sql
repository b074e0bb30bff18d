-- The first registry entry for each pair name of each exchange.
SELECT * FROM market_registry
WHERE kind = 'cex_pair'
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY platform, pair_name)
