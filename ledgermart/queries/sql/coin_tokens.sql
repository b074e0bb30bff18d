-- The coin and its wrappers.
SELECT 'TON' AS token
UNION
SELECT address FROM market_registry WHERE kind = 'ton_alias' AND address IS NOT NULL
