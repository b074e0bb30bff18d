-- Volume, traders and locked value per platform.
SELECT platform, round(coalesce(sum(amount_ton), 0) / 1e9)::DECIMAL(38, 0) AS market_volume_ton,
    count(DISTINCT swap_owner) AS traders, count(locked) AS pools,
    coalesce(sum(locked), 0) AS tvl_ton, market_volume_ton / nullif(tvl_ton, 0) AS turnover
FROM (
    SELECT platform, amount_ton, swap_owner FROM trades_in_ton_24h
    UNION ALL BY NAME
    SELECT platform, tvl_ton AS locked FROM tvl_job
)
WHERE platform IS NOT NULL
GROUP BY platform
