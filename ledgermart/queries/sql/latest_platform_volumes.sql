-- The newest build of platform volumes and its total.
SELECT timezone('UTC', build_time) AS build_time, platform, market_volume_ton,
    sum(market_volume_ton) OVER (PARTITION BY b.build_time) AS total_volume_ton
FROM earlier_builds b
WHERE mart = 'platform_volume'
QUALIFY b.build_time = max(b.build_time) OVER ()
