-- The number of rows that each task of the cycle builds.
SELECT output_name, TIMESTAMP '2024-01-31' AS as_of, row_count
FROM (
    SELECT 'pairs_ticker_job' AS output_name, count(*) AS row_count FROM pairs_ticker_job
    UNION ALL SELECT 'cross_ticker_job', count(*) FROM cross_ticker_job
    UNION ALL SELECT 'spot_ticker_job', count(*) FROM spot_ticker_job
    UNION ALL SELECT 'dex_swaps', count(*) FROM dex_swaps
    UNION ALL SELECT 'jetton_balances', count(*) FROM jetton_balances
    UNION ALL SELECT 'top_jettons_job', count(*) FROM top_jettons_job
    UNION ALL SELECT 'platform_volume_24h', count(*) FROM platform_volume_24h
    UNION ALL SELECT 'pool_readings_append', count(*) FROM pool_readings_append
    UNION ALL SELECT 'dex_pool_balances', count(*) FROM dex_pool_balances
    UNION ALL SELECT 'tvl_job', count(*) FROM tvl_job
    UNION ALL SELECT 'nft_marts_job', count(*) FROM nft_marts_job
    UNION ALL SELECT 'nft_deals', count(*) FROM nft_deals
    UNION ALL SELECT 'watchdog_job', count(*) FROM watchdog_job
)
